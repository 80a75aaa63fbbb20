"""Encode texts as sampled SentencePiece ids and decode them losslessly, without a shuffle."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64

from ordermill.functions.columns import to_column
from ordermill.llm.batches import balanced_ranges, slice_by_bytes
from ordermill.llm.frames import key_field, select_key_and_text
from ordermill.llm.piece_lattice import PieceLattice

BATCH_BYTES = 1 << 20


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `key`, sampled `piece_ids`, `n_pieces` and a `round_trip` validity flag.

    An `alpha` of 0 samples segmentations uniformly, and a large value selects the most likely one.
    Sampling depends only on `seed`, the key and the text, so task retries and duplicate rows give
    the same result. Use a different seed for each epoch. Texts are not normalised, and special
    tokens in them are treated as plain text. `model_file` is only needed on the driver.

    A null text is treated as empty and yields no pieces. Null keys are allowed, and other columns
    are ignored. Long texts are not split or truncated.
    """
    lattice_broadcast = docs.sparkSession.sparkContext.broadcast(
        vars(PieceLattice.load(model_file, alpha))
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(**lattice_broadcast.value)
        for batch in slice_by_bytes(batches, limit=BATCH_BYTES):
            ids = lattice.sample(batch["text"], batch["seed"].to_numpy())
            round_trip = pc.equal(lattice.spell(ids), batch["text"].cast(pa.binary()))
            columns = [
                batch["key"],
                ids,
                ids.value_lengths().cast(pa.int64()),
                round_trip,
            ]
            yield pa.record_batch(columns, [key, "piece_ids", "n_pieces", "round_trip"])

    texts = select_key_and_text(docs, key, text).withColumn(
        "seed", xxhash64(lit(seed), "key")
    )
    schema = f"{key_field(texts, key)}, piece_ids array<int>, n_pieces long, round_trip boolean"
    return texts.mapInArrow(encode, schema)


def decode_pieces(
    encoded_df: DataFrame,
    model_file: str,
    key: str = "doc_id",
    piece_ids: str = "piece_ids",
) -> DataFrame:
    """Return each row's `key` and the `text` decoded from its piece ids.

    A null list decodes to an empty string. Null, control and unknown ids are skipped, and invalid
    UTF-8 sequences are replaced with U+FFFD. Other columns are ignored.
    """
    lattice_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        vars(PieceLattice.load(model_file))
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(**lattice_broadcast.value)
        for batch in batches:
            row_bytes = 4 * batch["ids"].value_lengths().fill_null(0).to_numpy().astype(
                int
            )
            for start, stop in balanced_ranges(row_bytes, BATCH_BYTES):
                rows = batch[start:stop]
                yield pa.record_batch(
                    {"key": rows["key"], "spelt": lattice.spell(rows["ids"])}
                )

    ids_df = encoded_df.select(
        to_column(key).alias("key"), to_column(piece_ids).alias("ids")
    )
    decoded_df = ids_df.mapInArrow(decode, f"{key_field(ids_df)}, spelt binary")
    text = make_valid_utf8(col("spelt").cast("string"))
    return decoded_df.select(col("key").alias(key), text.alias("text"))
