"""Count tokens without keeping them.

Texts arrive in batches of about equal bytes and are cut where no token can cross, so the tokenizer
never holds the encoding of a long text. Equal pieces have equal lengths, and a task encodes each
of them once for as long as it has room to remember them.
"""

import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordermill.llm.batches import balanced_ranges, slice_by_bytes
from ordermill.llm.frames import key_field, select_key_and_text

TEXT_BATCH_BYTES = 1 << 20
ENCODING_BATCH_BYTES = 1 << 17
MAX_CACHE_BYTES = 48 << 20
BYTES_PER_ENTRY = 100

# Where a text may be cut, by what the tokenizer does with a space before a word.
BOUNDARIES = (
    re.compile(r"[ \t-\r]+"),  # It drops it.
    re.compile(r"(?<=[^\s▁])(?= )"),  # It keeps it as the start of the word.
    re.compile(r"(?<=[^\s▁]) (?=\S)"),  # It puts one before every text anyway.
)
BOUNDARY_PROBE_TEXTS = (
    "It's a  test,\n\nof 12 cuts .\t",
    " é e\u0301 \u0301 ΟΔΟΣ 語 ▁ ",
    "x ' s\r\n y",
)
# A space after anything but white space, in the spellings that vocabularies use for both.
SPANS_A_SPACE = re.compile(r"[^\s▁ĠĊĉč](?<!Âł)[ ▁Ġ]")


def count_tokens(
    docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each row's `key`, `n_bytes` in UTF-8 and `n_tokens`.

    `tokenizer_file` is a `.json` of the tokenizers library or a SentencePiece `.model`; only the
    submitting machine needs it. Nothing is added, truncated or padded, and special strings inside
    a text count as that library counts them. A null text is empty. Every row, repeated or without
    a key, gives one row; other columns are ignored. A text that cannot be cut is encoded whole.
    """
    path = Path(tokenizer_file)
    if path.suffix not in (".json", ".model"):
        raise ValueError(
            f"A tokenizer file ends in .json or .model; got '{tokenizer_file}'"
        )
    shipped = docs.sparkSession.sparkContext.broadcast((path.suffix, path.read_bytes()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*shipped.value)
        for batch in slice_by_bytes(batches, limit=TEXT_BATCH_BYTES):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = pa.array(counter.count(batch["text"].to_pylist()), pa.int64())
            yield pa.record_batch(
                [batch["key"], n_bytes, n_tokens], [key, "n_bytes", "n_tokens"]
            )

    texts = select_key_and_text(docs, key, text)
    return texts.mapInArrow(
        count, f"{key_field(texts, key)}, n_bytes long, n_tokens long"
    )


class TokenCounter:
    """A tokenizer, the boundary at which it allows cuts, and the lengths of recent pieces."""

    def __init__(self, suffix: str, content: bytes):
        if suffix == ".json":
            # A task has one core, and the library would start a thread for each of the machine's.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_buffer(content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._encode = lambda texts: tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            vocabulary = tokenizer.get_vocab()
            added = tokenizer.get_added_tokens_decoder().values()
        else:
            processor = SentencePieceProcessor(model_proto=content)
            self._encode = lambda texts: processor.encode(texts, num_threads=1)
            vocabulary, added = processor.id_to_piece(list(range(len(processor)))), []
        crosses = any(map(SPANS_A_SPACE.search, vocabulary)) or any(
            t.rstrip for t in added
        )
        self.boundary = (
            None if crosses else next(filter(self._keeps_tokens, BOUNDARIES), None)
        )
        self._lengths: dict[str, int] = {}
        self._remembered = 0

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens in each text."""
        if self._remembered > MAX_CACHE_BYTES:
            self._lengths, self._remembered = {}, 0
        cut = [self.boundary.split(text) if self.boundary else [text] for text in texts]
        new = list(set(chain.from_iterable(cut)).difference(self._lengths))
        sizes = np.fromiter((len(piece.encode()) for piece in new), np.int64, len(new))
        for start, stop in balanced_ranges(sizes, ENCODING_BATCH_BYTES):
            self._lengths.update(
                zip(new[start:stop], map(len, self._encode(new[start:stop])))
            )
        self._remembered += sizes.sum() + BYTES_PER_ENTRY * len(new)
        return [sum(map(self._lengths.__getitem__, pieces)) for pieces in cut]

    def _keeps_tokens(self, boundary: re.Pattern) -> bool:
        def tokens(texts: list[str]) -> list[int]:
            return [
                token
                for one in self._encode(texts)
                for token in getattr(one, "ids", one)
            ]

        return all(
            tokens(boundary.split(text)) == tokens([text])
            for text in BOUNDARY_PROBE_TEXTS
        )
