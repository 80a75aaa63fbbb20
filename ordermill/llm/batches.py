"""Executor-side helpers for Arrow batch slicing, word tokenization and vectorized hashing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 2 << 20
ROW_OVERHEAD_BYTES = 16


def balanced_ranges(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split rows of the given byte sizes into ranges that exceed `limit` by at most one row."""
    ends = np.cumsum(sizes + ROW_OVERHEAD_BYTES, dtype=np.int64)
    bounds = np.flatnonzero(np.diff(ends // limit)) + 1
    return list(pairwise([0, *bounds.tolist(), len(sizes)])) if len(sizes) else []


def slice_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches by the byte size of `column` to limit memory use on long texts."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in balanced_ranges(sizes, limit):
            yield batch.slice(start, stop - start)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order.

    For each word, `rows` holds its source row and `ids` its index in the `distinct` vocabulary.
    """

    rows: np.ndarray
    ids: np.ndarray
    distinct: pa.Array
    per_row: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize `texts` on ASCII whitespace (space, and tab through carriage return)."""
        lists = pc.ascii_split_whitespace(texts)
        return cls.from_lists(lists, pc.not_equal(lists.flatten(), ""))

    @classmethod
    def from_lists(cls, lists: pa.Array, mask: pa.Array) -> "Words":
        """Build from token lists, keeping the flattened tokens selected by `mask`."""
        rows = pc.list_parent_indices(lists).filter(mask).to_numpy()
        encoded = lists.flatten().filter(mask).dictionary_encode()
        word_counts = np.bincount(rows, minlength=len(lists))
        return cls(rows, encoded.indices.to_numpy(), encoded.dictionary, word_counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        raw = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))[
            self.ids
        ]

    def sum_per_row(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum the values of each text's words, given one value per vocabulary entry."""
        return np.bincount(self.rows, vocab_values[self.ids], len(self.per_row)).astype(
            float
        )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a non-null string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of `values` between consecutive `offsets`."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous ranges, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively, using the SplitMix64 constants."""
    mixed = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
