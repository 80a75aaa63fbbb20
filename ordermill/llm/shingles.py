"""Build word shingle sets as sorted hash arrays and compare tiles of sets by Jaccard similarity."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ordermill.llm.batches import Words, expand_ranges, lengths_to_offsets, mix64

BITS_PER_SHINGLE = 4


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, with per-text offsets."""
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text's single shingle hashes only its own words.
    starts = lengths_to_offsets(words.per_row + shingle_size)
    padded = np.zeros(starts[-1], np.uint64)
    padded[expand_ranges(starts[:-1], words.per_row)] = words.hashes()
    multipliers = mix64(np.arange(1, shingle_size + 1)) | np.uint64(1)
    n_windows = len(padded) - shingle_size + 1
    hashes = sum(
        padded[i : i + n_windows] * multiplier
        for i, multiplier in enumerate(multipliers)
    )

    counts = np.maximum(words.per_row - shingle_size + 1, words.per_row > 0)
    shingles = mix64(hashes[expand_ranges(starts[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def compute_digests(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 128-bit digest of each shingle set as two int64 columns."""
    digests = [
        xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
    ]
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)


def compute_bitmap_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute an XOR bitmap signature for each set, flipping one bit per shingle.

    Shared shingles cancel out, so the Hamming distance between two signatures is a lower bound on
    the size of the sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
    """
    sizes = np.diff(offsets)
    width = int(sizes.max()) * BITS_PER_SHINGLE // 64 + 1
    flat_indices = (shingles >> np.uint64(6)).view(np.int64) % width
    flat_indices += np.repeat(np.arange(len(sizes)) * width, sizes)
    signatures = np.zeros(len(sizes) * width, np.uint64)
    np.bitwise_xor.at(
        signatures, flat_indices, np.uint64(1) << (shingles & np.uint64(63))
    )
    return signatures.reshape(-1, width)


def find_similar_pairs(
    shingles: np.ndarray,
    offsets: np.ndarray,
    is_right: np.ndarray,
    threshold_percent: int,
    components: np.ndarray | None = None,
) -> Iterator[tuple[int, int, float]]:
    """Yield (left index, right index, Jaccard similarity) for pairs meeting `threshold_percent`.

    If there are no right sets, the left sets are self-joined. If the sets' connected `components`
    are given, only edges that merge two components are considered.
    """
    sizes = np.diff(offsets)
    signatures = compute_bitmap_signatures(shingles, offsets)
    sets = np.split(shingles, offsets[1:-1])
    labels = np.arange(len(sets)) if components is None else components.copy()
    right_indices = np.flatnonzero(is_right)
    for left in np.flatnonzero(~is_right):
        candidates = (
            right_indices if len(right_indices) else np.arange(left + 1, len(sets))
        )
        candidates = candidates[labels[candidates] != labels[left]]
        size_sums = sizes[left] + sizes[candidates]
        hamming = np.bitwise_count(signatures[candidates] ^ signatures[left]).sum(
            1, dtype=np.int64
        )
        max_overlap = np.minimum(
            (size_sums - hamming) // 2, np.minimum(sizes[left], sizes[candidates])
        )
        for right in candidates[
            100 * max_overlap >= threshold_percent * (size_sums - max_overlap)
        ]:
            if labels[right] == labels[left]:
                continue
            probed = sets[right].take(
                np.searchsorted(sets[right], sets[left]), mode="clip"
            )
            overlap = np.count_nonzero(probed == sets[left])
            union = sizes[left] + sizes[right] - overlap
            if 100 * overlap >= threshold_percent * union:
                yield left, right, overlap / union
                if components is not None:
                    labels[labels == labels[right]] = labels[left]
