"""Sample segmentations from the lattice of a SentencePiece vocabulary.

A segmentation is sampled with probability proportional to the product of its piece probabilities,
raised to the power alpha (Kudo, "Subword regularization", ACL 2018). Forward filtering sums the
weights of all paths to each position, and backward sampling traces a path from the end.

The lattice is over UTF-8 bytes. It splits into independent *chunks* wherever a pair of adjacent
bytes occurs in no piece, and the forward pass runs once per unique chunk in a batch.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from ordermill.llm.batches import (
    to_binary_array,
    expand_ranges,
    flatten_bytes,
    lengths_to_offsets,
    mix64,
)

# Low enough that a byte fallback piece is only sampled where no regular piece matches.
BYTE_LOG_WEIGHT = -1_000.0
NONE = -1


@dataclass(frozen=True)
class PieceLattice:
    """A vocabulary stored as a trie. Transition s, keyed by `parent << 8 | byte`, enters state s + 1."""

    steps: pd.Index
    piece_of_step: np.ndarray
    log_weights: np.ndarray
    is_inside_a_piece: np.ndarray
    spellings: pa.Array
    prefix: str

    @classmethod
    def load(cls, model_file: str, alpha: float = 1.0) -> "PieceLattice":
        """Load a SentencePiece model. Byte fallback is required so that any text can be encoded.

        BPE models store ranks instead of probabilities, so these are estimated with Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(len(model))
        fallbacks = {
            bytes.fromhex(model.id_to_piece(i)[3:5]): i for i in ids if model.is_byte(i)
        }
        if len(fallbacks) != 256:
            raise ValueError(
                f"'{model_file}' has no byte fallback, so it cannot be lossless"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(i).replace("▁", " ").encode(): i
            for i in ids
            if not any(is_special(i) for is_special in special_checks)
        }
        scores = np.array(model.get_score(list(ids)))
        log_weights = alpha * (
            _zipf_log_probs(len(ids)) if np.all(scores == scores.round()) else scores
        )
        log_weights[list(fallbacks.values())] = BYTE_LOG_WEIGHT * max(alpha, 1)

        bytes_to_id = fallbacks | pieces
        paths = sorted(
            {piece[: end + 1] for piece in bytes_to_id for end in range(len(piece))}
        )
        states = {path: state for state, path in enumerate([b"", *paths])}
        is_piece_bigram = np.zeros(1 << 16, bool)
        is_piece_bigram[
            [a << 8 | b for piece in pieces for a, b in pairwise(piece)]
        ] = True
        id_to_bytes = {i: piece for piece, i in [*fallbacks.items(), *pieces.items()]}
        return cls(
            pd.Index([states[path[:-1]] << 8 | path[-1] for path in paths]),
            np.array([bytes_to_id.get(path, NONE) for path in paths], np.int32),
            log_weights,
            is_piece_bigram,
            pa.array([id_to_bytes.get(i, b"") for i in ids]),
            " " if model.encode("a", out_type=str)[0].startswith("▁") else "",
        )

    def sample(self, texts: pa.Array, seeds: np.ndarray) -> pa.ListArray:
        """Sample one list of piece ids per text. Deterministic for a given text and seed."""
        prefixed = pc.utf8_replace_slice(texts, 0, 0, self.prefix)
        data, offsets = flatten_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.is_inside_a_piece[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        unique_data, unique_offsets = flatten_bytes(chunks.dictionary)
        first_edges, pieces, lengths, cdf = self._filter_forwards(
            unique_data, unique_offsets
        )

        # Sample backwards from the last byte of each chunk. Random draws are indexed by position in
        # the text, and `shifts` maps each position to the same byte in the deduplicated chunk.
        rows = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(boundaries, offsets))
        )
        rng_offsets = (mix64(seeds).view(np.int64) - offsets[:-1])[rows]
        positions, starts = boundaries[1:] - 1, boundaries[:-1]
        shifts = unique_offsets[chunks.indices.to_numpy()] - starts
        piece_by_end = np.full(len(data), NONE, np.int32)
        while len(positions):
            draws = (mix64(rng_offsets + positions) >> np.uint64(11)).view(
                np.int64
            ) * 2.0**-53
            edges = first_edges[positions + shifts]
            pending = np.flatnonzero(draws >= cdf[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[draws[pending] >= cdf[edges[pending]]]
            piece_by_end[positions] = pieces[edges]
            positions = positions - lengths[edges]
            active = np.flatnonzero(positions >= starts)
            positions, starts, shifts, rng_offsets = (
                a[active] for a in (positions, starts, shifts, rng_offsets)
            )
        ends = np.flatnonzero(piece_by_end != NONE)
        return pa.ListArray.from_arrays(
            np.searchsorted(ends, offsets), piece_by_end[ends]
        )

    def spell(self, piece_ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to bytes, skipping null, control and unknown ids."""
        vocab_bytes, vocab_offsets = flatten_bytes(self.spellings)
        ids = piece_ids.flatten().fill_null(NONE).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.spellings)), ids, len(self.spellings)
        )
        lengths = np.diff(vocab_offsets, append=vocab_offsets[-1])[ids]
        row_offsets = lengths_to_offsets(
            piece_ids.value_lengths().fill_null(0).to_numpy()
        )
        decoded = to_binary_array(
            vocab_bytes[expand_ranges(vocab_offsets[ids], lengths)],
            lengths_to_offsets(lengths)[row_offsets],
        )
        stripped = pc.binary_replace_slice(decoded, 0, len(self.prefix), "")
        return pc.if_else(pc.starts_with(decoded, self.prefix), stripped, decoded)

    def _filter_forwards(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the first edge ending at each byte, and each edge's piece, length and CDF value.

        Edges that end at the same byte are contiguous. A uniform draw selects the first one whose
        cumulative probability exceeds it.
        """
        # Reindex bytes by depth within their chunk so that each depth is a contiguous slice.
        depths = expand_ranges(np.zeros(len(offsets) - 1, np.int64), np.diff(offsets))
        depth_order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), stable=True
        )
        nodes = np.empty(len(data) + 1, np.int32)
        nodes[depth_order], nodes[-1] = np.arange(len(data)), len(data)

        matches = self._matches(data, np.repeat(offsets[1:], np.diff(offsets)))
        edge_counts = np.zeros(len(data), np.int32)
        for _, ends, _ in matches:
            edge_counts[ends] += 1
        edge_offsets = lengths_to_offsets(edge_counts[depth_order])
        first_edges = edge_offsets[nodes[:-1]]
        next_slots = first_edges.copy()
        pieces, lengths, sources = np.empty((3, edge_offsets[-1]), np.int32)
        for length, ends, piece_ids in reversed(matches):
            edges = next_slots[ends]
            next_slots[ends] = edges + 1
            pieces[edges], lengths[edges] = piece_ids, length
            sources[edges] = nodes[
                np.where(depths[ends] < length, len(data), ends - length)
            ]

        log_totals = np.zeros(len(data) + 1)
        cdf = self.log_weights[pieces]
        edge_counts = edge_counts[depth_order]
        for low, high in pairwise(lengths_to_offsets(np.bincount(depths)).tolist()):
            edges = slice(edge_offsets[low], edge_offsets[high])
            group_starts = edge_offsets[low:high] - edge_offsets[low]
            logits = cdf[edges] + log_totals[sources[edges]]
            max_logits = np.maximum.reduceat(logits, group_starts)
            weights = np.exp(logits - max_logits.repeat(edge_counts[low:high]))
            totals = np.add.reduceat(weights, group_starts)
            log_totals[low:high] = max_logits + np.log(totals)
            cdf[edges] = weights / totals.repeat(edge_counts[low:high])

        for rank in range(1, edge_counts.max(initial=0) - 1):
            edges = edge_offsets[:-1][edge_counts > rank + 1] + rank
            cdf[edges] += cdf[edges - 1]
        cdf[edge_offsets[1:] - 1] = np.inf
        return first_edges, pieces, lengths, cdf

    def _matches(self, data: np.ndarray, chunk_stops: np.ndarray) -> list[tuple]:
        """Return the end positions and ids of all matching pieces, grouped by byte length."""
        matches = []
        ends = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        while len(ends):
            transitions = self.steps.get_indexer(states << 8 | data[ends])
            valid = np.flatnonzero(transitions != NONE)
            ends = ends[valid]
            transitions = transitions[valid]
            piece_ids = self.piece_of_step[transitions]
            terminal = np.flatnonzero(piece_ids != NONE)
            matches.append((len(matches) + 1, ends[terminal], piece_ids[terminal]))
            active = np.flatnonzero(ends + 1 < chunk_stops[ends])
            ends = ends[active] + 1
            states = transitions[active] + 1
        return matches


def _zipf_log_probs(vocab_size: int) -> np.ndarray:
    weights = 1 / np.arange(1, vocab_size + 1)
    return np.log(weights / weights.sum())
