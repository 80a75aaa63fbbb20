"""NumPy implementation of a log-bilinear language model over token ids.

Context embeddings are multiplied by position-specific matrices and summed into a predicted vector,
whose dot product with a token's output embedding is that token's logit (Mnih and Hinton, 2007).
The output is class-factored: the model predicts a class and then a token within it, so
normalization costs two small softmaxes. Both levels are trained with noise-contrastive estimation
against the unigram distribution (Mnih and Teh, 2012), which also serves as their fixed bias.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ordermill.llm.batches import expand_ranges, lengths_to_offsets

END_TOKEN = 0
CONTEXT_SIZE = 3
DIMENSIONS = 12
# The class count scales with the square root of the vocabulary size to keep both softmaxes small.
MIN_CLASSES = 48
CLASSES_PER_ROOT = 0.5
NOISE_SAMPLES = 2
NOISE_TABLE_SIZE = 1 << 14
STEP_TOKENS = 1024
# Sample examples for this many steps at once, while the noise tables are in the CPU cache.
STEPS_PER_CHUNK = 32
SCORING_TOKENS = 1 << 19
# Compute the softmax in chunks of this many logits so that they fit in the CPU cache.
SCORES_PER_CHUNK = 1 << 17
# Number of tokens per scoring tile. In float32, wider or uneven matrix products round some
# columns differently from others, which would make scores depend on how texts were batched.
TILE_SIZE = 16
LEARNING_RATE = 0.1
# An embedding updated more often than this in one step moves by its mean gradient times this cap.
MAX_UPDATES_PER_STEP = 24
MIXING_RATE = 1.0 / STEP_TOKENS


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model whose token ids are split into contiguous classes at `class_starts`.

    `shares` holds the unigram probabilities. `parameters` is one flat array so that models from
    many tasks can be averaged; class output embeddings are stored after token output embeddings.
    """

    shares: np.ndarray
    class_starts: np.ndarray
    parameters: np.ndarray

    @classmethod
    def untrained(cls, counts: np.ndarray, seed: int) -> "LogBilinear":
        """Initialize a model that predicts the unigram distribution. Frequent tokens get small classes."""
        cumulative_mass = lengths_to_offsets(np.ceil(np.sqrt(counts)))
        num_classes = max(MIN_CLASSES, int(CLASSES_PER_ROOT * len(counts) ** 0.5))
        starts = np.unique(
            np.searchsorted(
                cumulative_mass, np.linspace(0, cumulative_mass[-1], num_classes + 1)
            )
        )
        num_params = (
            2 * len(counts) + len(starts) - 1 + CONTEXT_SIZE * DIMENSIONS
        ) * DIMENSIONS
        model = cls(counts / counts.sum(), starts, np.zeros(num_params, np.float32))
        input_emb, _, context_weights = model._matrices()
        input_emb[:] = np.random.default_rng(seed).normal(0, 0.1, input_emb.shape)
        context_weights[:] = np.tile(np.eye(DIMENSIONS), (CONTEXT_SIZE, 1))
        return model

    def learn(self, tokens: np.ndarray, lengths: np.ndarray, seed: int) -> np.ndarray:
        """Train a copy for one shuffled epoch over the concatenated texts and return its parameters."""
        rng = np.random.default_rng(seed)
        model = LogBilinear(self.shares, self.class_starts, self.parameters.copy())
        input_emb, output_emb, context_weights = model._matrices()
        priors = np.concatenate([self.shares, self._classes()[1]])
        damping = np.minimum(
            1, MAX_UPDATES_PER_STEP / (STEP_TOKENS * CONTEXT_SIZE * priors)
        )
        learning_rates = LEARNING_RATE * damping.astype(np.float32)
        labels = np.tile(np.arange(1 + NOISE_SAMPLES) == 0, (STEP_TOKENS, 2)).astype(
            np.float32
        )

        for step, (contexts, candidates) in enumerate(
            self._examples(tokens, lengths, rng)
        ):
            lr_decay = np.float32(1 - step * STEP_TOKENS / len(tokens))
            context_emb = input_emb.take(contexts, axis=0).reshape(len(contexts), -1)
            predicted = context_emb @ context_weights
            candidate_emb = output_emb.take(candidates, axis=0)
            logits = np.einsum("bd,bkd->bk", predicted, candidate_emb).clip(-20, 20)
            errors = lr_decay * (
                labels[: len(logits)] - 1 / (1 + NOISE_SAMPLES * np.exp(-logits))
            )

            grad_predicted = np.einsum("bk,bkd->bd", errors, candidate_emb).clip(-1, 1)
            _add_rows(
                output_emb,
                candidates,
                learning_rates.take(candidates) * errors,
                predicted.clip(-2, 2),
            )
            _add_rows(
                input_emb,
                contexts,
                learning_rates.take(contexts),
                grad_predicted @ context_weights.T,
            )
            context_weights += (
                LEARNING_RATE * MIXING_RATE * (context_emb.T @ grad_predicted)
            )
        return model.parameters

    def log_probabilities(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log of each token's normalized probability given its context."""
        input_emb, output_emb, context_weights = self._matrices()
        class_ids, class_priors = self._classes()
        priors = np.concatenate([self.shares, class_priors]).astype(np.float32)

        def log_softmax(
            predicted: np.ndarray, first: int, stop: int, targets: np.ndarray
        ):
            return _log_softmax(
                predicted, output_emb[first:stop], priors[first:stop], targets
            )

        padded, positions = _pad_sequences(tokens, lengths)
        result = np.empty(len(tokens))
        for start in range(0, len(positions), SCORING_TOKENS):
            tiles, tiles_per_class = _tile_by_class(
                class_ids.take(tokens[start : start + SCORING_TOKENS])
            )
            windows = _context_windows(padded, positions.take(start + tiles))
            predicted = _predict_vectors(windows[..., 1:], input_emb, context_weights)
            target_classes = (
                np.arange(len(tiles_per_class))
                .repeat(TILE_SIZE * tiles_per_class)
                .reshape(tiles.shape)
            )
            log_probs = log_softmax(
                predicted, len(input_emb), len(output_emb), target_classes
            )
            tile_bounds = pairwise(lengths_to_offsets(tiles_per_class))
            for (first, stop), (low, high) in zip(
                pairwise(self.class_starts), tile_bounds
            ):
                targets = windows[low:high, :, 0] - first
                log_probs[low:high] += log_softmax(
                    predicted[low:high], first, stop, targets
                )
            result[start + tiles] = log_probs
        return result

    def _matrices(self) -> list[np.ndarray]:
        """Return views of the input embeddings, output embeddings and stacked context weight matrices."""
        rows = self.parameters.reshape(-1, DIMENSIONS)
        return np.split(rows, [len(self.shares), len(rows) - CONTEXT_SIZE * DIMENSIONS])

    def _classes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the class id of each token and the unigram probability of each class."""
        class_ids = np.repeat(
            np.arange(len(self.class_starts) - 1), np.diff(self.class_starts)
        )
        return class_ids, np.bincount(class_ids, self.shares)

    def _noise_tables(self, rng: np.random.Generator) -> np.ndarray:
        """Build unigram sampling tables of output row indices: one per class, then one over classes."""
        priors = np.concatenate([self.shares, self._classes()[1]])
        quantiles = (np.arange(NOISE_TABLE_SIZE) + rng.random()) / NOISE_TABLE_SIZE
        slot_counts = []
        for first, stop in pairwise([*self.class_starts, len(priors)]):
            cumulative = np.cumsum(priors[first:stop])
            ends = np.searchsorted(quantiles * cumulative[-1], cumulative, side="right")
            slot_counts.append(np.diff(ends, prepend=0))
        row_indices = np.arange(len(priors), dtype=np.uint32)
        return row_indices.repeat(np.concatenate(slot_counts)).reshape(
            -1, NOISE_TABLE_SIZE
        )

    def _examples(
        self, tokens: np.ndarray, lengths: np.ndarray, rng: np.random.Generator
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield minibatches of contexts and output rows (target, noise tokens, target class, noise classes)."""
        class_ids = self._classes()[0]
        noise_tables = self._noise_tables(rng)
        padded, positions = _pad_sequences(tokens, lengths)
        rng.shuffle(positions)
        full_batches_end = len(positions) - len(positions) % STEP_TOKENS
        chunk_bounds = [
            *range(0, full_batches_end, STEPS_PER_CHUNK * STEP_TOKENS),
            full_batches_end,
            len(positions),
        ]
        for start, stop in pairwise(np.unique(chunk_bounds)):
            windows = _context_windows(padded, positions[start:stop])
            windows = windows.reshape(
                -1, min(STEP_TOKENS, stop - start), 1 + CONTEXT_SIZE
            )
            num_steps, batch_size, _ = windows.shape
            target_classes = class_ids.take(windows[..., 0])
            noise_slots = rng.integers(
                NOISE_TABLE_SIZE, size=(num_steps, 2, batch_size, NOISE_SAMPLES)
            )
            token_slots, class_slots = noise_slots.transpose(1, 3, 0, 2)
            noise_tokens = [
                noise_tables.take(NOISE_TABLE_SIZE * target_classes + slots)
                for slots in token_slots
            ]
            noise_classes = noise_tables[-1].take(class_slots)
            candidates = [
                windows[..., 0],
                *noise_tokens,
                len(class_ids) + target_classes,
                *noise_classes,
            ]
            yield from zip(
                windows[..., 1:].astype(np.int64), np.stack(candidates, axis=-1)
            )


def _tile_by_class(class_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return positions grouped into single-class tiles in class order, and the tile count per class.

    Each class's last tile is padded by repeating its last position.
    """
    order = np.argsort(class_ids.astype(np.uint16), kind="stable")
    class_sizes = np.bincount(class_ids)
    repeats = np.ones(len(order), np.int64)
    np.add.at(repeats, np.cumsum(class_sizes) - 1, -class_sizes % TILE_SIZE)
    return order.repeat(repeats).reshape(-1, TILE_SIZE), -(-class_sizes // TILE_SIZE)


def _predict_vectors(
    contexts: np.ndarray, input_emb: np.ndarray, context_weights: np.ndarray
) -> np.ndarray:
    """Return one matrix per tile of contexts, with the predicted vectors as its columns."""
    predicted = np.empty((len(contexts), DIMENSIONS, TILE_SIZE), np.float32)
    step = SCORES_PER_CHUNK // (TILE_SIZE * len(context_weights))
    for start in range(0, len(contexts), step):
        context_emb = input_emb.take(contexts[start : start + step], axis=0).reshape(
            -1, TILE_SIZE, len(context_weights)
        )
        predicted[start : start + step] = context_weights.T @ context_emb.mT
    return predicted


def _log_softmax(
    predicted: np.ndarray,
    output_emb: np.ndarray,
    priors: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return the log probabilities of `targets` under a softmax of dot products weighted by `priors`.

    The max logit is subtracted only for the rare predictions whose sum risks overflow or underflow.
    """
    step = max(1, SCORES_PER_CHUNK // (TILE_SIZE * len(output_emb)))
    row_offsets = np.arange(len(targets)) % step * len(output_emb)
    flat_indices = (row_offsets[:, None] + targets) * TILE_SIZE + np.arange(TILE_SIZE)
    target_logits, exp_sums = np.empty((2, *targets.shape), np.float32)
    buffer = np.empty((step, len(output_emb), TILE_SIZE), predicted.dtype)
    with np.errstate(over="ignore", divide="ignore"):
        for start in range(0, len(targets), step):
            chunk = slice(start, start + step)
            logits = np.matmul(
                output_emb, predicted[chunk], out=buffer[: len(targets) - start]
            )
            target_logits[chunk] = logits.take(flat_indices[chunk])
            np.matmul(priors, np.exp(logits, out=logits), out=exp_sums[chunk])
        log_normalizers = np.log(exp_sums, dtype=float)
    for tile, column in zip(
        *np.divmod(np.flatnonzero(np.abs(log_normalizers) > 60), TILE_SIZE)
    ):
        logits = output_emb @ predicted[tile, :, column].astype(float)
        log_normalizers[tile, column] = logits.max() + np.log(
            np.exp(logits - logits.max()) @ priors
        )
    return target_logits - log_normalizers + np.log(priors).take(targets)


def _pad_sequences(
    tokens: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with end tokens and return the padded array and its non-padding positions."""
    starts = lengths_to_offsets(lengths + CONTEXT_SIZE)
    positions = expand_ranges(starts[:-1] + CONTEXT_SIZE, lengths)
    padded = np.full(starts[-1], END_TOKEN, tokens.dtype)
    padded[positions] = tokens
    return padded, positions


def _context_windows(padded: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the token at each position followed by its preceding context, nearest first."""
    # Gathering each window as a single element is faster than gathering its tokens individually.
    windows = sliding_window_view(padded, CONTEXT_SIZE + 1).view(
        f"V{(CONTEXT_SIZE + 1) * padded.itemsize}"
    )
    return windows[:, 0][positions - CONTEXT_SIZE][..., None].view(padded.dtype)[
        ..., ::-1
    ]


def _add_rows(
    matrix: np.ndarray, row_indices: np.ndarray, scales: np.ndarray, updates: np.ndarray
) -> None:
    """Scatter-add `scales` times `updates` into `matrix` in place. `row_indices` may repeat.

    With fewer updates than indices, each update applies to an equal-length run of indices. Floats
    are paired as complex64 for speed, and added one pair at a time to keep the rows in the CPU cache.
    """
    num_pairs = DIMENSIONS // 2
    flat_matrix = matrix.ravel().view(np.complex64)
    row_offsets = row_indices.ravel() * np.int64(num_pairs)
    scales = scales.ravel().astype(np.complex64)
    for pair_index, values in enumerate(
        updates.view(np.complex64).reshape(-1, num_pairs).T.copy()
    ):
        if len(values) < len(scales):
            values = values.repeat(len(scales) // len(values))
        values *= scales
        np.add.at(flat_matrix[pair_index:], row_offsets, values)
