"""A maximum-entropy model over hashed features, with a class-factored softmax.

An outcome is predicted hierarchically: class, then subclass, and so on, with ``branching`` choices per level
(Goodman, "Classes for fast maximum entropy training", 2001). Each (feature, parent class) pair hashes to one row
of a fixed-size table, which holds a weight for each choice (Mikolov et al., "Strategies for training large scale
neural network language models", 2011). Updates are sparse: a batch touches only the rows of its own features. With
all weights zero, the model reduces to its prior.
"""

from collections.abc import Iterator
from functools import reduce
from operator import iadd

import numpy as np

from tickloom.llm.arrays import mix64

_MAX_LOGIT = 30
_CACHE_LINE_BYTES = 64


class ClassFactoredSoftmax:
    """Hierarchical softmax over ``branching ** levels`` outcomes, with prior ``prior_mass``.

    The number of rows in ``weights`` must be a power of two. The model keeps its own float32 copy of the weights.
    """

    def __init__(self, prior_mass: np.ndarray, weights: np.ndarray):
        self.weights = _aligned_copy(weights)
        self.branching = weights.shape[1]
        self._levels = []
        class_ids = np.arange(len(prior_mass))
        while len(prior_mass) > 1:
            child_mass = prior_mass.reshape(-1, self.branching)
            prior_mass = child_mass.sum(axis=1)
            salts = mix64(
                np.arange(len(prior_mass), 2 * len(prior_mass), dtype=np.uint64)
            ) >> np.uint64(32)
            class_ids, choices = np.divmod(class_ids, self.branching)
            self._levels.append(
                (
                    class_ids,
                    choices,
                    (child_mass / prior_mass[:, None]).astype(np.float32),
                    salts.view(np.int64),
                )
            )

    def log_gain(self, features: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
        """Return ``ln(probability / prior)`` for each outcome. ``features`` has one column per outcome."""
        gain = np.zeros(len(outcomes))
        for _, target_indices, prior, scores, normalizer in self._steps(
            features, outcomes
        ):
            gain += np.log(
                scores.take(target_indices) / normalizer / prior.take(target_indices)
            )
        return gain

    def learn(
        self,
        features: np.ndarray,
        outcomes: np.ndarray,
        update_counts: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Take one gradient step on a batch. Per-row step sizes decay with ``update_counts``, incremented in place."""
        for rows, target_indices, _, gradient, normalizer in self._steps(
            features, outcomes
        ):
            gradient /= self._for_each_choice(normalizer)
            gradient.reshape(-1)[target_indices] -= 1
            previous_counts = update_counts.take(rows)
            np.add.at(update_counts, rows.ravel(), 1.0)
            batch_counts = (total_counts := update_counts.take(rows)) - previous_counts
            # Also scale by the count within this batch, so that repeated identical examples do not overshoot.
            step_sizes = (learning_rate / np.sqrt(total_counts * batch_counts)).astype(
                np.float32
            )
            for feature_rows, step_size, is_unique in zip(
                rows, step_sizes, batch_counts == 1
            ):
                for subtract, mask in (
                    (self._subtract_rows, is_unique),
                    (self._subtract_cells, ~is_unique),
                ):
                    example_indices = mask.nonzero()[0]
                    updates = gradient.take(example_indices, axis=0)
                    updates *= self._for_each_choice(step_size.take(example_indices))
                    subtract(feature_rows.take(example_indices), updates)

    def _for_each_choice(self, values: np.ndarray) -> np.ndarray:
        """Repeat each value once per choice, which is faster than broadcasting along such a short axis."""
        return values.repeat(self.branching).reshape(-1, self.branching)

    def _subtract_rows(self, rows: np.ndarray, updates: np.ndarray) -> None:
        """Subtract ``updates`` from distinct weight rows, writing each row as one contiguous block."""
        row_dtype = np.dtype((np.void, self.weights.strides[0]))
        new_weights = self.weights.take(rows, axis=0)
        new_weights -= updates
        self.weights.view(row_dtype).reshape(-1)[rows] = new_weights.view(
            row_dtype
        ).reshape(-1)

    def _subtract_cells(self, rows: np.ndarray, updates: np.ndarray) -> None:
        """Subtract ``updates`` from rows that may repeat. A complex view updates two adjacent weights at once."""
        table = self.weights.view(np.float32 if self.branching % 2 else np.complex64)
        flat_indices = np.arange(table.shape[1])[:, None] + rows * table.shape[1]
        np.subtract.at(
            table.reshape(-1), flat_indices.ravel(), updates.view(table.dtype).T.ravel()
        )

    def _steps(
        self, features: np.ndarray, outcomes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each level's weight row indices, flat target indices, priors, unnormalized scores and normalizers."""
        ones = np.ones(self.branching, np.float32)
        example_offsets = np.arange(len(outcomes)) * self.branching
        for class_ids, choices, priors, salts in self._levels:
            parent_ids = class_ids.take(outcomes)
            rows = features + salts.take(parent_ids) & len(self.weights) - 1
            prior = priors.take(parent_ids, axis=0)
            logits = (
                reduce(iadd, (self.weights.take(row, axis=0) for row in rows))
                if len(rows)
                else 0 * prior
            )
            if max(logits.max(initial=0), -logits.min(initial=0)) > _MAX_LOGIT:
                logits = logits.clip(-_MAX_LOGIT, _MAX_LOGIT)
            scores = np.exp(logits, out=logits)
            scores *= prior
            yield rows, example_offsets + choices.take(
                outcomes
            ), prior, scores, np.einsum("ij,j->i", scores, ones)


def _aligned_copy(weights: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so that fetching a row of 16 weights reads one cache line instead of two."""
    buffer = np.empty(4 * weights.size + _CACHE_LINE_BYTES, np.uint8)
    aligned = np.ndarray(
        weights.shape, np.float32, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )
    aligned[:] = weights
    return aligned
