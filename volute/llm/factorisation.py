"""A factorisation machine for binary classification (Rendle, ICDM 2010).

Each feature has a linear weight and a short latent vector; two features interact through their vectors' dot product.
The sum over all pairs is half of (square of the sum minus sum of the squares), so scoring takes linear time.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from volute.llm.batches import offsets_to_parent_indices
from volute.llm.features import N_STATISTICS, N_FEATURE_SLOTS, Features

_MINIBATCH_SIZE = 32
# AdaGrad learning rates. Word features have small values, so their weights need the highest rate.
_WORD_RATE, _OTHER_RATE = 0.3, 0.1
_DECAY = 1e-3


@dataclass(frozen=True)
class Machine:
    """A factorisation machine. Each row of ``parameters`` holds a weight and its latent factors: sparse slots first,
    then statistics, then the intercept. Statistics are standardised as ``(x - centre) / spread``.
    """

    parameters: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def untrained(
        cls, rank: int, centre: np.ndarray, spread: np.ndarray, log_odds: float
    ) -> "Machine":
        parameters = np.random.default_rng(0).normal(
            0, 0.02, (N_FEATURE_SLOTS + N_STATISTICS + 1, 1 + rank)
        )
        parameters[:, 0] = parameters[-1] = 0
        parameters[-1, 0] = log_odds
        return cls(parameters.astype(np.float32), centre, spread)

    def probabilities(self, features: Features) -> np.ndarray:
        return self._forward(features, self._dense(features))[0]

    def trained(self, examples: pa.RecordBatch, epochs: int, seed: int) -> "Machine":
        """Return a copy of the model trained with AdaGrad to minimise log loss on ``Features`` rows with a ``label``."""
        model = replace(self, parameters=self.parameters.copy())
        rng = np.random.default_rng(seed)
        learning_rates = np.full(self.parameters.shape, _OTHER_RATE, np.float32)
        learning_rates[:N_FEATURE_SLOTS, 0] = _WORD_RATE
        squared_grad_sums = np.full_like(learning_rates, 0.01)
        order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
        for start in range(0, len(order), _MINIBATCH_SIZE):
            minibatch = examples.take(order[start : start + _MINIBATCH_SIZE])
            rows, gradient = model._gradient(
                Features.from_arrow(minibatch), minibatch["label"].to_numpy()
            )
            squared_grad_sums[rows] += gradient**2
            model.parameters[rows] -= (
                learning_rates[rows] * gradient / np.sqrt(squared_grad_sums[rows])
            )
        return model

    def _dense(self, features: Features) -> np.ndarray:
        standardised = np.clip((features.statistics - self.centre) / self.spread, -5, 5)
        return np.column_stack([standardised, np.ones(len(standardised))])

    def _forward(
        self, features: Features, dense: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's probability of label 1 and the value-weighted sum of its latent factors."""
        starts = features.offsets[:-1]
        dense_terms = dense[:, :, None] * self.parameters[N_FEATURE_SLOTS:]
        sparse_terms = (
            self.parameters.take(features.slots, axis=0) * features.values[:, None]
        )
        sums = np.add.reduceat(sparse_terms, starts) + dense_terms.sum(axis=1)
        sparse_squares = np.add.reduceat(
            np.einsum("ij,ij->i", sparse_terms[:, 1:], sparse_terms[:, 1:]), starts
        )
        pairwise = (
            (sums[:, 1:] ** 2).sum(axis=1)
            - sparse_squares
            - (dense_terms[:, :, 1:] ** 2).sum(axis=(1, 2))
        ) / 2
        return np.exp(-np.logaddexp(0, -(sums[:, 0] + pairwise))), sums[:, 1:]

    def _gradient(
        self, features: Features, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the parameter rows active in the batch, and the gradient of each."""
        dense = self._dense(features)
        probabilities, factor_sums = self._forward(features, dense)
        dense_doc_indices, dense_rows = np.divmod(np.arange(dense.size), dense.shape[1])
        doc_indices = np.concatenate(
            [offsets_to_parent_indices(features.offsets), dense_doc_indices]
        )
        rows = np.concatenate([features.slots, N_FEATURE_SLOTS + dense_rows])
        values = np.concatenate([features.values, dense.ravel()])
        other_factor_sums = (
            factor_sums[doc_indices] - self.parameters[rows, 1:] * values[:, None]
        )
        partials = (
            np.vstack([np.ones(len(rows)), other_factor_sums.T])
            * (probabilities - labels)[doc_indices]
            * values
        )
        active_rows, inverse = np.unique(rows, return_inverse=True)
        gradient = np.column_stack(
            [np.bincount(inverse, partial) for partial in partials]
        )
        return active_rows, gradient + _DECAY * self.parameters[active_rows]
