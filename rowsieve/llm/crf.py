"""A linear-chain conditional random field (CRF) with binary labels: off (0) and on (1)."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np

Chain = Sequence[Collection[str]]

_LEARNING_RATE = 0.25
_MOMENTUM_DECAY = 0.9
_SCALE_DECAY = 0.99


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: ``weights`` score the on label; ``transitions[a][b]`` scores b after a."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, chain: Chain) -> list[bool]:
        """Return the most likely label sequence using Viterbi decoding. Ties resolve to off."""
        (off_off, off_on), (on_off, on_on) = self.transitions
        weights = self.weights
        emissions = [
            sum(weights[name] for name in item if name in weights) for item in chain
        ]
        if not emissions:
            return []

        off, on, backpointers = 0.0, emissions[0], []
        for emission in emissions[1:]:
            backpointers.append(
                (on + on_off > off + off_off, on + on_on > off + off_on)
            )
            off, on = (
                max(off + off_off, on + on_off),
                max(off + off_on, on + on_on) + emission,
            )
        labels = [on > off]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]


class ChainLikelihood:
    """The log-likelihood of labelled chains, as a function of the parameters.

    The parameter vector holds one weight per feature in ``names``, then the four transition scores.
    """

    def __init__(
        self, chains: Sequence[Chain], labels: Sequence[Sequence[bool]]
    ) -> None:
        items = [item for chain in chains for item in chain]
        self.names = sorted({name for item in items for name in item})
        feature_ids = {name: index for index, name in enumerate(self.names)}
        self._features = np.array(
            [feature_ids[name] for item in items for name in item], int
        )
        self._owners = np.repeat(np.arange(len(items)), [len(item) for item in items])
        self._labels = np.array([label for chain in labels for label in chain], int)

        # Vectorize across chains: each step holds the indices of all items at that position.
        lengths = np.array([len(chain) for chain in chains if len(chain)], int)
        starts = np.cumsum(lengths) - lengths
        self._steps = [
            starts[lengths > pos] + pos for pos in range(1, lengths.max(initial=0))
        ]
        self._followers = np.concatenate([np.empty(0, int), *self._steps])
        self._last_items = starts + lengths - 1
        self._lengths = lengths

    def value_and_gradient(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the log-likelihood and its gradient with the forward-backward algorithm."""
        n_items = len(self._labels)
        successors = self._followers
        labels = self._labels
        transitions = parameters[-4:].reshape(2, 2)
        emissions = np.zeros((n_items, 2))
        emissions[:, 1] = np.bincount(self._owners, parameters[self._features], n_items)

        forward = emissions.copy()
        backward = emissions.copy()
        for indices in self._steps:
            forward[indices] += _log_matmul(forward[indices - 1], transitions)
        for indices in reversed(self._steps):
            backward[indices - 1] += _log_matmul(backward[indices], transitions.T)
        chain_log_z = np.logaddexp(*forward[self._last_items].T)
        item_log_z = np.repeat(chain_log_z, self._lengths)

        marginals = np.exp(
            forward[:, 1] + backward[:, 1] - emissions[:, 1] - item_log_z
        )
        pair_scores = (
            forward[successors - 1, :, None]
            + transitions
            + backward[successors, None, :]
        )
        expected_pairs = (
            np.exp(pair_scores - item_log_z[successors, None, None]).sum(axis=0).ravel()
        )
        observed_pairs = np.bincount(
            2 * labels[successors - 1] + labels[successors], minlength=4
        )

        log_likelihood = (
            emissions[:, 1] @ labels
            + parameters[-4:] @ observed_pairs
            - chain_log_z.sum()
        )
        weight_gradient = np.bincount(
            self._features, (labels - marginals)[self._owners], len(self.names)
        )
        return log_likelihood, np.concatenate(
            [weight_gradient, observed_pairs - expected_pairs]
        )


def fit_chain_model(
    chains: Sequence[Chain],
    labels: Sequence[Sequence[bool]],
    l2_penalty: float = 0.3,
    n_steps: int = 120,
) -> ChainModel:
    """Fit an L2-regularised CRF with Adam. With no training data, the model always predicts off."""
    likelihood = ChainLikelihood(chains, labels)
    parameters = np.zeros(len(likelihood.names) + 4)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, n_steps + 1):
        gradient = (
            likelihood.value_and_gradient(parameters)[1] - l2_penalty * parameters
        )
        first_moment += (1 - _MOMENTUM_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SCALE_DECAY) * (gradient**2 - second_moment)
        rms = np.sqrt(second_moment / (1 - _SCALE_DECAY**step)) + 1e-8
        parameters += _LEARNING_RATE * first_moment / (1 - _MOMENTUM_DECAY**step) / rms
    weights = dict(zip(likelihood.names, parameters.tolist()))
    return ChainModel(weights, parameters[-4:].reshape(2, 2).tolist())


def _log_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply two matrices in log space."""
    return np.logaddexp(rows[:, :1] + matrix[0], rows[:, 1:] + matrix[1])
