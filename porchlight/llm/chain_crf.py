"""A binary linear-chain conditional random field, vectorized across sequences.

See Lafferty et al., "Conditional Random Fields" (2001). With two labels, each message is a single
log-odds value. Each timestep is computed for all sequences at once.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from porchlight.llm import arrays
from porchlight.llm.training import minimise, sigmoid


@dataclass(frozen=True)
class ChainCRF:
    """A binary linear-chain CRF.

    The emission score of label 1 is ``features @ weights``, and the transition score is
    ``transitions[from, to]``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
        l2_penalty: float = 0.1,
    ) -> "ChainCRF":
        """Fit the model to 0/1 labels by maximizing the L2-regularized log-likelihood."""
        labels = labels.astype(np.int64)
        timesteps = _indices_by_timestep(bounds)
        next_idx = np.flatnonzero(arrays.positions_in_group(bounds))
        transition_counts = np.bincount(
            2 * labels[next_idx - 1] + labels[next_idx], minlength=4
        )
        observed = np.concatenate([labels @ features, transition_counts])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            emissions = features @ params[:-4]
            transitions = params[-4:].reshape(2, 2)
            forward, backward = _forward_backward(emissions, transitions, timesteps)
            prev_logits = forward[next_idx - 1]
            next_logits = (emissions + backward)[next_idx]
            log_partition = np.logaddexp(
                0, forward[bounds[1:][np.diff(bounds) > 0] - 1]
            ).sum()
            log_partition += np.logaddexp(
                transitions[0, 0], prev_logits + transitions[1, 0]
            ).sum()
            pair_scores = np.stack(
                [
                    np.zeros_like(next_logits),
                    next_logits,
                    prev_logits,
                    prev_logits + next_logits,
                ]
            )
            pair_scores += transitions.reshape(4, 1)
            pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
            expected = np.concatenate(
                [
                    sigmoid(forward + backward) @ features,
                    (pair_scores / pair_scores.sum(axis=0)).sum(axis=1),
                ]
            )
            loss = log_partition - observed @ params + l2_penalty * params @ params / 2
            return loss, expected - observed + l2_penalty * params

        fitted_params = minimise(objective, features.shape[1] + 4, max_steps=150)
        return cls(fitted_params[:-4], fitted_params[-4:].reshape(2, 2))

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each element's marginal probability of label 1, given its full sequence."""
        emissions = (features * self.weights).sum(axis=1)
        forward, backward = _forward_backward(
            emissions, self.transitions, _indices_by_timestep(bounds)
        )
        return sigmoid(forward + backward)


def _indices_by_timestep(bounds: np.ndarray) -> list[np.ndarray]:
    """Group the element indices of all sequences by timestep, skipping the first timestep."""
    positions = arrays.positions_in_group(bounds)
    order = np.argsort(positions, kind="stable")
    return [
        order[start:end]
        for start, end in pairwise(arrays.run_bounds(positions[order])[1:])
    ]


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, timesteps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each element's forward and backward messages as log-odds of label 1.

    The forward message covers the sequence up to and including the element, and the backward
    message covers the rest.
    """
    forward = emissions.astype(float)
    backward = np.zeros(len(emissions))
    for idx in timesteps:
        forward[idx] += _propagate_message(forward[idx - 1], transitions)
    for idx in reversed(timesteps):
        backward[idx - 1] = _propagate_message(
            emissions[idx] + backward[idx], transitions.T
        )
    return forward, backward


def _propagate_message(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    to_zero, to_one = np.logaddexp(
        transitions[0, :, None], log_odds + transitions[1, :, None]
    )
    return to_one - to_zero
