"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for BIO span tagging.

``features[template, token]`` is the value of a feature template at a token. Sequences are concatenated and
delimited by the offsets in ``bounds``. Each has an implicit OUTSIDE state before its start and after its end.
"""

from typing import NamedTuple

import numpy as np

from hopweave.llm.arrays import concat_ranges

OUTSIDE, BEGIN, INSIDE = range(3)


class ChainModel(NamedTuple):
    """``weights[template, value]`` scores BEGIN and INSIDE relative to OUTSIDE; ``transitions[a, b]`` scores a -> b."""

    weights: np.ndarray
    transitions: np.ndarray


def emissions(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the BEGIN and INSIDE emission scores for each token. The OUTSIDE score is fixed at zero."""
    return sum(table.take(values, axis=0) for table, values in zip(weights, features))


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> list[int]:
    """Return the highest-scoring tag path for one sequence of emission scores."""
    best_scores = np.array([0.0, -np.inf, -np.inf])
    backpointers = []
    for emission in np.pad(scores, ((0, 0), (1, 0))):
        path_scores = best_scores[:, None] + transitions
        backpointers.append(path_scores.argmax(axis=0).tolist())
        best_scores = path_scores.max(axis=0) + emission
    tags = [int((best_scores + transitions[:, OUTSIDE]).argmax())]
    for backpointer in reversed(backpointers[1:]):
        tags.append(backpointer[tags[-1]])
    return tags[::-1]


def decode(
    scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the Viterbi tags for all sequences.

    A span on the best path scores higher than the same tokens tagged OUTSIDE. A token that is in no window
    with a positive upper bound on that gain must therefore be OUTSIDE, so Viterbi only runs on the segments
    between such tokens. The result is identical to decoding without pruning.
    """
    exit_scores = transitions[:, OUTSIDE]
    max_bonus = (
        transitions - exit_scores[:, None] + exit_scores - exit_scores[OUTSIDE]
    ).max(axis=0)
    gains = np.maximum(
        scores[:, 0] + max_bonus[BEGIN], scores[:, 1] + max_bonus[INSIDE]
    )
    cum_gains = np.concatenate([[0.0], np.cumsum(gains, dtype=np.float64)])
    candidates = np.flatnonzero(
        np.maximum.accumulate(cum_gains[:0:-1])[::-1]
        > np.minimum.accumulate(cum_gains[:-1])
    )
    segment_ids = (
        candidates
        - np.arange(len(candidates))
        + np.searchsorted(bounds, candidates, "right")
    )
    tags = np.full(len(scores), OUTSIDE, np.int8)
    for tokens in filter(
        len, np.split(candidates, np.flatnonzero(np.diff(segment_ids)) + 1)
    ):
        tags[tokens] = viterbi(scores[tokens], transitions)
    return tags


def _forward_backward(
    potentials: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute tag marginals and expected transition counts from ``potentials[position, sequence, tag]``."""

    def normalize(values: np.ndarray) -> np.ndarray:
        return values / values.sum(axis=-1, keepdims=True)

    exp_transitions = np.exp(transitions)
    forward = potentials.copy()
    backward = potentials.copy()
    for pos in range(1, len(potentials)):
        forward[pos] = normalize(forward[pos - 1] @ exp_transitions * potentials[pos])
        backward[-pos - 1] = normalize(
            backward[-pos] @ exp_transitions.T * potentials[-pos - 1]
        )
    joint = forward[:-1, :, :, None] * exp_transitions * backward[1:, :, None, :]
    joint /= joint.sum(axis=(2, 3), keepdims=True)
    return joint.sum(axis=3), joint.sum(axis=(0, 1))


def _gradient(
    model: ChainModel, features: np.ndarray, tags: np.ndarray, lengths: np.ndarray
) -> tuple:
    """Return the negative log-likelihood gradients for each token's two emission scores and for the transitions."""
    padded_idx = concat_ranges(np.ones_like(lengths), lengths), np.repeat(
        np.arange(len(lengths)), lengths
    )
    gold = np.full((lengths.max() + 2, len(lengths)), OUTSIDE)
    gold[padded_idx] = tags
    potentials = np.zeros((*gold.shape, 3))
    potentials[..., OUTSIDE] = 1
    potentials[(*padded_idx, slice(BEGIN, None))] = np.exp(
        emissions(model.weights, features), dtype=np.float64
    )
    marginals, expected_counts = _forward_backward(potentials, model.transitions)
    observed_counts = np.bincount(
        (3 * gold[:-1] + gold[1:]).ravel(), minlength=9
    ).reshape(3, 3)
    return (marginals[padded_idx] - np.eye(3)[tags])[
        :, BEGIN:
    ], expected_counts - observed_counts


def fit(
    features: np.ndarray,
    tags: np.ndarray,
    bounds: np.ndarray,
    n_values: int,
    epochs: int = 5,
    batch_size: int = 64,
    learning_rate: float = 0.3,
) -> ChainModel:
    """Maximize the conditional likelihood of ``tags`` with AdaGrad, using a deterministic batch order."""
    model = ChainModel(
        np.zeros((len(features), n_values, 2), np.float32), np.zeros((3, 3))
    )
    weights = model.weights.reshape(-1, 2)
    transitions = model.transitions
    weight_sq_grads = np.ones_like(weights)
    transition_sq_grads = np.ones_like(transitions)
    template_offsets = n_values * np.arange(len(features))[:, None]
    lengths = np.diff(bounds)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        order = rng.permutation(len(lengths))
        for batch in (
            order[start : start + batch_size]
            for start in range(0, len(order), batch_size)
        ):
            tokens = concat_ranges(bounds[batch], lengths[batch])
            token_grads, transition_grads = _gradient(
                model, features[:, tokens], tags[tokens], lengths[batch]
            )
            rows, inverse = np.unique(
                (features[:, tokens] + template_offsets).ravel(), return_inverse=True
            )
            grads = np.column_stack(
                [
                    np.bincount(inverse, np.tile(grad, len(features)))
                    for grad in token_grads.T
                ]
            )
            weight_sq_grads[rows] += grads**2
            weights[rows] -= learning_rate * grads / np.sqrt(weight_sq_grads[rows])
            transition_sq_grads += transition_grads**2
            transitions -= (
                learning_rate * transition_grads / np.sqrt(transition_sq_grads)
            )
    return model
