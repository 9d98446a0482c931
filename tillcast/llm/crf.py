"""A binary linear-chain conditional random field (CRF): training on a bounded sample, and Viterbi decoding.

The score of a label sequence is the sum of ``weights @ features`` over the positions labelled 1, plus the transition
score ``moves[a, b]`` for each transition from label ``a`` to label ``b``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

FIT_STEPS = 80


class LinearChainCRF(NamedTuple):
    weights: np.ndarray
    moves: np.ndarray


def viterbi(features: np.ndarray, model: LinearChainCRF) -> list[bool]:
    """Return the highest-scoring label sequence. Ties go to label 0."""
    if not len(features):
        return []
    (trans_00, trans_01), (trans_10, trans_11) = model.moves.tolist()
    score_1, *emissions = (features @ model.weights).tolist()
    score_0, backpointers = 0.0, []
    for emission in emissions:
        backpointers.append(
            (
                score_1 + trans_10 > score_0 + trans_00,
                score_1 + trans_11 > score_0 + trans_01,
            )
        )
        score_0, score_1 = (
            max(score_0 + trans_00, score_1 + trans_10),
            max(score_0 + trans_01, score_1 + trans_11) + emission,
        )
    labels = [score_1 > score_0]
    for best_previous in reversed(backpointers):
        labels.append(best_previous[labels[-1]])
    return labels[::-1]


def _log_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply batches of 2x2 matrices in log space. Each product is rescaled, so it is only correct up to a factor."""
    product = np.logaddexp(left[:, :, :1] + right[:, :1], left[:, :, 1:] + right[:, 1:])
    return product - product[:, :1, :1]


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Return cumulative log-space matrix products, using a prefix scan with linear work and few array operations."""
    products = matrices.copy()
    if len(matrices) > 1:
        products[1::2] = _prefix_products(_log_matmul(matrices[:-1:2], matrices[1::2]))
        products[2::2] = _log_matmul(products[1:-1:2], matrices[2::2])
    return products


def likelihood_gradient(
    model: LinearChainCRF,
    features: np.ndarray,
    labels: np.ndarray,
    has_previous: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood gradient with the forward-backward algorithm.

    The result holds observed minus expected counts for the feature weights, followed by those for the transitions.
    Sequences are concatenated rather than padded, so the cost depends only on their total length. ``has_previous`` is
    false at the start of each sequence.
    """
    log_potentials = model.moves * has_previous[:, None, None] + (
        features @ model.weights
    )[:, None, None] * [0, 1]
    forward = np.vstack([[0, 0], _prefix_products(log_potentials)[:-1, 0]])
    backward = np.vstack(
        [_prefix_products(log_potentials[::-1].transpose(0, 2, 1))[::-1][1:, 0], [0, 0]]
    )
    scores = forward[:, :, None] + log_potentials + backward[:, None, :]
    marginals = np.exp(scores - scores.max(axis=(1, 2), keepdims=True))
    marginals /= marginals.sum(axis=(1, 2), keepdims=True)
    transition_counts = np.bincount(
        (2 * np.roll(labels, 1) + labels)[has_previous], minlength=4
    )
    return np.r_[
        (labels - marginals[:, :, 1].sum(axis=1)) @ features,
        transition_counts - marginals[has_previous].sum(axis=0).ravel(),
    ]


def fit_crf(
    sequences: Sequence[tuple[Sequence, Sequence[bool]]], prior: LinearChainCRF
) -> LinearChainCRF:
    """Fit the MAP model to (features, labels) sequences, with a unit-variance Gaussian prior centred on ``prior``.

    Uses resilient propagation (Rprop), which needs no learning rate. Returns ``prior`` if there are no sequences.
    """
    if not sequences:
        return prior
    features = np.vstack([x for x, _ in sequences])
    labels = np.hstack([y for _, y in sequences]).astype(int)
    has_previous = np.hstack([np.arange(len(y)) > 0 for _, y in sequences])
    prior_params = np.r_[prior.weights, prior.moves.ravel()]
    params = prior_params.copy()
    step_sizes = np.full(len(prior_params), 0.1)
    last_signs = np.zeros(len(prior_params))
    model = LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))
    for _ in range(FIT_STEPS):
        signs = np.sign(
            likelihood_gradient(model, features, labels, has_previous)
            - (params - prior_params)
        )
        sign_agreement = signs * last_signs
        step_sizes *= np.select(
            [sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0
        )
        last_signs = np.where(sign_agreement < 0, 0, signs)
        params += last_signs * step_sizes
    return model
