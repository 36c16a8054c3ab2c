"""Small linear classifiers, fitted on samples of bounded size."""

from __future__ import annotations

import numpy as np

_NEWTON_STEPS = 50
_GRADIENT_STEPS = 150
_BATCH_ROWS = 2_048


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss using Newton's method, and return its weights and bias."""
    signs = np.where(is_positive, 1.0, -1.0)
    l2_penalty = np.append(np.ones(features.shape[1]), 1e-6)

    def compute_slack(params: np.ndarray) -> np.ndarray:
        return np.maximum(1 - signs * (features @ params[:-1] + params[-1]), 0)

    def compute_loss(params: np.ndarray) -> float:
        return l2_penalty @ params**2 + sample_weights @ compute_slack(params) ** 2

    params = np.zeros(len(l2_penalty))
    for _ in range(_NEWTON_STEPS):
        support_indices = np.flatnonzero(compute_slack(params))
        hessian = np.diag(l2_penalty)
        rhs = np.zeros(len(l2_penalty))
        for batch_indices in np.split(
            support_indices, range(_BATCH_ROWS, len(support_indices), _BATCH_ROWS)
        ):
            design_matrix = np.column_stack(
                [features[batch_indices], np.ones(len(batch_indices))]
            )
            hessian += (design_matrix.T * sample_weights[batch_indices]) @ design_matrix
            rhs += (
                sample_weights[batch_indices] * signs[batch_indices]
            ) @ design_matrix
        step = np.linalg.solve(hessian, rhs) - params
        loss = compute_loss(params)
        while compute_loss(params + step) > loss and np.abs(step).max() > 1e-9:
            step /= 2
        params += step
        if np.abs(step).max() < 1e-6:
            break
    return params[:-1], float(params[-1])


def fit_platt(
    scores: np.ndarray, is_positive: np.ndarray, l2_penalty: float = 0.01
) -> np.ndarray:
    """Fit Platt scaling to map score columns to probabilities, and return the weights followed by the bias."""
    n_positive = np.count_nonzero(is_positive)
    n_negative = np.count_nonzero(~is_positive)
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([scores, np.ones(len(scores))])
    params = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design_matrix @ params)
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + l2_penalty * np.eye(len(params))
        step = np.linalg.solve(
            hessian, design_matrix.T @ (targets - probs) - l2_penalty * params
        )
        params += step / max(1, np.abs(step).max())
    return params


def fit_softmax(
    features: np.ndarray, labels: np.ndarray, n_classes: int, l2_penalty: float
) -> np.ndarray:
    """Fit a multinomial logistic regression using AdaGrad.

    Returns one row of weights per feature, followed by a row of biases.
    """
    design_matrix = np.column_stack([features, np.ones(len(features), np.float32)])
    targets = np.eye(n_classes, dtype=np.float32)[labels]
    weights = np.zeros((design_matrix.shape[1], n_classes), np.float32)
    squared_gradient_sum = np.full_like(weights, 1e-6)
    for _ in range(_GRADIENT_STEPS):
        gradient = (
            design_matrix.T
            @ (softmax(design_matrix @ weights) - targets)
            / len(design_matrix)
        )
        gradient[:-1] += l2_penalty * weights[:-1]
        squared_gradient_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_gradient_sum)
    return weights
