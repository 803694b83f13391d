"""Elastic-net logistic regression on binary features, for a sample of bounded size."""

import numpy as np

_ROWS_PER_BATCH = 2048
_NEW_FEATURES_PER_STEP = 24
_MAX_STEPS = 60
_MAX_SWEEPS = 50
_TOLERANCE = 1e-6


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    l1: np.ndarray,
) -> np.ndarray:
    """Minimize a quadratic approximation around ``initial_weights`` plus an L1 penalty."""
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(_MAX_SWEEPS):
        progress = 0.0
        for j, (curvature, penalty) in enumerate(
            zip(hessian.diagonal().tolist(), l1.tolist())
        ):
            rho = curvature * weights[j] - gradient[j]
            if (
                delta := (rho - min(max(rho, -penalty), penalty)) / curvature
                - weights[j]
            ):
                weights[j] += delta
                gradient += delta * hessian[j]
                progress += curvature * delta * delta
        if progress < _TOLERANCE / 100:
            break
    return weights


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    l1: float,
    l2: float = 0.0,
    scales: np.ndarray | float = 1.0,
) -> tuple[float, np.ndarray]:
    """Fit the bias and weights that minimize mean log loss plus the elastic-net penalty, using proximal Newton steps.

    ``features`` is a boolean matrix with a row per example and a column per feature, scaled by ``scales``. Unless both
    classes are present, the weights are zero and the bias is the smoothed log-odds of the positive class.
    """
    n_rows, n_features = features.shape
    weights = np.append(
        np.log((labels.sum() + 0.5) / (n_rows - labels.sum() + 0.5)),
        np.zeros(n_features),
    )
    if not 0 < labels.sum() < n_rows:
        return float(weights[0]), weights[1:]

    features = np.column_stack([np.ones(n_rows, bool), features])
    scales, is_penalised = (
        np.append(1.0, np.broadcast_to(scales, n_features)),
        np.arange(n_features + 1) > 0,
    )
    lasso = l1 * is_penalised
    ridge = l2 * is_penalised
    batches = [
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, n_rows, _ROWS_PER_BATCH)
    ]

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray]:
        nonzero = np.flatnonzero(weights)
        margins = np.concatenate(
            [
                features[batch, nonzero] @ (weights * scales)[nonzero]
                for batch in batches
            ]
        )
        penalty = lasso @ np.abs(weights) + ridge @ weights**2 / 2
        return np.mean(np.logaddexp(0, margins) - labels * margins) + penalty, sigmoid(
            margins
        )

    loss, probabilities = evaluate(weights)
    for _ in range(_MAX_STEPS):
        residuals, sqrt_variances = (probabilities - labels) / n_rows, np.sqrt(
            probabilities * (1 - probabilities) / n_rows
        )
        gradient = (
            scales * sum(residuals[batch] @ features[batch] for batch in batches)
            + ridge * weights
        )
        kkt_violations = np.where(weights == 0, np.abs(gradient) - lasso, 0)
        candidates = np.argsort(-kkt_violations, kind="stable")[:_NEW_FEATURES_PER_STEP]
        active = np.union1d(
            np.flatnonzero(weights), candidates[kkt_violations[candidates] > 0]
        )
        design_blocks = (
            features[batch, active] * scales[active] * sqrt_variances[batch, None]
            for batch in batches
        )
        hessian = sum(block.T @ block for block in design_blocks) + np.diag(
            ridge[active] + 1e-10
        )
        step = np.zeros_like(weights)
        step[active] = (
            _coordinate_descent(
                hessian, gradient[active], weights[active], lasso[active]
            )
            - weights[active]
        )
        while (trial := evaluate(weights + step))[0] > loss and np.abs(
            step
        ).max() > _TOLERANCE:
            step /= 2
        improvement, (loss, probabilities), weights = (
            loss - trial[0],
            trial,
            weights + step,
        )
        if improvement < _TOLERANCE:
            break
    return float(weights[0]), weights[1:]
