"""Newton's method for logistic regression, expressed as aggregations over blocks of rows.

MLlib fits one model per call, in about fifty passes. This method needs about ten, and any number of
models can share them. Each pass runs `summarise_block` (per block), `merge` (in any order) and
`update_fit`. The first pass computes the fill values and standard deviations; each later pass sums
the loss, gradient and Hessian. The state is an initially empty dict with the fields of
`FIT_SCHEMA`, so that Spark can store it as a row.
"""

from collections.abc import Iterable
from functools import partial, reduce

import numpy as np
import pyarrow as pa

MAX_ITERATIONS = 50

_DOUBLES = pa.list_(pa.float64())
# ``weights`` apply to standardised features, with the intercept last. ``step`` is the latest weight
# update, and ``objective`` is the objective value before that update.
FIT_SCHEMA = pa.schema(
    {
        "model_id": pa.int64(),
        "train_rows": pa.int64(),
        "train_positives": pa.int64(),
        "fill_values": _DOUBLES,
        "std_devs": _DOUBLES,
        "weights": _DOUBLES,
        "step": _DOUBLES,
        "objective": pa.float64(),
        "iterations": pa.int32(),
        "converged": pa.bool_(),
        "done": pa.bool_(),
    }
)

# Rows passed to NumPy at a time, sized to fit in the CPU cache.
_CHUNK_ROWS = 1_024
# Finite log-odds whose probability is exactly 0 or 1 in double precision.
_SATURATED_LOG_ODDS = 750.0
# The fit has converged once a step's predicted decrease in mean log loss is below this.
_TOLERANCE = 1e-8
# A misclassified row adds at least log 2 to the loss. A total loss below this therefore means that
# the classes are separable, and that there is no finite optimum to converge to.
_SEPARATION_THRESHOLD = 0.01
# Keeps the Hessian invertible when indicators are constant or collinear.
_DAMPING = 1e-9


def summarise_block(fit: dict, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute a block's statistics for the next `update_fit`, skipping rows with a NaN label."""
    summarise_chunk = (
        _compute_moments
        if _is_uninitialised(fit)
        else partial(_compute_derivatives, fit)
    )
    labelled = np.flatnonzero(~np.isnan(labels))
    chunks = np.split(labelled, range(_CHUNK_ROWS, len(labelled), _CHUNK_ROWS))
    return merge(
        fit, (summarise_chunk(features[chunk], labels[chunk]) for chunk in chunks)
    )


def merge(fit: dict, summaries: Iterable[np.ndarray]) -> np.ndarray:
    """Merge several block summaries into one."""
    return reduce(_merge_moments if _is_uninitialised(fit) else np.add, summaries)


def update_fit(fit: dict, summary: np.ndarray, penalty: float = 0.0) -> dict:
    """Return the fit after a pass, minimising mean log loss + ``penalty`` * sum of squared weights."""
    if _is_uninitialised(fit):
        return fit | _start(*summary.reshape(3, -1))
    weights = np.asarray(fit["weights"])
    num_weights = len(weights)
    means = summary / fit["train_rows"]
    ridge = np.append(np.full(num_weights - 1, 2 * penalty), 0.0)
    objective = means[0] + ridge @ weights**2 / 2
    iterations = fit["iterations"] + 1
    fit = fit | {"iterations": iterations, "done": iterations >= MAX_ITERATIONS}

    if not penalty and summary[0] < _SEPARATION_THRESHOLD:
        return fit | {"done": True}
    if objective > fit["objective"]:
        half_step = np.asarray(fit["step"]) / 2
        return fit | {"weights": weights - half_step, "step": half_step}
    gradient = means[1 : num_weights + 1] + ridge * weights
    hessian = means[num_weights + 1 :].reshape(num_weights, num_weights) + np.diag(
        ridge + _DAMPING
    )
    step = -np.linalg.solve(hessian, gradient)
    converged = bool(-gradient @ step < _TOLERANCE)
    return fit | {
        "weights": weights + step,
        "step": step,
        "objective": objective,
        "converged": converged,
        "done": converged or fit["done"],
    }


def _is_uninitialised(fit: dict) -> bool:
    return fit.get("weights") is None


def _compute_derivatives(
    fit: dict, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the total log loss, its gradient and its Hessian, flattened into one vector."""
    std_devs = np.asarray(fit["std_devs"])
    design = np.ones((len(labels), len(std_devs) + 1))
    np.subtract(features, fit["fill_values"], out=design[:, :-1])
    design[~np.isfinite(design)] = 0.0
    design[:, :-1] *= np.divide(
        1.0, std_devs, out=np.zeros_like(std_devs), where=std_devs > 0
    )

    log_odds = design @ fit["weights"]
    loss_if_0 = np.logaddexp(0, log_odds)
    loss_if_1 = np.logaddexp(0, -log_odds)
    loss = np.where(labels == 1, loss_if_1, loss_if_0).sum()
    gradient = (np.exp(-loss_if_1) - labels) @ design
    design *= np.exp(-(loss_if_0 + loss_if_1) / 2)[:, None]
    return np.concatenate([[loss], gradient, (design.T @ design).ravel()])


def _compute_moments(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute the count, mean and sum of squared deviations of each column's finite values.

    The label is the last column. Each column is shifted by its first finite value, which keeps the
    variance of a constant column exactly 0.
    """
    values = np.column_stack([features, labels])
    is_finite = np.isfinite(values)
    count = is_finite.sum(axis=0)
    shift = np.where(
        count > 0, values[is_finite.argmax(axis=0), np.arange(values.shape[1])], 0.0
    )
    shifted = np.where(is_finite, values - shift, 0.0)
    mean = shifted.sum(axis=0) / np.maximum(count, 1)
    sum_squares = np.sum((shifted - mean) ** 2, axis=0, where=is_finite)
    return np.concatenate([count, shift + mean, sum_squares])


def _merge_moments(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    count_1, mean_1, sum_squares_1 = first.reshape(3, -1)
    count_2, mean_2, sum_squares_2 = second.reshape(3, -1)
    weight_2 = count_2 / np.maximum(count_1 + count_2, 1)
    delta = mean_2 - mean_1
    sum_squares = sum_squares_1 + sum_squares_2 + count_1 * weight_2 * delta**2
    return np.concatenate([count_1 + count_2, mean_1 + weight_2 * delta, sum_squares])


def _start(counts: np.ndarray, means: np.ndarray, sum_squares: np.ndarray) -> dict:
    """Initialise the fit as an intercept-only model, which is final if there is only one class."""
    num_rows, base_rate = int(counts[-1]), means[-1]
    is_single_class = base_rate in (0.0, 1.0)
    weights = np.zeros(len(means))
    weights[-1] = (
        _SATURATED_LOG_ODDS * (2 * base_rate - 1)
        if is_single_class
        else np.log(base_rate / (1 - base_rate))
    )
    return {
        "train_rows": num_rows,
        "train_positives": round(base_rate * num_rows),
        "fill_values": means[:-1],
        "std_devs": np.sqrt(sum_squares[:-1] / max(num_rows - 1, 1)),
        "weights": weights,
        "objective": np.inf,
        "iterations": 0,
        "converged": False,
        "done": is_single_class,
    }
