"""Single-machine reference implementations of the models and statistics in the Spark jobs."""

import math

import numpy as np
import pandas as pd

from warnpanel.schema import TARGET

_NON_FEATURE_COLUMNS = [
    "sample_id",
    "economy_id",
    "area_id",
    "obs_date",
    "recession",
    TARGET,
]


def read_training_rows(data_dir) -> pd.DataFrame:
    """Read the training rows in chronological order."""
    df = pd.read_parquet(f"{data_dir}/training_rows.parquet")
    return df.sort_values(["obs_date", "sample_id"], ignore_index=True)


def get_indicator_names(df: pd.DataFrame) -> list[str]:
    return [column for column in df.columns if column not in _NON_FEATURE_COLUMNS]


def split(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    train_size = len(df) * 4 // 5
    return df[:train_size], df[train_size:]


def impute_features(
    train_df: pd.DataFrame, *other_dfs: pd.DataFrame
) -> list[np.ndarray]:
    """Return each DataFrame's indicators, imputing non-finite values from ``train_df``.

    The fill value is the mean of the column's finite training values, or 0 if there are none.
    """
    names = get_indicator_names(train_df)
    masked_dfs = [
        df[names].astype(float).where(np.isfinite) for df in (train_df, *other_dfs)
    ]
    means = masked_dfs[0].mean().fillna(0.0)
    return [df.fillna(means).to_numpy() for df in masked_dfs]


def roc_auc(labels, scores) -> float | None:
    """Compute ROC AUC from the Mann-Whitney statistic, using average ranks for ties."""
    is_positive = np.asarray(labels) == 1
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    if not positives or not negatives:
        return None
    rank_sum = pd.Series(np.asarray(scores)).rank()[is_positive].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def fit_isotonic(scores: list[float], labels: list[int]) -> dict[float, float]:
    """Fit a non-decreasing isotonic regression using the max-min formula over all score ranges."""
    groups = pd.Series(labels).groupby(pd.Series(scores)).agg(["sum", "count"])
    cum_positives, cum_counts = (
        np.append(0, groups[column].cumsum()) for column in groups
    )

    def compute_fitted_value(index: int) -> float:
        ends = range(index + 1, len(groups) + 1)
        return max(
            min(
                (cum_positives[end] - cum_positives[start])
                / (cum_counts[end] - cum_counts[start])
                for end in ends
            )
            for start in range(index + 1)
        )

    return {
        score: compute_fitted_value(index) for index, score in enumerate(groups.index)
    }


class Logistic:
    """Logistic regression fitted by Newton's method.

    Minimises the mean log loss plus ``penalty`` times the sum of squared coefficients.
    """

    def __init__(self, features: np.ndarray, labels, penalty: float = 0.0):
        labels = np.asarray(labels, dtype=float)
        self.centre = features.mean(axis=0)
        has_variance = np.ptp(features, axis=0) > 1e-12 * np.abs(self.centre)
        self.std_devs = np.where(has_variance, features.std(axis=0, ddof=1), 0.0)
        design = self._design(features)
        ridge = np.append(np.full(features.shape[1], 2 * penalty), 0.0)

        def loss(weights: np.ndarray) -> float:
            log_odds = design @ weights
            return (
                np.mean(np.logaddexp(0, log_odds) - labels * log_odds)
                + ridge @ weights**2 / 2
            )

        self.weights = np.zeros(design.shape[1])
        for _ in range(50):
            fitted = _sigmoid(design @ self.weights)
            gradient = design.T @ (fitted - labels) / len(labels) + ridge * self.weights
            if np.abs(gradient).max() < 1e-10:
                break
            hessian = (design.T * (fitted * (1 - fitted))) @ design / len(
                labels
            ) + np.diag(ridge)
            step = np.linalg.lstsq(hessian, gradient)[0]
            while loss(self.weights - step) > loss(self.weights) + 1e-14:
                step /= 2
            self.weights = self.weights - step

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self._design(features) @ self.weights)

    def _design(self, features: np.ndarray) -> np.ndarray:
        scaled = (features - self.centre) / np.where(
            self.std_devs > 0, self.std_devs, np.inf
        )
        return np.column_stack([scaled, np.ones(len(features))])


class Forest:
    """Random forest of 100 bootstrapped trees, using Gini impurity and 32 quantile bins.

    Each split considers a random subset of sqrt(number of features) features.
    """

    def __init__(self, features: np.ndarray, labels, max_depth: int = 6):
        self._random = np.random.default_rng(1)
        self._cuts = np.quantile(features, np.arange(1, 32) / 32, axis=0).T
        self._bins = self._binned(features)
        self._labels = np.asarray(labels)
        self._trees, tree_importances = [], []
        for _ in range(100):
            gains = np.zeros(features.shape[1])
            sample = self._random.integers(len(features), size=len(features))
            self._trees.append(self._grow(sample, max_depth, gains))
            tree_importances.append(gains / gains.sum())
        self.importances = np.mean(tree_importances, axis=0)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self._binned(features)

        def predict_node(node) -> np.ndarray:
            if not isinstance(node, tuple):
                return np.full(len(features), node)
            column, split_bin, left, right = node
            return np.where(
                bins[column] <= split_bin, predict_node(left), predict_node(right)
            )

        return np.mean([predict_node(tree) for tree in self._trees], axis=0)

    def _binned(self, features: np.ndarray) -> np.ndarray:
        return np.array([*map(np.searchsorted, self._cuts, features.T)])

    def _grow(self, row_indices: np.ndarray, depth: int, gains: np.ndarray):
        labels = self._labels[row_indices]
        if not depth:
            return labels.mean()
        candidates = []
        for column in self._random.permutation(len(gains))[
            : math.ceil(math.sqrt(len(gains)))
        ]:
            counts = np.bincount(self._bins[column, row_indices]).cumsum()
            positives = np.bincount(self._bins[column, row_indices], labels).cumsum()
            impurity = _gini(positives, counts) + _gini(
                positives[-1] - positives, counts[-1] - counts
            )
            candidates.append(
                (impurity[-1] - impurity.min(), column, impurity.argmin())
            )
        gain, column, split_bin = max(candidates)
        if gain < 1e-9:
            return labels.mean()
        gains[column] += gain
        left_mask = self._bins[column, row_indices] <= split_bin
        children = [
            self._grow(row_indices[mask], depth - 1, gains)
            for mask in (left_mask, ~left_mask)
        ]
        return column, split_bin, *children


def _gini(positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return 2 * positives * (counts - positives) / np.maximum(counts, 1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
