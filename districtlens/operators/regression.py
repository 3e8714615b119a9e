"""Weighted least squares from sufficient statistics, aggregated in one pass at any data size."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit, pmod, xxhash64

from districtlens.sources.stored import StoredTable

# Candidate ridge penalties, strongest first, as multiples of each feature's sum of squares.
RIDGE_PENALTIES = 10.0 ** np.arange(3, -4.5, -0.5)
FOLDS = 10

# Floating-point sums vary in their last digits between runs, so round well above that noise.
COEFFICIENT_DIGITS = 8


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one coefficient per feature column."""

    coefficients: dict[str, float]

    def score(self) -> Column:
        """Return the model's prediction as a column expression."""
        return expr(
            " + ".join(
                f"{coef}D * `{name}`" for name, coef in self.coefficients.items()
            )
        )

    def save(self, table: StoredTable) -> None:
        """Write the coefficients as a single-row table."""
        columns = [lit(coef).alias(name) for name, coef in self.coefficients.items()]
        table.write(table.spark.range(0, 1, numPartitions=1).select(*columns))

    @classmethod
    def load(cls, table: StoredTable) -> "LinearModel":
        """Load a model written by `save`."""
        return cls(table.read().first().asDict())


def fit_ridge(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    weight: str,
    case: Sequence[str],
) -> LinearModel:
    """Fit a ridge regression with no intercept on rows where SQL expression `target` is not null.

    The penalty is chosen by cross-validation on those rows only, taking the strongest one within
    one standard error of the best. Rows with the same values in the `case` columns have correlated
    errors, so they are assigned to the same fold. With fewer than two folds, all coefficients are 0.
    """
    moments_sql = ", ".join(
        f"coalesce(sum(double({weight}) * `{feature}` * ({term})), 0)"
        for feature in features
        for term in [*(f"`{name}`" for name in features), target]
    )
    folds = df.filter(f"({target}) IS NOT NULL").groupBy(
        pmod(xxhash64(*case), lit(FOLDS))
    )
    fold_sums = [
        row[1] for row in sorted(folds.agg(expr(f"array({moments_sql})")).collect())
    ]
    moments = np.reshape(fold_sums, (len(fold_sums), len(features), len(features) + 1))
    if len(moments) < 2:
        return LinearModel(dict.fromkeys(features, 0.0))

    total_moments = moments.sum(axis=0)
    cv_errors = np.array(
        [
            [
                _excess_error(fold, _solve_ridge(total_moments - fold, penalty))
                for fold in moments
            ]
            for penalty in RIDGE_PENALTIES
        ]
    )
    error_deltas = cv_errors - cv_errors[cv_errors.sum(axis=1).argmin()]
    within_one_se = error_deltas.mean(axis=1) <= error_deltas.std(
        axis=1, ddof=1
    ) / np.sqrt(len(moments))
    coefficients = _solve_ridge(
        total_moments, RIDGE_PENALTIES[within_one_se.argmax()]
    ).round(COEFFICIENT_DIGITS)
    return LinearModel(dict(zip(features, coefficients.tolist())))


def _solve_ridge(moments: np.ndarray, penalty: float) -> np.ndarray:
    gram, xty = moments[:, :-1], moments[:, -1]
    return np.linalg.lstsq(gram + penalty * np.diag(gram.diagonal()), xty)[0]


def _excess_error(moments: np.ndarray, coefficients: np.ndarray) -> float:
    """Return the weighted squared error of `coefficients` minus that of always predicting 0."""
    return (
        coefficients @ moments[:, :-1] @ coefficients
        - 2 * coefficients @ moments[:, -1]
    )


def fit_lines(
    df: DataFrame, by: Sequence[str], x: str, y: str, weight: str
) -> DataFrame:
    """Fit y = a + b * x per group, returning n_rows, mean, at_zero (a) and at_one (a + b).

    at_zero and at_one are null unless the group has at least two distinct values of x.
    """
    mean = f"(sum(double({weight}) * {{}}) / sum({weight}))".format
    variance = f"{mean(f'{x} * {x}')} - {mean(x)} * {mean(x)}"
    covariance = f"{mean(f'{x} * {y}')} - {mean(x)} * {mean(y)}"
    slope = f"if(min({x}) < max({x}), try_divide({covariance}, {variance}), NULL)"
    return df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        expr(f"{mean(y)} AS mean"),
        expr(f"{mean(y)} - {slope} * {mean(x)} AS at_zero"),
        expr(f"{mean(y)} + {slope} * (1 - {mean(x)}) AS at_one"),
    )
