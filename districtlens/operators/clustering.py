"""Clustering: exact natural breaks on an integer column, and k-means on share columns."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    struct,
)

from districtlens.kernels.histograms import optimal_classes, seed_centres

# Maximum number of bins in the histogram that seeds k-means, regardless of the row count.
_MAX_SEED_CELLS = 200_000

# k-means has converged once at most this fraction of the rows would be reassigned.
_CONVERGENCE_TOLERANCE = 0.002

# Floating-point sums vary in their last digits between runs. Means are rounded well above that noise.
_MEAN_DIGITS = 9


def fit_natural_breaks(
    df: DataFrame, by: Sequence[str], value_col: str, n_classes: int
) -> DataFrame:
    """Split each group's values into the ranges that minimize squared error (Fisher, 1958).

    `value_col` holds integers in a small range, such as percentages, so a task only needs a
    histogram. Returns `by`, class_no, low, high, n_rows and group_rows.
    """
    histogram = df.groupBy(*by, col(value_col).alias("value")).agg(
        count("*").alias("n_rows")
    )
    schema = histogram.selectExpr(
        *by,
        "0 AS class_no",
        "value AS low",
        "value AS high",
        "n_rows",
        "n_rows AS group_rows",
    ).schema

    def classify(counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("value")
        labels = optimal_classes(
            *counts[["value", "n_rows"]].to_numpy(float).T, n_classes
        )
        classes = counts.assign(class_no=labels).groupby([*by, "class_no"])
        ranges = classes.agg(
            low=("value", "min"), high=("value", "max"), n_rows=("n_rows", "sum")
        )
        return ranges.reset_index().assign(group_rows=counts["n_rows"].sum())

    return histogram.groupBy(*by).applyInPandas(classify, schema)


def fit_centres(df: DataFrame, share_cols: Sequence[str], k: int) -> np.ndarray:
    """Fit k-means on columns in [0, 1]. Return k centres, or fewer if distinct rows are too few.

    MLlib's initialization depends on how the rows are partitioned. Seeding from a histogram makes
    the result deterministic, and starts close enough to convergence to need few passes over `df`.
    """
    resolution = int(_MAX_SEED_CELLS ** (1 / len(share_cols))) - 1
    histogram = df.groupBy(*(floor(col(name) * resolution) for name in share_cols))
    bins = sorted(
        (row.mean, row.size)
        for row in histogram.agg(*_cluster_aggregates(share_cols)).collect()
    )
    if not bins:
        return np.empty((0, len(share_cols)))
    means, sizes = map(np.array, zip(*bins))

    prev_centres = np.empty((0, len(share_cols)))
    centres = seed_centres(means, sizes, k)
    while True:
        next_centres, reassigned_fraction = _run_lloyd_iteration(
            df, share_cols, prev_centres, centres, k
        )
        if reassigned_fraction <= _CONVERGENCE_TOLERANCE and len(prev_centres) == len(
            centres
        ) == len(next_centres):
            return prev_centres
        prev_centres, centres = centres, next_centres


def nearest_centre(share_cols: Sequence[str], centres: np.ndarray) -> Column:
    """Return the 1-based index of the centre nearest to each row."""
    distances = _squared_distances(share_cols, centres)
    return array_position(distances, array_min(distances)).cast("int")


def _run_lloyd_iteration(
    df: DataFrame,
    share_cols: Sequence[str],
    prev_centres: np.ndarray,
    centres: np.ndarray,
    k: int,
) -> tuple[np.ndarray, float]:
    """Return the next centres and the fraction of rows reassigned from `prev_centres` to `centres`.

    If there are fewer than k clusters, the row farthest from its centre seeds a new one.
    """
    distance = array_min(_squared_distances(share_cols, centres))
    prev_label = nearest_centre(share_cols, prev_centres)
    label = nearest_centre(share_cols, centres)
    summaries = df.groupBy(label.alias("number")).agg(
        *_cluster_aggregates(share_cols),
        count_if(prev_label != label).alias("moved"),
        F.max(
            struct(distance.alias("distance"), array(*share_cols).alias("row"))
        ).alias("outlier"),
    )
    clusters = sorted(summaries.collect())
    next_centres = [cluster.mean for cluster in clusters]
    farthest = max(cluster.outlier for cluster in clusters)
    if len(clusters) < k and farthest.distance > len(share_cols) * 100.0**-_MEAN_DIGITS:
        next_centres.append(farthest.row)
    return np.array(next_centres), sum(c.moved for c in clusters) / sum(
        c.size for c in clusters
    )


def _cluster_aggregates(share_cols: Sequence[str]) -> list[Column]:
    means = (F.round(avg(name), _MEAN_DIGITS) for name in share_cols)
    return [array(*means).alias("mean"), count("*").alias("size")]


def _squared_distances(share_cols: Sequence[str], centres: np.ndarray) -> Column:
    squared_diff = "({0} - {1}D) * ({0} - {1}D)".format
    distances = ", ".join(
        " + ".join(map(squared_diff, share_cols, centre)) for centre in centres.tolist()
    )
    return expr(f"cast(array({distances}) AS array<double>)")
