"""Running totals, row numbers and order statistics for groups of any size.

A window function processes an entire group in one task. These operators only do that when every
group is known to be small, and otherwise compute the same result from partitions of bounded size.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    size,
    spark_partition_id,
    struct,
)

from districtlens import limits
from districtlens.execution import (
    broadcast_if_small,
    materialize_with_count,
    materialize,
    materialize_with_metrics,
    alias_columns,
)
from districtlens.operators.lookup import Lookup

# Histogram resolution for `share_cutoffs`: the initial log-scale pass, then each refinement pass.
_BUCKETS_PER_OCTAVE = 32
_BUCKETS_PER_PASS = 4096


def with_preceding(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Add running sums and maxima within each group, excluding the current row.

    `order_by` should be unique within a group. The first row gets sums of 0 and null maxima.
    `max_rows` is a known upper bound on the group size; if omitted, the rows are counted.
    """
    sums, maxima = sums or {}, maxima or {}
    if max_rows is None:
        df, max_rows = materialize_with_count(df)
    aggregates = {name: F.sum(value) for name, value in sums.items()}
    aggregates |= {name: F.max(value) for name, value in maxima.items()}
    if max_rows <= limits.TASK_ROWS:
        return _with_window_aggregates(
            df, _preceding_window(by, order_by), aggregates, sums
        )

    # Range-partition by sort order, then offset each partition by the totals of the preceding ones.
    repartitioned_df = df.repartitionByRange(
        ceil(max_rows / limits.TASK_ROWS), *by, *order_by
    )
    partitioned_df = materialize(
        repartitioned_df.withColumn("_slice", spark_partition_id())
    )
    partition_totals_df = partitioned_df.groupBy(*by, "_slice").agg(
        *alias_columns(aggregates)
    )
    merge_aggs = {name: F.sum(name) for name in sums} | {
        name: F.max(name) for name in maxima
    }
    offsets_df = _with_window_aggregates(
        partition_totals_df, _preceding_window(by, ["_slice"]), merge_aggs, sums
    )
    # Struct equality is null-safe on its fields, so groups with a null key still match in the join.
    join_key = struct(*by, "_slice").alias("_place")
    offsets_df = offsets_df.select(join_key, struct(*aggregates).alias("_carry"))

    partial_df = _with_window_aggregates(
        partitioned_df, _preceding_window([*by, "_slice"], order_by), aggregates, sums
    )
    combined_cols = {name: col(name) + col("_carry")[name] for name in sums}
    combined_cols |= {name: greatest(name, col("_carry")[name]) for name in maxima}
    joined_df = (
        partial_df.select("*", join_key)
        .join(offsets_df, "_place", "left")
        .withColumns(combined_cols)
    )
    return joined_df.select(*df.columns, *aggregates)


def number_rows(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
    first: int = 0,
    max_rows: int | None = None,
) -> DataFrame:
    """Add `output_col`, the row number within each group, starting at `first`."""
    numbered_df = with_preceding(
        df, by, order_by, sums={output_col: lit(1)}, max_rows=max_rows
    )
    return (
        numbered_df.withColumn(output_col, col(output_col) + first)
        if first
        else numbered_df
    )


def with_group_totals(
    df: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Null keys are grouped like any other value."""
    keyed_df = materialize(
        df.withColumns({"_group": struct(*by), "_task": spark_partition_id()})
    )
    totals_lookup = Lookup(keyed_df.groupBy("_group").agg(*alias_columns(aggregates)))
    return totals_lookup.join(keyed_df, "left", spread_by=col("_task")).drop(
        "_group", "_task"
    )


def share_cutoffs(
    df: DataFrame,
    by: Sequence[str],
    values_col: str,
    shares: Sequence[float],
    max_values: int,
) -> DataFrame:
    """Return the exact ceil(share * n)-th largest of each group's n values, for each share.

    `values_col` holds arrays of non-negative numbers, with at most `max_values` values per group.
    The result has the `by` columns, share and cutoff. Rows whose rank would be 0 are omitted.
    """
    target_ranks = _target_ranks(shares)
    if max_values <= limits.TASK_VALUES:
        sorted_values = expr(
            f"sort_array(flatten(collect_list({values_col}))) AS rising"
        )
        collected_df = (
            df.filter(f"size({values_col}) > 0").groupBy(*by).agg(sorted_values)
        )
        ranked_df = (
            collected_df.withColumn("n", size("rising"))
            .select("*", target_ranks)
            .filter("rank > 0")
        )
        return ranked_df.select(*by, "share", expr("rising[int(n - rank)] AS cutoff"))

    # Refine the histogram until the bucket containing each cutoff holds a single distinct value.
    values_df = df.select(*by, explode(values_col).alias("value"))
    histogram_df = _histogram(values_df, by, floor(log2("value") * _BUCKETS_PER_OCTAVE))
    histogram_df = histogram_df.withColumn(
        "n", F.sum("size").over(Window.partitionBy(*by))
    )
    histogram_df = histogram_df.select("*", target_ranks)
    group_key = struct(*by).alias("_group")
    while True:
        buckets_df, metrics = materialize_with_metrics(
            _find_rank_buckets(histogram_df, by),
            rows=count("*"),
            open=expr("count_if(low < high)"),
        )
        if not metrics["open"]:
            return buckets_df.select(*by, "share", col("low").alias("cutoff"))
        lookup_df = broadcast_if_small(
            buckets_df.select("*", group_key).drop(*by), metrics["rows"]
        )
        candidates_df = values_df.select("*", group_key).join(lookup_df, "_group")
        sub_bucket_sql = (
            f"floor(try_divide(value - low, high - low) * {_BUCKETS_PER_PASS})"
        )
        histogram_df = _histogram(
            candidates_df.filter("value BETWEEN low AND high"),
            [*by, "share", "rank"],
            expr(f"if(size <= {limits.TASK_ROWS}, value, {sub_bucket_sql})"),
        )


def _preceding_window(
    by: Sequence[str], order_by: Sequence[str | Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_window_aggregates(
    df: DataFrame,
    window: WindowSpec,
    aggregates: Mapping[str, Column],
    sums: Mapping[str, Column],
) -> DataFrame:
    columns = {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    return df.withColumns(
        columns | {name: coalesce(columns[name], lit(0)) for name in sums}
    )


def _target_ranks(shares: Sequence[float]) -> Column:
    """Generate one row per share with its rank, ceil(share * n).

    Uses integer arithmetic to avoid floating-point error: as doubles, 0.07 * 100 exceeds 7.
    """
    structs = []
    for share in shares:
        if not 0 <= share <= 1:
            raise ValueError(f"a share must lie between 0 and 1, not {share}")
        numerator, denominator = (
            Fraction(share).limit_denominator(1_000_000).as_integer_ratio()
        )
        rank_sql = f"(n * {numerator}L + {denominator - 1}) div {denominator}"
        structs.append(f"named_struct('share', {float(share)}D, 'rank', {rank_sql})")
    return expr(f"inline(array({', '.join(structs)}))")


def _histogram(values_df: DataFrame, by: Sequence[str], bucket: Column) -> DataFrame:
    return values_df.groupBy(*by, bucket.alias("bucket")).agg(
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _find_rank_buckets(histogram_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the bucket containing each target rank, and the rank relative to that bucket."""
    count_above = F.sum("size").over(_preceding_window([*by, "share"], [desc("high")]))
    relative_ranks_df = histogram_df.withColumn(
        "rank", col("rank") - coalesce(count_above, lit(0))
    )
    return relative_ranks_df.filter("rank BETWEEN 1 AND size").select(
        *by, "share", "rank", "size", "low", "high"
    )
