"""Integer apportionment using the largest remainder method."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from districtlens import limits
from districtlens.execution import repartition_for_compute
from districtlens.operators.ranking import number_rows, with_group_totals


def apportion(
    members: DataFrame,
    by: Sequence[str],
    total_cols: Sequence[str],
    size_col: str,
    tiebreak_col: str,
    max_group_size: int,
    max_rows: int | None = None,
) -> DataFrame:
    """Replace each group total in `total_cols` with integer member shares that sum to it.

    Quotas are proportional to `size_col`, or equal if the group's total size is zero or null. Each
    member gets the floor of its quota. The remaining units go, one per member, to the largest
    remainders, with ties broken by the smallest `tiebreak_col`. The arithmetic is exact. Groups are
    ranked in slices unless `max_group_size`, an upper bound on members per group, guarantees that
    each group fits in one task. `max_rows` is an upper bound on the total row count; if omitted,
    the rows are counted.
    """
    fits_in_task = max_group_size <= limits.TASK_ROWS
    if fits_in_task:
        # A task buffers its rows once for the sums, and once more to rank each total.
        buffered_rows = (members.count() if max_rows is None else max_rows) * (
            len(total_cols) + 1
        )
        members = repartition_for_compute(
            members, *by, tasks=ceil(buffered_rows / limits.TASK_ROWS)
        )

    def with_group_sums(df: DataFrame, **exprs: str) -> DataFrame:
        sums = {name: F.sum(F.expr(expr)) for name, expr in exprs.items()}
        if not fits_in_task:
            return with_group_totals(df, by, **sums)
        return df.withColumns(
            {name: sums[name].over(Window.partitionBy(*by)) for name in sums}
        )

    weight = f"cast(if(_size > 0, coalesce({size_col}, 0), 1) AS decimal(18))"
    denominator = "if(_size > 0, _size, _members)"
    quotas = {}
    for total_col in total_cols:
        numerator = f"cast({total_col} AS decimal(19)) * {weight}"
        quotas[f"_floor_{total_col}"] = F.expr(f"{numerator} div {denominator}")
        quotas[f"_rest_{total_col}"] = F.expr(f"bigint({numerator} % {denominator})")
    df = with_group_sums(members, _size=size_col, _members="1").withColumns(quotas)
    df = with_group_sums(
        df, **{f"_given_{total_col}": f"_floor_{total_col}" for total_col in total_cols}
    )

    for total_col in total_cols:
        order_by = [desc(f"_rest_{total_col}"), tiebreak_col]
        df = number_rows(
            df,
            by,
            order_by,
            "_before",
            max_rows=max_group_size if fits_in_task else None,
        )
        share = F.expr(
            f"_floor_{total_col} + int(_before < {total_col} - _given_{total_col})"
        )
        df = df.withColumn(total_col, share).drop("_before")
    return df.select(members.columns)
