"""Ecological inference: estimate the rates of two groups in each area from its overall rate.

If a group has share x of an area, then rate = x * group + (1 - x) * others. This defines a
tomography line of feasible rate pairs, bounded so that both rates stay in [0, 1] (Duncan and Davis,
1953). A regression over all areas of a region gives the regional mean pair (Goodman, 1953). As in
King (1997), areas are modelled as distributed around that mean, and the remaining uncertainty is
that distribution along the line, truncated to the bounds. A logistic distribution is used, whose
quantiles have a closed form.

Like all such methods, this assumes that a group's rate does not depend on its share of the area.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, greatest, lit, when

from districtlens.execution import broadcast_if_small, materialize_with_count
from districtlens.functions.shares import clamp
from districtlens.operators.regression import fit_lines

# A region with few areas may fit its line by chance; this floor prevents zero-width intervals.
MIN_DEVIATION = 0.01

# The norm of the vector (x, 1 - x), and the distance from the regional mean pair to an area's line.
_NORM = "hypot(x, 1 - x)"
_RESIDUAL = f"((rate - x * group_rate - (1 - x) * other_rate) / {_NORM})"


def estimate_group_rates(
    areas: DataFrame,
    region_cols: Sequence[str],
    share: str,
    rate: str,
    weight: str,
    output_cols: tuple[str, str],
    level: float = 0.9,
    share_margin: str = "0D",
) -> DataFrame:
    """Add the median rate estimates for the group and its complement as `output_cols`.

    Each also gets columns `<name>_low` and `<name>_high`, an interval that contains the true rate
    with probability `level`. The medians reproduce the area's rate exactly. All are null where
    `rate` or `share` is null, and for a group with no members in the area. If `share` is itself an
    estimate, `share_margin` is the half-width of its interval. The inputs are SQL expressions.
    """
    region_cols = list(region_cols)
    inputs = {"x": share, "x_margin": share_margin, "rate": rate, "weight": weight}
    df, n_rows = materialize_with_count(
        areas.selectExpr(
            *region_cols,
            "struct(*) AS area",
            *(f"{v} AS {k}" for k, v in inputs.items()),
        )
    )
    models = broadcast_if_small(_fit_regions(df, region_cols, n_rows), n_rows)
    lines = _with_quantiles(
        _with_tomography_line(df.join(models, region_cols, "left")), level
    )
    return lines.select(
        "area.*",
        *_estimate_columns(
            output_cols[0], "x", "group_start + median * other_pull", "behind", "ahead"
        ),
        *_estimate_columns(
            output_cols[1],
            "1 - x",
            "other_start - median * group_pull",
            "ahead",
            "behind",
        ),
    )


def _fit_regions(df: DataFrame, region_cols: list[str], n_rows: int) -> DataFrame:
    """Fit each region's mean pair of rates and the logistic scale of the residuals."""
    observed = df.dropna(subset=["x", "rate"])
    regional_rates = fit_lines(observed, region_cols, "x", "rate", "weight").select(
        *region_cols,
        clamp(coalesce("at_one", "mean")).alias("group_rate"),
        clamp(coalesce("at_zero", "mean")).alias("other_rate"),
    )
    residual_std = expr(f"sqrt(sum(pow({_RESIDUAL}, 2)) / greatest(count(*) - 2, 1))")
    scale = greatest(residual_std, lit(MIN_DEVIATION)) * (math.sqrt(3) / math.pi)
    fitted = observed.join(broadcast_if_small(regional_rates, n_rows), region_cols)
    return fitted.groupBy(*regional_rates.columns).agg(scale.alias("scale"))


def _with_tomography_line(df: DataFrame) -> DataFrame:
    """Add the parameters of each area's line of feasible rate pairs.

    The origin is the pair nearest to the regional mean. At offset d, the group's rate increases by
    d * other_pull and the complement's decreases by d * group_pull; d ranges from first to last.
    """
    unit_normal = [f"x / {_NORM} AS group_pull", f"(1 - x) / {_NORM} AS other_pull"]
    origin = [
        f"{g}_rate + {_RESIDUAL} * {g}_pull AS {g}_start" for g in ("group", "other")
    ]
    lower_bounds = (
        "try_divide(-group_start, other_pull), try_divide(other_start - 1, group_pull)"
    )
    upper_bounds = (
        "try_divide(1 - group_start, other_pull), try_divide(other_start, group_pull)"
    )
    bounds = [f"greatest({lower_bounds}) AS first", f"least({upper_bounds}) AS last"]
    return (
        df.selectExpr("*", *unit_normal)
        .selectExpr("*", *origin)
        .selectExpr("*", *bounds)
    )


def _with_quantiles(lines: DataFrame, level: float) -> DataFrame:
    """Add the median offset along the line and its lower (behind) and upper (ahead) margins."""

    def quantile_sql(probability: float) -> str:
        p = f"(p_first + {probability}D * (p_last - p_first))"
        log_odds = f"ln(greatest({p}, 1e-300) / greatest(1 - {p}, 1e-15))"
        return f"least(greatest(scale * {log_odds}, first), last)"

    cdf_at_bounds = [
        f"1 / (1 + exp(-{bound} / scale)) AS p_{bound}" for bound in ("first", "last")
    ]
    return (
        lines.selectExpr("*", *cdf_at_bounds)
        .selectExpr("*", f"{quantile_sql(0.5)} AS median")
        .selectExpr("*", f"median - {quantile_sql((1 - level) / 2)} AS behind")
        .selectExpr("*", f"{quantile_sql((1 + level) / 2)} - median AS ahead")
    )


def _estimate_columns(
    name: str, share: str, median: str, lower_offset: str, upper_offset: str
) -> list[Column]:
    """Return the median, lower bound and upper bound columns for the group with `share`."""

    def margin_sql(offset: str) -> str:
        model_error = f"{offset} * (1 - ({share})) / {_NORM}"
        # An error in x shifts the whole line sideways, independently of the variation along it.
        share_error = (
            f"x_margin * (group_rate - other_rate) * ({share}) / pow({_NORM}, 2)"
        )
        return f"hypot({model_error}, {share_error})"

    exprs = {
        "": median,
        "_low": f"{median} - {margin_sql(lower_offset)}",
        "_high": f"{median} + {margin_sql(upper_offset)}",
    }
    is_defined = expr(f"{share} > 0 AND rate IS NOT NULL")
    return [
        when(is_defined, clamp(expr(sql))).alias(name + suffix)
        for suffix, sql in exprs.items()
    ]
