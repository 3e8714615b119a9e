"""Repair boundaries that cross each other after simplification."""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, count, expr, lit, struct, try_element_at

from districtlens.execution import (
    broadcast_if_small,
    materialize_with_count,
    materialize_with_metrics,
)
from districtlens.operators.grid import (
    BBOX_COLUMNS,
    CELL_COLUMNS,
    box_level,
    cell_index,
    place,
)
from districtlens.operators.simplify import KEEP_POINT_SQL, with_cutoffs
from districtlens.operators.topology import Topology


@dataclass(frozen=True)
class RepairResult:
    """A simplified topology with all repairable crossings removed, plus repair diagnostics.

    crossings: the map key, pass_no (0 before any repair), the two links, and x and y.
    summary: the map key, n_links and n_crossed (both before repair), n_restored and n_passes.
    """

    topology: Topology
    crossings: DataFrame
    summary: DataFrame


def simplify_and_repair(topology: Topology, keep_fraction: float) -> RepairResult:
    """Simplify, then restore the highest-weight dropped points of crossed links until convergence.

    A link is the segment between two consecutive retained points of an arc. Each pass splits all
    crossed links at once. The next pass only checks pairs that involve a newly created link, since
    no other pair has changed.
    """
    by = topology.by
    link_key = [*by, "link"]
    full_arcs_df = with_cutoffs(topology, [keep_fraction]).arcs.select(
        *by,
        expr("named_struct('arc_id', arc_id, 'start', 0) AS link"),
        *("n_uses", "points", "weights"),
        try_element_at("cutoffs", lit(float(keep_fraction))).alias("cutoff"),
    )
    initial_links_df, metrics = _split(full_arcs_df, by, pass_no=0)
    links_df = initial_links_df
    new_links_df = initial_links_df
    levels = set()
    crossings_by_pass = []
    while True:
        levels |= set(metrics["levels"])
        crossings_df, n_crossings = materialize_with_count(
            _find_crossings(new_links_df, metrics["levels"], links_df, levels, by)
        )
        crossings_by_pass.append(
            crossings_df.withColumn("pass_no", lit(len(crossings_by_pass)))
        )
        if not n_crossings:
            break
        crossed_df = broadcast_if_small(
            _crossed_links(crossings_df, by), 2 * n_crossings
        )
        splittable_df = crossed_df.filter("link.stop > link.start + 1")
        to_split_df = links_df.join(splittable_df, link_key, "left_semi")
        spans_df = to_split_df.withColumn("cutoff", array_max("weights"))
        new_links_df, metrics = _split(spans_df, by, pass_no=len(crossings_by_pass))
        if not metrics["rows"]:
            break
        links_df = links_df.join(splittable_df, link_key, "left_anti").unionByName(
            new_links_df
        )

    endpoints_sql = "sort_array(collect_list(struct(link.start, p, q)))"
    arcs_df = links_df.groupBy(expr("link.arc_id AS arc_id"), *by).agg(
        expr(f"concat(array({endpoints_sql}[0].p), {endpoints_sql}.q) AS points"),
        F.max("n_uses").alias("n_uses"),
    )
    return RepairResult(
        replace(topology, arcs=arcs_df),
        reduce(DataFrame.unionByName, crossings_by_pass),
        _summarize_repair(initial_links_df, links_df, crossings_by_pass[0], by),
    )


def _split(spans_df: DataFrame, by: list[str], pass_no: int) -> tuple[DataFrame, dict]:
    """Split arc spans into links at interior points whose weight is at least the span's cutoff.

    A link runs from p to q and retains its dropped points in case it has to be split again.
    """
    split_points_df = spans_df.selectExpr(
        "*", f"filter(sequence(0, size(weights) + 1), i -> {KEEP_POINT_SQL}) AS stops"
    )
    index_pairs_sql = (
        "arrays_zip(slice(stops, 1, size(stops) - 1), slice(stops, 2, size(stops) - 1))"
    )
    links_df = split_points_df.selectExpr(
        "*", f"inline({index_pairs_sql}) AS (i, j)"
    ).select(
        *by,
        expr(
            """named_struct(
            'arc_id', link.arc_id, 'start', link.start + i, 'stop', link.start + j) AS link"""
        ),
        "n_uses",
        lit(pass_no).alias("pass_no"),
        expr("points[i] AS p"),
        expr("points[j] AS q"),
        expr("slice(points, i + 1, j - i + 1) AS points"),
        expr("slice(weights, i + 1, j - i - 1) AS weights"),
    )
    bbox_exprs = [f"least(p.{axis}, q.{axis}) AS min_{axis}" for axis in "xy"]
    bbox_exprs += [f"greatest(p.{axis}, q.{axis}) AS max_{axis}" for axis in "xy"]
    bbox_df = links_df.selectExpr("*", *bbox_exprs).withColumn("level", box_level())
    return materialize_with_metrics(
        bbox_df, rows=count("*"), levels=expr("collect_set(if(p = q, NULL, level))")
    )


def _find_crossings(
    new_links_df: DataFrame,
    new_levels: list[int],
    links_df: DataFrame,
    levels: set[int],
    by: list[str],
) -> DataFrame:
    """Return pairs of a new link and any other link that cross at one point interior to both."""

    def assign_cells(side_df: DataFrame, alias: str) -> DataFrame:
        segments_df = side_df.filter("p != q").withColumn("is_left", lit(alias == "a"))
        payload = struct("link", "pass_no", "p", "q", *BBOX_COLUMNS).alias(alias)
        return place(segments_df, new_levels, levels).select(
            *by, *CELL_COLUMNS, payload
        )

    def orientation(link: str, point: str) -> str:
        first_term = f"({link}.q.x - {link}.p.x) * ({point}.y - {link}.p.y)"
        return f"({first_term} - ({link}.q.y - {link}.p.y) * ({point}.x - {link}.p.x))"

    # Deduplicate pairs: two new links match in both orders, and any pair may share several cells.
    conditions = [
        "(a.pass_no > b.pass_no OR a.link < b.link)",
        f"sign({orientation('a', 'b.p')}) * sign({orientation('a', 'b.q')}) < 0",
        f"sign({orientation('b', 'a.p')}) * sign({orientation('b', 'a.q')}) < 0",
        *(
            f"{cell_index(f'greatest(a.min_{axis}, b.min_{axis})')} = cell_{axis}"
            for axis in "xy"
        ),
    ]
    fraction_along_a = f"{orientation('b', 'a.p')} / ({orientation('b', 'a.p')} - {orientation('b', 'a.q')})"
    return (
        assign_cells(new_links_df, "a")
        .join(assign_cells(links_df, "b"), [*by, *CELL_COLUMNS])
        .filter(" AND ".join(conditions))
        .selectExpr(
            *by,
            "a.link AS link_a",
            "b.link AS link_b",
            *(
                f"a.p.{axis} + (a.q.{axis} - a.p.{axis}) * {fraction_along_a} AS {axis}"
                for axis in "xy"
            ),
        )
    )


def _crossed_links(crossings_df: DataFrame, by: list[str]) -> DataFrame:
    return crossings_df.select(*by, expr("explode(array(link_a, link_b)) AS link"))


def _summarize_repair(
    before_df: DataFrame, after_df: DataFrame, crossings_df: DataFrame, by: list[str]
) -> DataFrame:
    crossed_df = _crossed_links(crossings_df, by).distinct()
    indicators_df = (
        before_df.selectExpr(
            *by, "1 AS before", "0 AS crossed", "0 AS after", "pass_no"
        )
        .union(crossed_df.selectExpr(*by, "0", "1", "0", "0"))
        .union(after_df.selectExpr(*by, "0", "0", "1", "pass_no"))
    )
    return indicators_df.groupBy(*by).agg(
        expr("sum(before) AS n_links"),
        expr("sum(crossed) AS n_crossed"),
        expr("sum(after - before) AS n_restored"),
        expr("max(pass_no) AS n_passes"),
    )
