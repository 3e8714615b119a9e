"""Adjacency graph analysis of voting districts (VTDs)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from districtlens.execution import broadcast_if_small, materialize
from districtlens.functions.geometry import area, perimeter, polygon_count
from districtlens.functions.shares import two_party_leader
from districtlens.operators.borders import border_graph, dissolve, feature_contacts
from districtlens.operators.graph import connected_components, hop_counts
from districtlens.operators.ranking import with_group_totals
from districtlens.operators.returns import (
    ELECTION_KEY,
    RACE_KEY,
    VTD_KEY,
    filter_contest,
    house_races,
    top_race_votes,
)
from districtlens.plans.defaults import OFFICE
from districtlens.plans.inputs import load_drawable_vtds
from districtlens.sources.catalog import load_table
from districtlens.sources.stored import JobOutput


def vtd_adjacency(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every pair of VTD features that share a corner or a border, with the shared length."""
    pairs = feature_contacts(load_table(spark, data_dir, "vtd_shapes")).selectExpr(
        "fid_a",
        "fid_b",
        "if(shared > 0, 'border', 'corner') AS contact",
        "shared AS shared_m",
    )
    return JobOutput(spark, out_dir).save("adjacency", pairs)


def race_outlines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dissolved outline of each House race's reporting VTDs and return its measurements.

    An outline that differs from the official district indicates missing or misfiled returns.
    """
    vtds = load_drawable_vtds(spark, data_dir)
    returns = house_races(load_table(spark, data_dir, "election_returns"))
    reporting_vtds = returns.select(*RACE_KEY, "cntyvtd").distinct()
    race_features = materialize(
        reporting_vtds.join(vtds, VTD_KEY).select(*RACE_KEY, "fid")
    )
    feature_counts = race_features.groupBy(*RACE_KEY).agg(
        count("*").alias("n_features")
    )
    outlines = dissolve(vtds, race_features, ["statefp"], RACE_KEY).join(
        feature_counts, RACE_KEY, "left"
    )
    saved = JobOutput(spark, out_dir).save("outlines", outlines, by="election_year")
    return saved.select(
        *RACE_KEY,
        "n_features",
        polygon_count().alias("n_polygons"),
        area().alias("area_m2"),
        perimeter().alias("perimeter_m"),
    )


def party_strongholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of VTDs that one party led in the top race, keyed by first VTD."""
    group_key = [*ELECTION_KEY, "leader"]
    leaders = top_race_votes(load_table(spark, data_dir, "election_returns")).select(
        *ELECTION_KEY, expr("cntyvtd AS node"), two_party_leader().alias("leader")
    )
    graph = _build_vtd_graph(spark, data_dir).join(
        leaders.filter("leader != 'tie'"), ["statefp", "node"]
    )
    regions = connected_components(graph, group_key)
    return with_group_totals(
        regions, [*group_key, "component"], region_size=count("*")
    ).selectExpr(
        *ELECTION_KEY,
        "node AS cntyvtd",
        "leader",
        "component AS region_key",
        "region_size",
    )


def hops_from_district(
    spark: SparkSession, data_dir: str, office: str = OFFICE
) -> DataFrame:
    """Compute each VTD's hop distance to the nearest VTD in the race for `office`, per election."""
    returns = load_table(spark, data_dir, "election_returns")
    source_nodes = (
        filter_contest(returns, office)
        .selectExpr(*ELECTION_KEY, "cntyvtd AS node")
        .distinct()
    )
    graph = (
        _build_vtd_graph(spark, data_dir)
        .join(broadcast_if_small(returns.select(*ELECTION_KEY).distinct()), "statefp")
        .join(
            source_nodes.withColumn("is_source", lit(True)),
            [*ELECTION_KEY, "node"],
            "left",
        )
    )
    return hop_counts(graph, ELECTION_KEY).withColumnRenamed("node", "cntyvtd")


def _build_vtd_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return border_graph(load_drawable_vtds(spark, data_dir), ["statefp"], "cntyvtd")
