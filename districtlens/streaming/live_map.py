"""Streaming updates to the feature properties of a live top-race map with static geometry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from districtlens.execution import broadcast_if_small
from districtlens.functions.shares import winner
from districtlens.operators.returns import VTD_KEY, top_race_votes, top_races
from districtlens.plans.inputs import load_drawable_vtds
from districtlens.sources.catalog import load_repartitioned
from districtlens.sources.stored import JobOutput, StoredTable
from districtlens.streaming.feeds import replay_as_stream
from districtlens.streaming.sinks import start_append_sink, start_upsert_sink

KEY = ["election_year", "fid"]


def stream_map_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay election returns as a stream and return the votes and leader for each map feature."""
    output = JobOutput(spark, out_dir)
    features = broadcast_if_small(
        load_drawable_vtds(spark, data_dir).select("fid", *VTD_KEY)
    )
    returns = load_repartitioned(spark, data_dir, "election_returns")
    replay_as_stream(
        returns,
        lambda stream, job_output: start_map_refresh(stream, features, job_output),
        output,
    )
    return properties_table(output).read()


def start_map_refresh(
    returns: DataFrame,
    features: DataFrame,
    output: JobOutput,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start the queries that update `properties_table` and quarantine returns matching no feature.

    `features` holds the fid, statefp and cntyvtd of each feature rendered on the map.
    """

    def build_properties(votes: DataFrame) -> DataFrame:
        return votes.join(features, VTD_KEY).select(
            *KEY,
            expr("total_votes AS all_votes"),
            "rep_votes",
            "dem_votes",
            winner({"R": "rep_votes", "D": "dem_votes"}).alias("leader"),
        )

    unmatched = (
        top_races(returns).join(features, VTD_KEY, "left_anti").select(returns.columns)
    )
    return [
        start_upsert_sink(
            top_race_votes(returns),
            properties_table(output),
            interval,
            build_properties,
        ),
        start_append_sink(unmatched, output.table("unmatched"), interval),
    ]


def properties_table(output: JobOutput) -> StoredTable:
    """Return the table of votes and leader per election and feature. Features with the same VTD key share values."""
    return output.table("properties", key=KEY, by="election_year", bucket_by=["fid"])
