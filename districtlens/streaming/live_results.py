"""Live House results per voting district (VTD)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from districtlens.operators.returns import (
    RACE_KEY,
    house_races,
    vote_sums,
    with_percentages,
    filter_has_vtd,
)
from districtlens.sources.catalog import load_repartitioned
from districtlens.sources.stored import JobOutput, StoredTable
from districtlens.streaming.feeds import replay_as_stream, deduplicate_stream
from districtlens.streaming.sinks import start_upsert_sink

KEY = [*RACE_KEY, "cntyvtd"]


def stream_precinct_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay election returns as a stream and return the final House results per VTD."""
    output = JobOutput(spark, out_dir)
    replay_as_stream(
        load_repartitioned(spark, data_dir, "election_returns"), follow_results, output
    )
    return results_table(output).read()


def follow_results(
    returns: DataFrame, output: JobOutput, interval: str | None = None
) -> list[StreamingQuery]:
    """Start the query that updates `results_table`. Duplicate reports are dropped, however late."""
    reports = deduplicate_stream(filter_has_vtd(house_races(returns)))
    votes = reports.groupBy(*KEY).agg(
        *vote_sums(), F.max("reported_at").alias("last_reported")
    )
    results = with_percentages(votes).selectExpr(
        "* EXCEPT (last_reported)", "last_reported"
    )
    return [start_upsert_sink(results, results_table(output), interval)]


def results_table(output: JobOutput) -> StoredTable:
    """Return the table of votes, percentages and latest report time per race and VTD."""
    return output.table("results", key=KEY, by="election_year", bucket_by=RACE_KEY)
