"""Vote reporting progress per state in 15-minute windows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from districtlens.operators.returns import (
    ELECTION_KEY,
    top_races,
    total_votes,
    filter_has_vtd,
)
from districtlens.sources.catalog import load_repartitioned
from districtlens.sources.stored import JobOutput, StoredTable
from districtlens.streaming.feeds import replay_as_stream
from districtlens.streaming.sinks import start_recompute_sink

WINDOW_DURATION = "15 minutes"
TABLE_PARTITIONING = {"by": "election_year", "bucket_by": ELECTION_KEY}


def stream_reporting_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay election returns as a stream and return the top race's progress per 15-minute window."""
    output = JobOutput(spark, out_dir)
    replay_as_stream(
        load_repartitioned(spark, data_dir, "election_returns"), follow_progress, output
    )
    return progress_table(output).read()


def follow_progress(
    returns: DataFrame, output: JobOutput, interval: str | None = None
) -> list[StreamingQuery]:
    """Start the query that updates `progress_table`. A late row corrects its window and all later ones."""
    log = output.table("reports", **TABLE_PARTITIONING)
    progress = progress_table(output)
    top_returns = top_races(returns)
    return [
        start_recompute_sink(
            top_returns,
            log,
            progress,
            ELECTION_KEY,
            _aggregate_reports,
            _compute_progress,
            interval,
        )
    ]


def progress_table(output: JobOutput) -> StoredTable:
    """Return the table of votes, newly reporting VTDs and running totals per state, election and window."""
    return output.table("progress", **TABLE_PARTITIONING)


def _aggregate_reports(returns: DataFrame) -> DataFrame:
    windowed = returns.withColumn(
        "window_start", window("reported_at", WINDOW_DURATION)["start"]
    )
    return total_votes(windowed, [*ELECTION_KEY, "cntyvtd", "window_start"])


def _compute_progress(reports: DataFrame) -> DataFrame:
    first_window = F.min("window_start").alias("window_start")
    first_reports = (
        filter_has_vtd(reports).groupBy(*ELECTION_KEY, "cntyvtd").agg(first_window)
    )
    window_totals = (
        reports.selectExpr(*ELECTION_KEY, "window_start", "total_votes", "0 AS is_new")
        .union(first_reports.selectExpr(*ELECTION_KEY, "window_start", "0", "1"))
        .groupBy(*ELECTION_KEY, "window_start")
        .agg(F.sum("total_votes").alias("votes"), F.sum("is_new").alias("new_vtds"))
    )
    # Partitions stay small: an election has at most 96 windows per day, regardless of state size.
    cumulative = Window.partitionBy(*ELECTION_KEY).orderBy("window_start")
    return window_totals.withColumns(
        {
            "votes_so_far": F.sum("votes").over(cumulative),
            "vtds_so_far": F.sum("new_vtds").over(cumulative),
        }
    )
