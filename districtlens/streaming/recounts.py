"""Streaming job that tracks the latest recount decision for each vote count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from districtlens.operators.amendments import (
    VOTE_COUNT_KEY,
    latest_decisions,
    is_incomplete,
)
from districtlens.operators.returns import RACE_KEY
from districtlens.sources.catalog import load_table
from districtlens.sources.stored import JobOutput, StoredTable
from districtlens.streaming.feeds import replay_as_stream, deduplicate_stream
from districtlens.streaming.sinks import start_append_sink, start_upsert_sink


def stream_amendments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay recount decisions as a stream and return the latest decision for each vote count."""
    output = JobOutput(spark, out_dir)
    replay_as_stream(
        load_table(spark, data_dir, "return_amendments"), follow_amendments, output
    )
    return decisions_table(output).read()


def follow_amendments(
    amendments: DataFrame, output: JobOutput, interval: str | None = None
) -> list[StreamingQuery]:
    """Start the queries that update `decisions_table` and quarantine incomplete amendments."""
    decisions = deduplicate_stream(
        amendments.filter(~is_incomplete()), ["amendment_id"]
    )
    current_decisions = latest_decisions(
        decisions, count("*").alias("n_decisions")
    ).select(
        *VOTE_COUNT_KEY, "amendment_id", "kind", "votes", "issued_at", "n_decisions"
    )
    return [
        start_upsert_sink(current_decisions, decisions_table(output), interval),
        start_append_sink(
            amendments.filter(is_incomplete()), output.table("quarantine"), interval
        ),
    ]


def decisions_table(output: JobOutput) -> StoredTable:
    """Return the table of the latest decision and number of decisions for each vote count."""
    return output.table(
        "decisions", key=VOTE_COUNT_KEY, by="election_year", bucket_by=RACE_KEY
    )
