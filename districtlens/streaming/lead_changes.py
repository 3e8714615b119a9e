"""Streaming detection of lead changes between the two parties in House races."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from districtlens.execution import materialize_with_count
from districtlens.functions.shares import two_party_leader
from districtlens.operators.ranking import with_preceding
from districtlens.operators.returns import RACE_KEY, house_races, party_votes
from districtlens.sources.catalog import load_repartitioned
from districtlens.sources.stored import JobOutput, StoredTable
from districtlens.streaming.feeds import replay_as_stream
from districtlens.streaming.sinks import start_recompute_sink

RACE_SNAPSHOT_KEY = [*RACE_KEY, "reported_at"]
TABLE_PARTITIONING = {"by": "election_year", "bucket_by": RACE_KEY}


def stream_lead_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay election returns as a stream and return every lead change in each House race."""
    output = JobOutput(spark, out_dir)
    replay_as_stream(
        load_repartitioned(spark, data_dir, "election_returns"), follow_leads, output
    )
    return leads_table(output).read()


def follow_leads(
    returns: DataFrame, output: JobOutput, interval: str | None = None
) -> list[StreamingQuery]:
    """Start the query that updates `leads_table`. Late data may add or retract lead changes."""
    house_returns = house_races(returns)
    log = output.table("reports", **TABLE_PARTITIONING)
    leads = leads_table(output)
    return [
        start_recompute_sink(
            house_returns,
            log,
            leads,
            RACE_KEY,
            _aggregate_reports,
            _detect_lead_changes,
            interval,
        )
    ]


def leads_table(output: JobOutput) -> StoredTable:
    """Return the table of each race's first lead and later changes, with both parties' running totals."""
    return output.table("lead_changes", **TABLE_PARTITIONING)


def _aggregate_reports(returns: DataFrame) -> DataFrame:
    return party_votes(returns, RACE_SNAPSHOT_KEY).drop("total_votes")


def _detect_lead_changes(reports: DataFrame) -> DataFrame:
    vote_aggs = [F.sum("dem_votes").alias("dem"), F.sum("rep_votes").alias("rep")]
    deltas, n_deltas = materialize_with_count(
        reports.groupBy(*RACE_SNAPSHOT_KEY).agg(*vote_aggs)
    )
    preceding_sums = {"dem_before": col("dem"), "rep_before": col("rep")}
    leads = (
        with_preceding(
            deltas, RACE_KEY, ["reported_at"], sums=preceding_sums, max_rows=n_deltas
        )
        .selectExpr(
            *RACE_SNAPSHOT_KEY,
            "dem_before + dem AS dem_votes",
            "rep_before + rep AS rep_votes"
        )
        .withColumn("leader", two_party_leader())
        .filter("leader != 'tie'")
    )
    previous_lead = {"last_lead": struct("reported_at", "leader")}
    return (
        with_preceding(
            leads, RACE_KEY, ["reported_at"], maxima=previous_lead, max_rows=n_deltas
        )
        .filter("leader IS DISTINCT FROM last_lead.leader")
        .select(*RACE_SNAPSHOT_KEY, "leader", "dem_votes", "rep_votes")
    )
