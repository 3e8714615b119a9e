"""Ingest election returns into stored tables, and apply amendments and reloads."""

import hashlib
from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit, when, xxhash64

from districtlens import limits
from districtlens.execution import (
    materialize_to_parquet,
    broadcast_if_small,
    repartition_by_range,
    materialize,
    materialize_with_metrics,
    session_settings,
    run_concurrently,
    repartition_for_compute,
)
from districtlens.operators.amendments import (
    VOTE_COUNT_KEY,
    latest_decisions,
    initial_counts,
    is_incomplete,
    merge_decisions,
)
from districtlens.operators.lookup import with_possible_match
from districtlens.operators.returns import (
    ELECTION_KEY,
    PARTY_CODES,
    RACE_KEY,
    VTD_KEY,
    house_race_votes,
    filter_has_vtd,
)
from districtlens.plans.defaults import LATEST_ELECTION
from districtlens.sources.catalog import load_repartitioned, load_table
from districtlens.sources.csv_tables import CsvTable
from districtlens.sources.storage import get_file_signature, list_input_files
from districtlens.sources.stored import JobOutput, StoredTable

# Length of the election night window, measured from an election's first report.
ELECTION_NIGHT_MICROSECONDS = 24 * 3600 * 1_000_000

# Keep one writer open per election in each task to avoid sorting and spilling rows by partition.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def ingest_returns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load raw returns files into a table partitioned by election, and quarantine invalid rows.

    Returns row and vote counts per state, election and status, computed from the written tables.
    """
    output = JobOutput(spark, out_dir)
    raw_table = CsvTable(spark, output.folder("files"), by="election_year", gzip=True)
    with session_settings(spark, _UNSORTED_WRITE_SETTINGS):
        raw_table.write(load_repartitioned(spark, data_dir, "election_returns"))
    accepted = output.table("returns", by="election_year")
    quarantine = output.table("quarantine", by="election_year")
    load_returns(
        raw_table.read(),
        load_table(spark, data_dir, "vtd_shapes"),
        accepted,
        quarantine,
    )

    accepted_rows = accepted.read().selectExpr(
        "*", "'accepted' AS status", "1L AS copies"
    )
    return (
        accepted_rows.unionByName(quarantine.read())
        .groupBy(*ELECTION_KEY, "status")
        .agg(
            F.sum("copies").alias("n_rows"),
            expr("sum(copies * coalesce(votes, 0)) AS votes"),
        )
    )


def load_returns(
    raw_returns: DataFrame,
    vtds: DataFrame,
    accepted: StoredTable,
    quarantine: StoredTable,
) -> None:
    """Validate the complete returns of one or more elections and overwrite their partitions.

    The load is skipped if both tables were last loaded from the same, unchanged files.
    """
    signatures = [
        (file, get_file_signature(file)) for file in list_input_files(raw_returns)
    ]
    source_hash = hashlib.sha256(repr(signatures).encode()).hexdigest()
    if signatures and accepted.notes() == quarantine.notes() == {"source": source_hash}:
        return
    returns, metrics = materialize_to_parquet(
        raw_returns, years=collect_set("election_year")
    )
    validated = validate_returns(returns, vtds)
    valid_rows = validated.filter("status = 'accepted'").drop("status", "copies")
    invalid_rows = validated.filter("status != 'accepted'").hint(
        "rebalance", "election_year"
    )
    with session_settings(raw_returns.sparkSession, _UNSORTED_WRITE_SETTINGS):
        run_concurrently(
            raw_returns.sparkSession,
            lambda: accepted.replace_partitions(
                valid_rows, metrics["years"], source=source_hash
            ),
            lambda: quarantine.replace_partitions(
                invalid_rows, metrics["years"], source=source_hash
            ),
        )


def validate_returns(returns: DataFrame, vtds: DataFrame) -> DataFrame:
    """Add status and copies columns, collapsing a row's extra copies into one 'repeat' row.

    Only suspect rows are shuffled and compared in full, at the cost of scanning `returns` several
    times.
    """
    known_vtds = broadcast_if_small(
        vtds.select(*VTD_KEY).distinct().withColumn("is_known", lit(True))
    )
    suspect_rows, other_rows = _split_suspect_rows(returns, known_vtds)
    deduped = materialize(
        suspect_rows.groupBy(*returns.columns).count().join(known_vtds, VTD_KEY, "left")
    )
    status_sql = f"""
        CASE WHEN coalesce(cntyvtd, '') = '' THEN 'no_vtd'
             WHEN votes IS NULL THEN 'no_votes'
             WHEN party NOT IN {PARTY_CODES} THEN 'bad_party'
             WHEN is_known IS NULL THEN 'unknown_vtd'
             ELSE 'accepted' END"""
    split_duplicates_sql = (
        f"stack(2, {status_sql}, 1L, 'repeat', count - 1) AS (status, copies)"
    )
    return (
        other_rows.withColumn("is_known", lit(True))
        .selectExpr(*returns.columns, f"{status_sql} AS status", "1L AS copies")
        .union(
            deduped.selectExpr(*returns.columns, split_duplicates_sql).filter(
                "copies > 0"
            )
        )
    )


def _split_suspect_rows(
    returns: DataFrame, known_vtds: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows that may be duplicates or have an unknown VTD from those that pass both checks."""
    row_hash = xxhash64(*returns.columns)
    vtd_hash = xxhash64(*VTD_KEY)
    n_tasks = ceil(returns.count() / limits.TASK_VALUES)
    hashes = repartition_for_compute(
        returns.select(row_hash.alias("digest")), "digest", tasks=n_tasks
    )
    duplicate_hashes = (
        hashes.groupBy("digest").count().filter("count > 1").select("digest")
    )
    unknown_hashes = (
        filter_has_vtd(returns)
        .select(*VTD_KEY)
        .distinct()
        .join(known_vtds, VTD_KEY, "left_anti")
        .select(vtd_hash)
    )
    flagged = with_possible_match(returns, "may_repeat", row_hash, duplicate_hashes)
    flagged = with_possible_match(flagged, "may_be_unknown", vtd_hash, unknown_hashes)
    is_suspect = expr("may_repeat OR may_be_unknown")
    columns = returns.columns
    return flagged.filter(is_suspect).select(columns), flagged.filter(
        ~is_suspect
    ).select(columns)


def apply_amendments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store vote counts per candidate and VTD, then merge recount decisions into that table.

    Subsequent runs only merge, so an interrupted run never reverts a recount. Returns the current
    non-void counts, each with the ID of the amendment that set it, if any.
    """
    output = JobOutput(spark, out_dir)
    counts = output.table("counts", by="election_year")
    if not counts.exists():
        returns = load_table(spark, data_dir, "election_returns")
        with session_settings(spark, _UNSORTED_WRITE_SETTINGS):
            counts.write(
                initial_counts(
                    repartition_by_range(
                        filter_has_vtd(returns), VOTE_COUNT_KEY, returns.count()
                    )
                )
            )
    amendments = load_table(spark, data_dir, "return_amendments")
    amend_counts(counts, amendments, output.table("quarantine"))
    return (
        counts.read()
        .filter("kind != 'void'")
        .select(*VOTE_COUNT_KEY, "votes", "amendment_id")
    )


def amend_counts(
    counts: StoredTable, amendments: DataFrame, quarantine: StoredTable
) -> None:
    """Merge valid amendments into the affected election partitions and quarantine the rest."""
    validated = amendments.withColumn(
        "reason", when(expr("cntyvtd = ''"), "no_vtd").when(is_incomplete(), "no_votes")
    )
    rejected = validated.filter("reason IS NOT NULL")
    if quarantine.exists():
        rejected = rejected.unionByName(quarantine.read())

    decisions, metrics = materialize_with_metrics(
        latest_decisions(validated.filter("reason IS NULL")),
        years=collect_set("election_year"),
    )
    merged = merge_decisions(counts.read(), decisions)
    with session_settings(counts.spark, _UNSORTED_WRITE_SETTINGS):
        run_concurrently(
            amendments.sparkSession,
            lambda: counts.replace_partitions(merged, metrics["years"]),
            lambda: quarantine.write(rejected.distinct()),
        )


def election_year_reload(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] = (LATEST_ELECTION,),
) -> DataFrame:
    """Store all House results as of election night, then reload `years` with late-arriving returns.

    Subsequent runs only reload. Returns the stored table; load_no identifies the load that wrote
    each row.
    """
    returns = load_table(spark, data_dir, "election_returns")
    results = JobOutput(spark, out_dir).table("results", by="election_year")
    if not results.exists():
        _load_election_night_results(results, returns)
    load_elections(results, returns, years, load_no=2)
    return results.read()


def _load_election_night_results(results: StoredTable, returns: DataFrame) -> None:
    start_times, metrics = materialize_with_metrics(
        returns.groupBy("election_year").agg(
            expr("min(unix_micros(reported_at)) AS opened")
        ),
        years=collect_set("election_year"),
    )
    with_start_time = returns.join(
        broadcast_if_small(start_times, len(metrics["years"])), "election_year"
    )
    election_night_returns = with_start_time.filter(
        f"unix_micros(reported_at) - opened < {ELECTION_NIGHT_MICROSECONDS}"
    )
    load_elections(results, election_night_returns, metrics["years"], load_no=1)


def load_elections(
    results: StoredTable, returns: DataFrame, years: Sequence[int], load_no: int
) -> None:
    """Overwrite the House results for `years`, leaving other partitions untouched."""
    votes = house_race_votes(returns).select(
        *RACE_KEY,
        "cntyvtd",
        "total_votes",
        "dem_votes",
        "rep_votes",
        lit(load_no).alias("load_no"),
    )
    results.replace_partitions(votes, years)
