"""Test streaming jobs with late data, duplicates and crashes, using synthetic election returns."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from districtlens import limits
from districtlens.session import CLUSTER_SETTINGS, STATE_STORE
from districtlens.sources.catalog import SCHEMAS
from districtlens.sources.stored import JobOutput, StoredTable
from districtlens.streaming import (
    lead_changes,
    live_map,
    live_results,
    progress,
    recounts,
    sinks,
)
from districtlens.streaming.feeds import (
    read_file_stream,
    process_all_available,
    replay_as_stream,
)
from tests.support.formats import read_files_recursively
from tests.support.tables import assert_rows_equal


def at(minute):
    return datetime(2014, 11, 5, 2, minute, tzinfo=UTC)


def make_return_row(party, votes, minute, office="U.S. Rep 1", vtd="1A"):
    return vtd, "0001", "001", 2014, office, "Candidate", party, votes, at(minute)


@pytest.fixture
def output(spark, out):
    return JobOutput(spark, out)


@pytest.fixture
def deliver(spark, output):
    """Append rows to the input directory and process all available data from the job's checkpoint."""

    def run(start_job, *rows, table="election_returns"):
        input_dir = output.folder("inbox")
        schema = SCHEMAS[table]
        if rows:
            spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(
                input_dir, "append"
            )
        process_all_available(
            start_job(read_file_stream(spark, input_dir, schema), output)
        )

    return run


@pytest.fixture
def crash_after_storing(monkeypatch, deliver):
    """Deliver rows, then fail after the sink write but before Spark commits the micro-batch."""
    original_append = StoredTable.append

    def append_and_fail(table, df, **metadata):
        original_append(table, df, **metadata)
        raise ConnectionError("lost the application")

    def run(start_job, *rows):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(StoredTable, "append", append_and_fail)
            deliver(start_job, *rows)

    return run


@pytest.fixture(params=["heap", "rocksdb"])
def either_state_store(spark, request):
    settings = CLUSTER_SETTINGS if request.param == "rocksdb" else {}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.usefixtures("either_state_store")
def test_duplicate_reports_and_retried_batches_are_counted_once(
    deliver, crash_after_storing, output
):
    deliver(live_results.follow_results, make_return_row("D", 30, 10))
    crash_after_storing(live_results.follow_results, make_return_row("R", 10, 5))
    deliver(live_results.follow_results, make_return_row("D", 30, 10))
    expected = [("0001", 2014, "U.S. Rep 1", "1A", 40, 10, 30, 25, 75, at(10))]
    assert_rows_equal(live_results.results_table(output).read(), expected)


def test_late_row_retracts_lead_change(deliver, crash_after_storing, output):
    def read_lead_changes():
        return (
            lead_changes.leads_table(output)
            .read()
            .select("reported_at", "leader", "dem_votes")
        )

    deliver(
        lead_changes.follow_leads,
        make_return_row("D", 5, 10),
        make_return_row("R", 8, 20),
    )
    assert_rows_equal(read_lead_changes(), [(at(10), "D", 5), (at(20), "R", 5)])
    crash_after_storing(lead_changes.follow_leads, make_return_row("D", 3, 1))
    deliver(lead_changes.follow_leads)
    assert_rows_equal(read_lead_changes(), [(at(1), "D", 3)])


def test_single_race_batches_read_and_write_one_partition(
    spark, deliver, output, out, monkeypatch
):
    monkeypatch.setitem(lead_changes.TABLE_PARTITIONING, "n_buckets", 8)
    deliver(
        lead_changes.follow_leads,
        *(make_return_row("D", 1, 0, f"U.S. Rep {n}") for n in range(1, 9)),
    )
    initial_files = read_files_recursively(out, "*.parquet")
    scanned_folders = []
    original_scan = StoredTable._scan

    def scan_spy(table, commit, folders):
        scanned_folders.extend(folders)
        return original_scan(table, commit, folders)

    input_dir = output.folder("inbox")
    schema = SCHEMAS["election_returns"]
    returns_df = spark.createDataFrame(
        [make_return_row("DR"[n % 2], 2, n) for n in range(1, 18)], schema
    )
    returns_df.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(
        input_dir, "append"
    )
    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "_scan", scan_spy)
        stream_df = (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(input_dir)
        )
        process_all_available(lead_changes.follow_leads(stream_df, output))

    def get_buckets(paths):
        return {
            name
            for path in paths
            for name in path.split("/")
            if name.startswith("bucket=")
        }

    new_files = read_files_recursively(out, "*.parquet").keys() - initial_files.keys()
    assert (
        len(get_buckets(initial_files)) > 1
        and len(get_buckets([*new_files, *scanned_folders])) == 1
    )
    assert lead_changes.leads_table(output).read().count() == 8 + 17


def test_late_row_moves_voting_district_to_earlier_window(deliver, output):
    deliver(progress.follow_progress, make_return_row("D", 5, 30, "Governor"))
    deliver(progress.follow_progress, make_return_row("R", 2, 14, "Governor"))
    windows_df = progress.progress_table(output).read().drop("statefp", "election_year")
    assert_rows_equal(windows_df, [(at(0), 2, 1, 2, 1), (at(30), 5, 0, 7, 1)])


def test_returns_without_shape_go_to_unmatched_table(spark, deliver, output):
    features_df = spark.createDataFrame(
        [(7, "0001", "1A")], ["fid", "statefp", "cntyvtd"]
    )
    unmatched_row = make_return_row("R", 2, 0, "Governor", vtd=None)
    deliver(
        lambda stream_df, job_output: live_map.start_map_refresh(
            stream_df, features_df, job_output
        ),
        make_return_row("D", 5, 0, "Governor"),
        unmatched_row,
    )
    assert_rows_equal(
        live_map.properties_table(output).read(), [(2014, 7, 5, 0, 5, "D")]
    )
    assert_rows_equal(output.table("unmatched").read(), [unmatched_row])


def test_replay_is_idempotent_and_rejects_partial_writes(spark, output):
    for _ in range(2):
        replay_as_stream(spark.range(30), lambda *_: [], output)
    input_dir = Path(output.folder("inbox").removeprefix("file:"))
    assert spark.read.parquet(*map(str, input_dir.iterdir())).count() == 30

    next(input_dir.rglob("_SUCCESS")).unlink()
    with pytest.raises(FileExistsError, match="arrived in part"):
        replay_as_stream(spark.range(30), lambda *_: [], output)


def test_out_of_order_amendment_does_not_restore_voided_count(deliver, output):
    def make_amendment(sequence_no, kind, votes):
        return (
            sequence_no,
            "0001",
            2014,
            "1A",
            "Governor",
            "Candidate",
            "D",
            kind,
            votes,
            at(sequence_no),
        )

    for rows in (
        [make_amendment(2, "void", 9)],
        [make_amendment(1, "set", 5), make_amendment(3, "set", None)],
    ):
        deliver(recounts.follow_amendments, *rows, table="return_amendments")
    latest_df = (
        recounts.decisions_table(output).read().select("kind", "votes", "n_decisions")
    )
    assert_rows_equal(latest_df, [("void", None, 2)])
    assert_rows_equal(
        output.table("quarantine").read(), [make_amendment(3, "set", None)]
    )


def test_batch_writes_one_file_per_partition(spark, deliver, output, out):
    features_df = spark.range(40).selectExpr(
        "id AS fid", "'0001' AS statefp", "string(id) AS cntyvtd"
    )
    deliver(
        lambda stream_df, job_output: live_map.start_map_refresh(
            stream_df, features_df, job_output
        ),
        *(make_return_row("D", 1, 0, "Governor", str(n)) for n in range(40)),
    )
    table = live_map.properties_table(output)
    assert table.read().count() == 40
    assert len(read_files_recursively(f"{out}/properties", "*.parquet")) == len(
        table.folders()
    )


def test_state_partitions_are_capped_below_shuffle_partitions(
    spark, deliver, output, out, configure
):
    configure("spark.sql.shuffle.partitions", "60")
    amendment = (1, "0001", 2014, "1A", "Governor", "Candidate", "D", "set", 5, at(1))
    deliver(recounts.follow_amendments, amendment, table="return_amendments")
    assert_rows_equal(recounts.decisions_table(output).read().select("votes"), [(5,)])
    state_dirs = list(Path(out, "decisions/_checkpoint/state/0").glob("[0-9]*"))
    assert len(state_dirs) == limits.STATE_PARTITIONS
    assert spark.conf.get("spark.sql.shuffle.partitions") == "60"


def test_cluster_session_uses_rocksdb_state_store(
    spark, deliver, output, out, monkeypatch
):
    monkeypatch.setattr(sinks, "on_cluster", lambda _: True)
    for _ in range(2):
        deliver(live_results.follow_results, make_return_row("D", 30, 10))
    assert_rows_equal(
        live_results.results_table(output).read().select("total_votes"), [(30,)]
    )
    assert (
        "RocksDBStateStoreProvider"
        in Path(out, "results/_checkpoint/offsets/1").read_text()
    )
    assert spark.conf.get(STATE_STORE, None) is None
