"""Test stored tables and the loads and merges that rely on them."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from districtlens.execution import get_checkpoint_dir
from districtlens.operators.amendments import initial_counts
from districtlens.operators.returns import filter_has_vtd
from districtlens.plans import loading, population
from districtlens.sources import stored
from districtlens.sources.catalog import load_table
from districtlens.sources.stored import MissingOutputError, JobOutput
from tests.support.formats import read_files_recursively
from tests.support.tables import as_tuples, assert_rows_equal


@pytest.fixture
def output(spark, out):
    return JobOutput(spark, out)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "year int, code string")


def test_failed_write_preserves_existing_rows(output, pairs):
    table = output.table("t", by="year")
    table.write(pairs((1, "007")))
    with pytest.raises(Exception, match="lost a task"):
        table.write(
            pairs((2, "x")).withColumn(
                "code", raise_error("lost a task").cast("string")
            )
        )
    assert_rows_equal(table.read(), [(1, "007")])

    table.write(table.read().withColumn("year", lit(3)))
    assert_rows_equal(table.read(), [(3, "007")])


@pytest.mark.parametrize("layout", [{}, {"by": "year"}, {"by": "code", "csv": True}])
def test_preserves_schema_in_every_layout_even_when_empty(output, pairs, layout):
    assert_rows_equal(output.save("t", pairs((1, "007")), **layout), [(1, "007")])
    empty = output.save("t", pairs(), **layout)
    assert empty.dtypes == pairs().dtypes and empty.isEmpty()


def test_replacing_partitions_can_empty_them(output, pairs):
    table = output.table("t", by="year")
    table.write(pairs((1, "a"), (2, "a"), (3, "a")))
    table.replace_partitions(pairs((1, "ignored"), (2, "b")), [2, 3])
    assert_rows_equal(table.read(), [(1, "a"), (2, "b")])


def test_upserts_are_compacted_periodically(output, pairs, monkeypatch):
    monkeypatch.setattr(stored, "MAX_APPENDS", 3)
    table = output.table("t", key=["year"])
    for rows in ([(1, "a"), (2, "a")], [(1, "b")], [(3, "c")], [(2, "d")]):
        table.upsert(pairs(*rows))
    assert_rows_equal(table.read(), [(1, "b"), (2, "d"), (3, "c")])
    assert len(table.folders()) == 2


def test_compacting_small_appends_does_not_rewrite_whole_table(
    output, pairs, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_APPENDS", 2)
    table = output.table("t", by="year")
    table.append(pairs((1, "once")))
    for number in range(11):
        table.append(pairs((2, str(number))))
    assert_rows_equal(
        table.read(), [(1, "once"), *((2, str(number)) for number in range(11))]
    )
    row_counts = [
        output.spark.read.parquet(folder).count() for folder in table.folders()
    ]
    assert row_counts == [1, 8, 2, 1]
    assert output.spark.read.parquet(table.path).filter("year = 1").count() == 1


def test_reading_missing_table_raises(output):
    with pytest.raises(MissingOutputError, match="never finished"):
        output.table("t").read()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_load_returns_is_idempotent(spark, world, output, out):
    inputs = [
        load_table(spark, world.path, name)
        for name in ("election_returns", "vtd_shapes")
    ]
    targets = [
        output.table(name, by="election_year") for name in ("returns", "quarantine")
    ]
    loading.load_returns(*inputs, *targets)
    files_before = read_files_recursively(out)
    loading.load_returns(*inputs, *targets)
    assert read_files_recursively(out) == files_before


def test_amendment_merge_is_order_independent_and_idempotent(spark, world, output):
    counts = output.table("counts", by="election_year")
    quarantine = output.table("quarantine")
    counts.write(
        initial_counts(
            filter_has_vtd(load_table(spark, world.path, "election_returns"))
        )
    )
    amendments = load_table(spark, world.path, "return_amendments")
    for predicate in ("kind = 'void'", "kind = 'set'", "amendment_id < 60"):
        loading.amend_counts(counts, amendments.filter(predicate), quarantine)

    expected = loading.apply_amendments(spark, world.path)
    assert_rows_equal(
        counts.read().filter("kind != 'void'").select(expected.columns),
        as_tuples(expected),
    )
    invalid = amendments.filter(
        "cntyvtd = '' OR kind = 'set' AND votes IS NULL"
    ).distinct()
    assert_rows_equal(quarantine.read().drop("reason"), as_tuples(invalid))


def test_reload_leaves_other_election_partitions_unchanged(spark, world, output, out):
    loaded = as_tuples(loading.election_year_reload(spark, world.path, out))
    results = output.table("results", by="election_year")
    before = read_files_recursively(out, "*.parquet")
    loading.load_elections(
        results, load_table(spark, world.path, "election_returns"), [2014], 2
    )

    after = read_files_recursively(out, "*.parquet")
    assert_rows_equal(results.read(), loaded)
    assert before.items() <= after.items()
    assert all("election_year=2014" in file for file in after.keys() - before.keys())


def test_rejected_lines_and_incomplete_files_are_reported(spark, world, output, out):
    population.read_population_estimates(spark, world.path, out)
    assert_rows_equal(output.table("incomplete_files").read(), [("0001001/93", 301)])
    rejected = output.table("quarantine").read().groupBy("file_name").count()
    assert_rows_equal(rejected, [("0001001/93", 9)])

    population.read_survey_table(spark, world.path, out)
    rejected = output.table("quarantine").read().groupBy("file_name").count()
    assert_rows_equal(rejected, [("survey_2010.csv", 2), ("survey_2012.csv", 2)])


def test_many_amendments_do_not_shuffle_all_counts(
    spark, world, request, configure, monkeypatch, capsys
):
    expected = as_tuples(loading.apply_amendments(spark, world.path))
    original_replace = stored.StoredTable.replace

    def explain_and_replace(table, rows, partitions):
        rows.explain()
        original_replace(table, rows, partitions)

    request.getfixturevalue("tiny_limits")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(stored.StoredTable, "replace", explain_and_replace)
    assert_rows_equal(loading.apply_amendments(spark, world.path), expected)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_returns_with_colliding_hashes_are_not_deduplicated(spark, either_size):
    # Spark's hash functions skip nulls, so the first two rows have the same hash.
    rows = [
        ("1", "A", "D", None, 1),
        ("1", "A", None, "D", 1),
        *[("1", "B", "R", "R", 2)] * 3,
    ]
    schema = (
        "statefp string, cntyvtd string, candidate string, party string, votes long"
    )
    vtds = spark.createDataFrame([("1", "A")], ["statefp", "cntyvtd"])
    validated = loading.validate_returns(spark.createDataFrame(rows, schema), vtds)
    outcomes = [("accepted", 1), ("accepted", 1), ("unknown_vtd", 1), ("repeat", 2)]
    assert_rows_equal(
        validated, [(*row, *outcome) for row, outcome in zip(rows, outcomes)]
    )
