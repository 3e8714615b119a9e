"""Test rerunning jobs into the same output folder, as seen by an external reader."""

import gzip
import os
from pathlib import Path

import pytest

from districtlens.plans import exports, loading, results
from districtlens.sources.catalog import SCHEMAS, load_table
from districtlens.sources.stored import JobOutput
from tests.support.formats import WebMap, read_files_recursively, read_shapefile
from tests.support.tables import InputTables, as_tuples, assert_rows_equal


@pytest.fixture(scope="module")
def one_state(world, tmp_path_factory):
    table_names = ("election_returns", "vtd_shapes")
    rows = {
        n: [vars(row) for row in world.rows(n) if row.statefp == "0002"]
        for n in table_names
    }
    return InputTables.write(tmp_path_factory.mktemp("one_state"), rows)


def published_maps(folder):
    maps = {
        file: WebMap(Path(folder, file))
        for file in read_files_recursively(folder, "*.topojson")
    }
    return {
        file: (web_map.properties, web_map.arcs)
        for file, web_map in maps.items()
        if web_map.properties
    }


def published_sets(folder):
    shapefiles = {
        file: read_shapefile(Path(folder, file[:-4]))
        for file in read_files_recursively(folder, "*.shp")
    }
    return {file: records for file, records in shapefiles.items() if records}


def published_lines(folder):
    files = {
        Path(file): text.splitlines()
        for file, text in read_files_recursively(folder, "*.csv").items()
    }
    return sorted(
        (file.parent, line) for file, lines in files.items() for line in lines[1:]
    )


@pytest.mark.parametrize(
    ("job", "content"),
    [
        (exports.export_shapefiles, published_sets),
        (exports.export_results_csv, published_lines),
        (results.precinct_results, published_lines),
    ],
)
def test_smaller_rerun_leaves_no_stale_output(
    spark, world, one_state, tmp_path, job, content
):
    rerun_dir = str(tmp_path / "rerun")
    fresh_dir = str(tmp_path / "fresh")
    job(spark, world.path, rerun_dir)
    full_output = content(rerun_dir)
    assert_rows_equal(
        job(spark, one_state.path, rerun_dir),
        as_tuples(job(spark, one_state.path, fresh_dir)),
    )
    assert 0 < len(content(fresh_dir)) < len(full_output)
    assert content(rerun_dir) == content(fresh_dir)


def test_reloading_one_year_preserves_late_votes_in_other_years(spark, world, out):
    first_reload_rows = as_tuples(
        loading.election_year_reload(spark, world.path, out).filter("load_no = 2")
    )
    second_reload_df = loading.election_year_reload(
        spark, world.path, out, years=[2012]
    )
    assert_rows_equal(
        second_reload_df.filter("election_year = 2014"), first_reload_rows
    )
    loads_df = second_reload_df.select("election_year", "load_no").distinct()
    assert_rows_equal(loads_df, [(2008, 1), (2010, 1), (2012, 2), (2014, 2)])


def test_failed_rerun_preserves_amendments(spark, world, out, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError("lost the application")

    loading.apply_amendments(spark, world.path, out)
    counts_table = JobOutput(spark, out).table("counts")
    amended_rows = as_tuples(counts_table.read())
    monkeypatch.setattr(loading, "amend_counts", raise_connection_error)
    with pytest.raises(ConnectionError):
        loading.apply_amendments(spark, world.path, out)
    assert_rows_equal(counts_table.read(), amended_rows)


def test_corrected_file_is_reloaded(spark, world, tmp_path, out):
    vtds_df = load_table(spark, world.path, "vtd_shapes")
    file = tmp_path / "returns.csv"
    targets = [
        JobOutput(spark, out).table(name, by="election_year")
        for name in ("good", "bad")
    ]
    for mtime, votes in enumerate([5, 9]):
        # Synthetic report. The correction does not change the file size.
        file.write_text(
            f"10000,0001,001,2014,Governor,Candidate,D,{votes},2014-11-05T02:00:00Z\n"
        )
        os.utime(file, (mtime, mtime))
        loading.load_returns(
            spark.read.csv(str(file), SCHEMAS["election_returns"]), vtds_df, *targets
        )
        assert_rows_equal(targets[0].read().select("votes"), [(votes,)])


def test_staged_returns_are_compressed_and_overwritten_by_smaller_load(
    spark, world, one_state, out
):
    loading.ingest_returns(spark, world.path, out)
    staged_file = next(Path(out, "files").rglob("part-00000.csv.gz"))
    stale_file = staged_file.with_name("part-00099.csv.gz")
    stale_file.write_bytes(staged_file.read_bytes())
    load_summary = loading.ingest_returns(spark, one_state.path, out).collect()
    assert sum(row.n_rows for row in load_summary) == len(
        one_state.rows("election_returns")
    )
    assert len(gzip.decompress(stale_file.read_bytes()).splitlines()) == 1
    assert not read_files_recursively(out, "*.csv")
