"""Check every job that has a reference SQL query against DuckDB's result for that query."""

from pathlib import Path

import pytest

import districtlens
from districtlens.cli import find_jobs
from tests.support.tables import as_tuples, assert_rows_equal

TABLES = ["built", "sf0.001"]
SQL_FILES = sorted(Path(districtlens.__file__).parent.glob("*/sql/*.sql"))


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda path: path.stem)
def test_job_matches_reference_sql(spark, tables, statement):
    expected = tables.sql(statement.read_text(encoding="utf-8"))
    result = find_jobs()[statement.stem](spark, tables.path)

    assert result.columns == expected.column_names
    assert expected.num_rows > 0
    assert_rows_equal(result, as_tuples(expected))
