"""Helpers to read and write input tables and to compare results with expected rows."""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from districtlens.functions.crs import LCC, with_crs
from districtlens.functions.geometry import SHAPE_TYPE
from districtlens.sources.catalog import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    SHAPE_TYPE: pa.list_(
        pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))
    ),
}


@dataclass(frozen=True)
class InputTables:
    """A directory of input tables stored as Parquet files."""

    path: str

    @classmethod
    def write(cls, folder, rows_by_table):
        """Write all input tables from lists of dicts. Omitted tables are written empty."""
        Path(folder).mkdir(exist_ok=True)
        for name, ddl in SCHEMAS.items():
            fields = (column.split(" ") for column in ddl.split(", "))
            schema = pa.schema(
                {field: ARROW_TYPES[data_type] for field, data_type in fields}
            )
            table = pa.Table.from_pylist(rows_by_table.get(name, []), schema)
            pq.write_table(table, Path(folder, f"{name}.parquet"))
        return cls(str(folder))

    def rows(self, name):
        """Return a table's rows as objects, with geometries as nested tuples.

        The "10" suffix is stripped from the column names of `tracts_2010`.
        """
        return _read_rows(self.path, name)

    def tracts(self):
        """Return (vintage, row) pairs for the 2010 and 2012 tracts."""
        return [
            (year, row) for year in (2010, 2012) for row in self.rows(f"tracts_{year}")
        ]

    def sql(self, query):
        """Run a DuckDB query against the tables and return the result as an Arrow table."""
        with duckdb.connect() as conn:
            conn.execute("SET TimeZone = 'UTC'")
            for name in SCHEMAS:
                conn.execute(f"CREATE VIEW {name} AS FROM '{self.path}/{name}.parquet'")
            return conn.sql(query).to_arrow_table()


@cache
def _read_rows(folder, name):
    table = pq.read_table(Path(folder, f"{name}.parquet"))
    if name == "tracts_2010":
        table = table.rename_columns(
            [column.removesuffix("10") for column in table.column_names]
        )
    return as_objects(table)


def as_objects(result):
    """Convert a DataFrame or Arrow table to row objects, with geometries as nested tuples."""
    rows = _as_arrow(result).to_pylist()
    for row in rows:
        if row.get("geom"):
            row["geom"] = tuple(
                tuple(
                    tuple((point["x"], point["y"]) for point in ring)
                    for ring in polygon
                )
                for polygon in row["geom"]
            )
    return [SimpleNamespace(**row) for row in rows]


def as_tuples(result):
    """Convert a DataFrame or Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in _as_arrow(result).columns)))


def make_layer(spark, shapes, crs=LCC, id_column="fid"):
    """Create a layer DataFrame with sequential feature IDs starting at 0."""
    rows = list(enumerate(shapes))
    return with_crs(
        spark.createDataFrame(rows, f"{id_column} bigint, geom {SHAPE_TYPE}"), crs
    )


def group_rows(rows, *columns):
    """Group rows into lists keyed by the tuple of their values in the given columns."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(getattr(row, column) for column in columns)].append(row)
    return groups


def assert_rows_equal(result, expected, tolerance=1e-9):
    """Assert that the rows match `expected`, ignoring order. Floats may differ by `tolerance`."""
    actual = sorted(as_tuples(result), key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        is_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert is_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _as_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def _row_sort_key(row):
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=tolerance)
    return a == b
