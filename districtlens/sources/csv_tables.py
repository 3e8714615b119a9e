"""Lossless CSV I/O with headers.

Leading zeros, whitespace, quotes, line breaks, nulls and empty strings all survive a round trip.
"""

import csv
import io
import json
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from districtlens.operators.fields import quoted
from districtlens.sources import storage

WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# An unquoted empty field is always read as null. Spark also reads a quoted empty string as null
# unless nullValue is set to something else, so a Unicode noncharacter is used as a sentinel.
READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\uffff",
    "mode": "FAILFAST",
}

# A multiline CSV file is not splittable and is read by a single task, so keep output files small.
ROWS_PER_FILE = 2_000_000

SCHEMA_FILE = "_schema.json"


class MissingColumnError(ValueError):
    """Raised when a file is missing a required column."""


def write_table(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Overwrite `path` with `df` as CSV with headers, optionally partitioned by `partition_col`."""
    CsvTable(df.sparkSession, path, partition_col).write(df)


def header_line(columns: Sequence[str]) -> str:
    """Return the CSV header line for the given columns."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(columns)
    return buffer.getvalue()


@dataclass(frozen=True)
class CsvTable:
    """A CSV table directory that any CSV reader can read without seeing stale rows.

    File names are deterministic, and existing files are replaced only after all new files have
    been staged. Files left over from a larger previous result are truncated to their header.
    """

    spark: SparkSession
    path: str
    by: str | None = None
    gzip: bool = False

    def write(self, df: DataFrame) -> None:
        """Overwrite the table. Raise if the directory is non-empty and is not a CsvTable."""
        if (
            existing_entries := storage.list_directory(self.path)
        ) and SCHEMA_FILE not in existing_entries:
            raise FileExistsError(f"{self.path} holds other files; choose a new folder")
        writer = df.write.options(
            header=True, maxRecordsPerFile=ROWS_PER_FILE, **WRITE_OPTIONS
        )
        writer, extension = (
            (writer.options(**_GZIP_OPTIONS), "csv.gz")
            if self.gzip
            else (writer, "csv")
        )
        header = header_line([name for name in df.columns if name != self.by])

        with storage.staging_folder(self.path) as staging, ThreadPoolExecutor() as pool:
            (writer.partitionBy(self.by) if self.by else writer).csv(
                staging, mode="append"
            )
            staged_to_target = {
                join(staging, folder, name): join(
                    self.path, folder, f"part-{index:05}.{extension}"
                )
                for folder, names in self._parts(staging).items()
                for index, name in enumerate(names)
            }
            existing_parts = self._parts(self.path).items()
            existing_files = {
                join(self.path, folder, name)
                for folder, names in existing_parts
                for name in names
            }
            storage.write_text(join(self.path, SCHEMA_FILE), df.schema.json())
            for stale_file in existing_files - set(staged_to_target.values()):
                storage.write_text(stale_file, header)
            list(pool.map(storage.move, staged_to_target, staged_to_target.values()))

    def read(self) -> DataFrame:
        """Read the table using the schema saved at write time."""
        schema = StructType.fromJson(
            json.loads(storage.read_text(join(self.path, SCHEMA_FILE)))
        )
        reader = self.spark.read.options(**READ_OPTIONS, multiLine=True)
        return reader.csv(self.path, schema).select(*map(quoted, schema.names))

    def _parts(self, root: str) -> dict[str, list[str]]:
        """List the part files in `root` by partition directory ("" if unpartitioned)."""
        partitions = (
            name
            for name in storage.list_directory(root)
            if name.startswith(f"{self.by}=")
        )
        return {
            folder: sorted(
                n
                for n in storage.list_directory(join(root, folder))
                if n[:5] == "part-"
            )
            for folder in (partitions if self.by else [""])
        }


def read_table(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str | None = None,
    key_cols: Sequence[str] = (),
) -> DataFrame:
    """Read the CSV files under `paths` with the given schema, or an inferred one.

    Columns are resolved by name from each file's header, regardless of order and case.
    Schema inference would turn the code 007 into the number 7, so it leaves `key_cols` as strings.
    """
    headers = read_headers(list_files(spark, paths))
    if schema is None:
        string_cols = {key.lower() for key in key_cols}
        fields = {}
        for files in _group_files_by_layout(headers).values():
            reader = spark.read.options(
                **READ_OPTIONS, multiLine=True, inferSchema=True
            )
            for field in reader.csv(files).schema:
                data_type = (
                    StringType()
                    if field.name.lower() in string_cols
                    else field.dataType
                )
                fields.setdefault(
                    field.name.lower(), StructField(field.name, data_type)
                )
        schema = StructType(list(fields.values()))
    return bind_columns(spark, headers, schema)


def read_lookup(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read CSV files with an all-string schema taken from the first file's header."""
    headers = read_headers(list_files(spark, paths))
    columns = next(iter(headers.values()), ())
    return bind_columns(
        spark, headers, StructType([StructField(c, StringType()) for c in columns])
    )


def list_files(spark: SparkSession, paths: str | list[str]) -> list[str]:
    """Recursively list the files under `paths`, excluding hidden files."""
    return storage.list_input_files(spark.read.text(paths, recursiveFileLookup=True))


def read_headers(files: list[str]) -> dict[str, tuple[str, ...]]:
    """Return the column names in each file's header, keyed by path."""

    def read_header(file: str) -> tuple[str, ...]:
        with storage.open_stream(file) as stream:
            text_stream = io.TextIOWrapper(stream, "utf-8-sig", "replace", newline="")
            return tuple(next(filter(None, csv.reader(text_stream)), ()))

    with ThreadPoolExecutor() as pool:
        return dict(zip(files, pool.map(read_header, files)))


def missing_columns(header: Sequence[str], required_cols: Sequence[str]) -> list[str]:
    """Return the required columns missing from `header`, ignoring case and outer whitespace."""
    return [
        name
        for name in required_cols
        if _normalize_column_name(name) not in map(_normalize_column_name, header)
    ]


def bind_columns(
    spark: SparkSession, headers: dict[str, tuple[str, ...]], schema: StructType | str
) -> DataFrame:
    """Read the `schema` columns by name from the files in `headers`. Raise if any is missing.

    Large files are split across tasks unless an initial scan finds multiline values in them.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    for file, header in headers.items():
        if missing := missing_columns(header, schema.names):
            raise MissingColumnError(f"{file} has no column {', '.join(missing)}")
    quoted_lines_df = spark.read.text(list(headers)).filter("contains(value, '\"')")
    unbalanced_quotes_df = quoted_lines_df.filter(
        "(octet_length(value) - octet_length(replace(value, '\"'))) % 2 = 1"
    )
    uri_rows = unbalanced_quotes_df.select("_metadata.file_path").distinct().collect()
    multiline_files = {storage.from_uri(uri) for (uri,) in uri_rows}

    dfs = [spark.read.schema(schema).csv([])] if not headers else []
    layouts = {
        file: (header, file in multiline_files) for file, header in headers.items()
    }
    for (header, is_multiline), files in _group_files_by_layout(layouts).items():
        fields = [
            StructField(f"_unused_{index}", StringType())
            for index in range(len(header))
        ]
        for field in schema:
            fields[
                list(map(_normalize_column_name, header)).index(
                    _normalize_column_name(field.name)
                )
            ] = field
        reader = spark.read.options(**READ_OPTIONS, multiLine=is_multiline)
        dfs.append(
            reader.csv(files, StructType(fields)).select(*map(quoted, schema.names))
        )
    return reduce(DataFrame.union, dfs)


def _normalize_column_name(name: str) -> str:
    return name.strip().lower()


def _group_files_by_layout(layouts: dict[str, tuple]) -> dict[tuple, list[str]]:
    files_by_layout = defaultdict(list)
    for file, layout in layouts.items():
        files_by_layout[layout].append(file)
    return files_by_layout
