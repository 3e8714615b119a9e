"""Versioned output tables with atomic commits.

Every write goes to a new `version=N` folder and ends with a small commit file that lists the
table's current folders. Readers use the latest commit file, so an interrupted write leaves the
table unchanged and a job can read a table while overwriting it. Superseded folders are left for
the storage retention policy to clean up.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from posixpath import isabs, join
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, rank, xxhash64
from pyspark.sql.types import StructType

from districtlens.execution import get_checkpoint_dir, get_shuffle_partitions
from districtlens.operators.fields import quoted
from districtlens.sources import storage
from districtlens.sources.csv_tables import CsvTable

VERSION_COLUMN = "version"
BUCKET_COLUMN = "bucket"
COMMIT_FILE = "_commit.json"
# Stores a recent version number so the latest version can be found without listing all of them.
VERSION_HINT_FILE = "_recent_version"

# Tiered compaction threshold: this many same-tier appends to a partition are compacted into one.
# A row is therefore rewritten only each time its partition grows by this factor.
MAX_APPENDS = 8

# Maps a table's folders, oldest first, to the number of writes compacted into each (its tier).
Folders = dict[str, int]


class MissingOutputError(FileNotFoundError):
    """Raised when a table was never written, was never committed or has missing files."""


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table with optional partitioning and an optional upsert key.

    The table is partitioned by the `by` column, then bucketed by a hash of the `bucket_by` columns.
    The first write fixes the bucket count: `n_buckets`, or one per four shuffle partitions.
    A partition is identified by its path, such as `election_year=2012/bucket=3`.
    """

    spark: SparkSession
    path: str
    by: str | None = None
    key: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    n_buckets: int | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return bool(self._last_commit())

    def require(self, error_context: str) -> None:
        """Raise `MissingOutputError`, prefixed with `error_context`, if the table is unreadable."""
        self._checked_commit(error_context)

    def notes(self) -> dict[str, Any]:
        """Return the custom metadata stored with the latest commit."""
        return self._last_commit().get("notes", {})

    def buckets(self) -> int:
        """Return the table's bucket count, or the count that its first write will use."""
        default_buckets = max(1, get_shuffle_partitions(self.spark) // 4)
        return self._last_commit().get("buckets") or self.n_buckets or default_buckets

    def folders(self) -> list[str]:
        """Return the paths of the current data folders, for external readers."""
        return [join(self.path, folder) for folder in self._checked_commit()["folders"]]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of `partitions` (default: all), preserving schema and column metadata."""
        commit = self._checked_commit(partitions=partitions)
        folder_groups = _group_by_partition(commit["folders"]).values()
        folders_to_merge = [
            folder
            for group in folder_groups
            if commit["key"] and len(group) > 1
            for folder in group
        ]
        df = self._scan(commit, commit["folders"].keys() - folders_to_merge)
        if folders_to_merge:
            newest_first = Window.partitionBy(*commit["key"]).orderBy(
                desc(VERSION_COLUMN)
            )
            ranked = self._scan(commit, folders_to_merge).withColumn(
                VERSION_COLUMN, rank().over(newest_first)
            )
            df = df.union(ranked.filter(f"{VERSION_COLUMN} = 1"))
        return df.drop(VERSION_COLUMN)

    def last_write(self) -> tuple[DataFrame, set[str]]:
        """Return the rows added by the last committed write, and their partitions."""
        commit = self._checked_commit(partitions=())
        added = commit["added"]
        return self._scan(commit, added).drop(VERSION_COLUMN), set(
            _group_by_partition(added)
        )

    def write(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the table with `df`."""
        self._commit(df, {}, notes)

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append rows. Only partitions that receive rows may be read and compacted."""
        commit = self._commit(df, self._last_commit().get("folders", {}), notes)
        while to_compact := _select_folders_to_compact(commit["folders"]):
            compacted = self._scan(commit, to_compact)
            if self.key:
                latest = F.max(VERSION_COLUMN).over(Window.partitionBy(*self.key))
                compacted = compacted.withColumn(
                    VERSION_COLUMN, col(VERSION_COLUMN) == latest
                ).filter(VERSION_COLUMN)
            write_counts = {
                _get_partition_path(folder): count * MAX_APPENDS
                for folder, count in to_compact.items()
            }
            version, added = self._write_version(compacted.drop(VERSION_COLUMN))
            retained = {
                name: count
                for name, count in commit["folders"].items()
                if name not in to_compact
            }
            commit["folders"] = retained | {
                folder: write_counts[_get_partition_path(folder)] for folder in added
            }
            self._publish(version, commit)

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows by key. `df` must have at most one row per key.

        Uses merge-on-read: only the new rows are written, and `read` picks the latest row per key.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        self.append(df)

    def replace(self, df: DataFrame, partitions: Collection[str], **notes: Any) -> None:
        """Overwrite `partitions` with `df`, which must not contain rows for other partitions."""
        folders = self._last_commit().get("folders", {})
        retained = {
            name: n
            for name, n in folders.items()
            if _get_partition_path(name) not in partitions
        }
        self._commit(df, retained, notes)

    def replace_partitions(
        self, df: DataFrame, values: Iterable[int], **notes: Any
    ) -> None:
        """Overwrite the partitions where `by` is in `values` with the matching rows of `df`, possibly none."""
        values = list(values)
        partitions = {f"{self.by}={value}" for value in values}
        self.replace(df.filter(col(self.by).isin(values)), partitions, **notes)

    def _commit(
        self, df: DataFrame, retained: Folders, notes: dict[str, Any]
    ) -> dict[str, Any]:
        version, added = self._write_version(df)
        commit = {
            "schema": df.schema.jsonValue(),
            "key": list(self.key),
            "buckets": self.buckets() if self.bucket_by else None,
            "folders": retained | dict.fromkeys(added, 1),
            "added": added,
            "notes": notes,
        }
        self._publish(version, commit)
        return commit

    def _write_version(self, df: DataFrame) -> tuple[int, list[str]]:
        """Write `df` as a new version and return the version number and its data folders."""
        if VERSION_COLUMN in map(str.lower, df.columns):
            raise ValueError(
                f"a stored table cannot have a column named {VERSION_COLUMN}"
            )
        partition_cols = [self.by] if self.by else []
        if self.bucket_by:
            partition_cols.append(BUCKET_COLUMN)
            bucket = pmod(xxhash64(*self.bucket_by), lit(self.buckets()))
            df = _rebalance_by_partition(
                df.select("*", bucket.alias(BUCKET_COLUMN)), partition_cols
            )
        version = self._newest_version() + 1
        folders = [f"{VERSION_COLUMN}={version}"]
        df.write.parquet(
            join(self.path, folders[0]), partitionBy=partition_cols or None
        )
        for partition_col in partition_cols:
            folders = [
                join(folder, name)
                for folder in folders
                for name in sorted(storage.list_directory(join(self.path, folder)))
                if name.startswith(f"{partition_col}=")
            ]
        return version, folders

    def _publish(self, version: int, commit: dict[str, Any]) -> None:
        storage.write_text(
            join(self.path, f"{VERSION_COLUMN}={version}", COMMIT_FILE),
            json.dumps(commit),
        )
        storage.write_text(join(self.path, VERSION_HINT_FILE), str(version))

    def _scan(self, commit: dict[str, Any], folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(commit["schema"]).add(VERSION_COLUMN, "integer")
        paths = [join(self.path, folder) for folder in sorted(folders)]
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.selectExpr(*map(quoted, schema.names))

    def _newest_version(self) -> int:
        """Return the highest version number in use, including uncommitted writes."""
        hint_path = join(self.path, VERSION_HINT_FILE)
        version = int(storage.read_text(hint_path)) if storage.exists(hint_path) else 0
        while storage.exists(join(self.path, f"{VERSION_COLUMN}={version + 1}")):
            version += 1
        return version

    def _last_commit(self) -> dict[str, Any]:
        for version in range(self._newest_version(), 0, -1):
            commit_path = join(self.path, f"{VERSION_COLUMN}={version}", COMMIT_FILE)
            if storage.exists(commit_path):
                return json.loads(storage.read_text(commit_path))
        return {}

    def _checked_commit(
        self,
        error_context: str = "cannot read",
        partitions: Collection[str] | None = None,
    ) -> dict[str, Any]:
        """Return the latest commit, pruned to `partitions` if given, and check that its folders exist."""
        commit = self._last_commit()
        if not commit:
            raise MissingOutputError(
                f"{error_context}: {self.path} is missing or was never finished"
            )
        for folder in list(commit["folders"]):
            if partitions is not None and _get_partition_path(folder) not in partitions:
                del commit["folders"][folder]
            elif not storage.exists(join(self.path, folder)):
                raise MissingOutputError(
                    f"{error_context}: {self.path} has lost its folder {folder}"
                )
        return commit


def _rebalance_by_partition(df: DataFrame, levels: list[str]) -> DataFrame:
    """Shuffle by the partition columns so that tasks do not each write a file to every partition.

    Spark ignores the rebalance hint when adaptive query execution is disabled, as it is in
    stateful streaming micro-batches.
    """
    aqe_enabled = (
        df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return df.hint("rebalance", *levels) if aqe_enabled else df.repartition(*levels)


def _get_partition_path(folder: str) -> str:
    return folder.partition("/")[2]


def _group_by_partition(folders: Iterable[str]) -> dict[str, list[str]]:
    folders_by_partition = defaultdict(list)
    for folder in folders:
        folders_by_partition[_get_partition_path(folder)].append(folder)
    return folders_by_partition


def _select_folders_to_compact(folders: Folders) -> Folders:
    """Return the latest MAX_APPENDS folders of each partition where they are all in the same tier."""
    candidates = (
        group[-MAX_APPENDS:] for group in _group_by_partition(folders).values()
    )
    eligible = (
        group
        for group in candidates
        if len(group) == MAX_APPENDS and folders[group[0]] == folders[group[-1]]
    )
    return {folder: folders[folder] for group in eligible for folder in group}


class JobOutput:
    """A job's output directory. Defaults to a unique path under the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = qualify_path(
            spark,
            path or storage.make_unique_path(get_checkpoint_dir(spark), "output-"),
        )

    def folder(self, name: str) -> str:
        """Return the path of a subfolder."""
        return join(self.path, name)

    def table(self, name: str, **table_options: Any) -> StoredTable:
        """Return the table in a subfolder; `table_options` sets its key and partitioning."""
        return StoredTable(self.spark, self.folder(name), **table_options)

    def save(
        self, name: str, df: DataFrame, by: str | None = None, csv: bool = False
    ) -> DataFrame:
        """Overwrite a Parquet or CSV table with `df` and return the table read back from storage."""
        table = (CsvTable if csv else StoredTable)(self.spark, self.folder(name), by)
        table.write(df)
        return table.read()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified path, so that Spark and task code resolve it to the same location."""
    if ":/" in path:
        return path
    if not isabs(path):
        raise ValueError(f"{path!r} must be an absolute path or a URI")
    return spark.sql("SET fs.defaultFS").first()["value"].rstrip("/") + path
