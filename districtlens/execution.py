"""Helpers for checkpointing, broadcast size checks, repartitioning and concurrent actions.

Intermediate results are written to the shared directory set by `spark.checkpoint.dir`, so they
survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from posixpath import join, normpath
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    expr,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from districtlens import limits


def on_cluster(spark: SparkSession) -> bool:
    """Return whether tasks run on separate executors rather than in local mode."""
    return spark.sparkContext.master.partition("[")[0] != "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The URI of this application's folder below `spark.checkpoint.dir`.

    Only a session that runs on one machine may do without the setting.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir and normpath(urlparse(configured_dir).path) not in current_dir:
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if on_cluster(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="districtlens-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and store it as a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    # Assign new expression IDs; otherwise Spark may fail to join a checkpoint to its own source.
    return df.toDF(*df.columns).checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and evaluate the `metrics` aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, *alias_columns(metrics)))
    return materialized_df, observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df, rows=count("*"))
    return materialized_df, metrics["rows"]


def materialize_to_parquet(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` as Parquet, which is compact and gives the planner accurate size statistics.

    The `metrics` aggregates and the row count are evaluated in the same pass.
    """
    spark = df.sparkSession
    observation = Observation()
    path = join(get_checkpoint_dir(spark), f"state-{uuid.uuid4().hex}")
    df.observe(
        observation, *alias_columns({"rows": count("*")} | metrics)
    ).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), observation.get


def checkpoint_iteration(
    df: DataFrame, count_where: str = "true"
) -> tuple[DataFrame, int]:
    """Persist loop state for the next iteration and count the rows matching `count_where`.

    Uses Parquet, which reports its actual size, because a checkpoint inherits its plan's size
    estimate. Every join multiplies that estimate, and after twenty iterations just computing it
    takes minutes.
    """
    materialized_df, metrics = materialize_to_parquet(
        df, rows=expr(f"count_if({count_where})")
    )
    return materialized_df, metrics["rows"]


def check_broadcastable(
    df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None
) -> tuple[DataFrame, bool]:
    """Return the DataFrame and whether it is within the broadcast row and byte limits.

    `max_rows` and `max_bytes` are known upper bounds on the row count and `variable_width_bytes`.
    If they don't guarantee that the DataFrame fits, it is materialized and measured.
    """
    fixed_row_bytes, variable_sizes = _field_sizes(df.schema, struct("*"))

    def within_limits(rows: int | None, extra: int | None) -> bool:
        if rows is None or extra is None:
            return False
        return (
            rows <= limits.BROADCAST_ROWS
            and rows * fixed_row_bytes + extra <= limits.BROADCAST_BYTES
        )

    if within_limits(max_rows, max_bytes if variable_sizes else 0):
        return df, True
    df, metrics = materialize_with_metrics(
        df, rows=count("*"), extra=variable_width_bytes(df)
    )
    return df, within_limits(**metrics)


def broadcast_if_small(
    df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None
) -> DataFrame:
    """Add a broadcast hint only if the DataFrame passes `check_broadcastable`."""
    df, is_broadcastable = check_broadcastable(df, max_rows, max_bytes)
    return broadcast(df) if is_broadcastable else df


def variable_width_bytes(df: DataFrame, *columns: str) -> Column:
    """Sum the bytes of string, binary, array and map values in `columns` (default: all)."""
    selected_cols = columns or ["*"]
    _, variable_sizes = _field_sizes(
        df.select(*selected_cols).schema, struct(*selected_cols)
    )
    return coalesce(F.sum(sum(variable_sizes, lit(0).cast("long"))), lit(0))


def _field_sizes(schema: StructType, row: Column) -> tuple[int, list[Column]]:
    """Return the fixed bytes per row and a size expression for each variable-width field."""
    fixed_bytes, variable_sizes = 8 * len(schema), []
    for field in schema:
        value = row[field.name]
        if isinstance(field.dataType, StructType):
            nested_bytes, nested_sizes = _field_sizes(field.dataType, value)
            fixed_bytes = fixed_bytes + nested_bytes
            variable_sizes = variable_sizes + nested_sizes
        elif isinstance(field.dataType, (StringType, BinaryType, ArrayType, MapType)):
            variable_sizes.append(coalesce(octet_length(value.cast("string")), lit(0)))
    return fixed_bytes, variable_sizes


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_compute(
    df: DataFrame, *columns: str, tasks: int | None = None
) -> DataFrame:
    """Repartition for a compute-heavy step into `tasks` partitions, and at least one per core.

    By default, `tasks` scales with the shuffle partition count, which reflects the data size.
    """
    spark = df.sparkSession
    tasks = get_shuffle_partitions(spark) // 16 if tasks is None else tasks
    return df.repartition(max(tasks, spark.sparkContext.defaultParallelism), *columns)


def repartition_by_range(df: DataFrame, columns: list[str], max_rows: int) -> DataFrame:
    """Range-partition up to `max_rows` rows by `columns` into task-sized partitions on all cores.

    Use before a high-cardinality aggregation, where map-side partial aggregation would save nothing
    and spill every row. Range partitioning keeps similar rows together, so they compress well.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(
        max(ceil(max_rows / limits.TASK_ROWS), cores), *columns
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session configuration, restoring it on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column to its dictionary key."""
    return [column.alias(name) for name, column in columns.items()]
