"""Streaming sinks for stored tables. All are idempotent, since Spark retries failed micro-batches.

Without an `interval`, a query processes all available data and stops. With one, such as
"30 seconds", it keeps running on a processing-time trigger.
"""

from collections.abc import Callable
from dataclasses import replace
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from districtlens import limits
from districtlens.execution import on_cluster, session_settings, get_shuffle_partitions
from districtlens.session import CLUSTER_SETTINGS, STATE_STORE
from districtlens.sources.stored import StoredTable

Transform = Callable[[DataFrame], DataFrame]


def start_upsert_sink(
    updates: DataFrame,
    table: StoredTable,
    interval: str | None,
    transform: Transform = lambda rows: rows,
) -> StreamingQuery:
    """Upsert a streaming aggregate's updates into a keyed table, applying `transform` to each batch."""

    def upsert_batch(batch: DataFrame, _: int) -> None:
        table.upsert(transform(batch))

    # A query copies the session config at startup, so the overrides need only apply until then.
    with session_settings(
        updates.sparkSession, _get_state_store_config(updates.sparkSession)
    ):
        return _start(updates, "update", table, interval, upsert_batch)


def start_append_sink(
    rows: DataFrame, table: StoredTable, interval: str | None
) -> StreamingQuery:
    """Append a stream to a table with exactly-once semantics."""
    return _start(
        rows,
        "append",
        table,
        interval,
        lambda batch, batch_id: append_batch_idempotently(table, batch, batch_id),
    )


def start_recompute_sink(
    rows: DataFrame,
    log_table: StoredTable,
    result_table: StoredTable,
    group_cols: list[str],
    pre_aggregate: Transform,
    compute_results: Transform,
    interval: str | None,
) -> StreamingQuery:
    """Maintain a table of results that late data may update or retract.

    Each micro-batch is pre-aggregated and appended to `log_table`. The affected groups are then
    recomputed from the log and overwritten in `result_table`. Both tables must be partitioned the
    same way, by columns in `group_cols`; only the affected groups' partitions are read and written.
    """

    def recompute_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch_idempotently(log_table, pre_aggregate(batch), batch_id)
        new_rows, partitions = log_table.last_write()
        affected_groups = new_rows.select(*group_cols).distinct()
        results = compute_results(
            log_table.read(partitions).join(affected_groups, group_cols, "left_semi")
        )
        if result_table.exists():
            results = results.unionByName(
                result_table.read(partitions).join(
                    affected_groups, group_cols, "left_anti"
                )
            )
        replace(result_table, n_buckets=log_table.buckets()).replace(
            results, partitions
        )

    return _start(rows, "append", result_table, interval, recompute_batch)


def append_batch_idempotently(
    table: StoredTable, batch: DataFrame, batch_id: int
) -> None:
    """Append a batch unless it is already committed. The batch ID is committed with its rows."""
    if table.notes().get("batch_id", -1) < batch_id:
        table.append(batch, batch_id=batch_id)


def _get_state_store_config(spark: SparkSession) -> dict[str, str]:
    """Return the Spark config for a stateful query. A resumed query keeps its checkpointed config.

    Every micro-batch opens and commits a state store per partition and operator, however few rows
    it has, so the partition count scales with the cores rather than the session's largest shuffle.
    State grows without bound, so on a cluster it is kept on disk unless the session configures its
    own state store provider.
    """
    max_partitions = max(spark.sparkContext.defaultParallelism, limits.STATE_PARTITIONS)
    config = {
        "spark.sql.shuffle.partitions": str(
            min(get_shuffle_partitions(spark), max_partitions)
        )
    }
    if on_cluster(spark) and not spark.conf.get(STATE_STORE, None):
        config |= {
            name: spark.conf.get(name, default)
            for name, default in CLUSTER_SETTINGS.items()
        }
    return config


def _start(
    rows: DataFrame,
    mode: str,
    table: StoredTable,
    interval: str | None,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    writer = rows.writeStream.outputMode(mode).foreachBatch(process_batch)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # Store the checkpoint inside the table directory so the two are always moved or dropped together.
    return writer.trigger(**trigger).start(
        checkpointLocation=join(table.path, "_checkpoint")
    )
