"""File stream sources and utilities for replaying a stored table as a stream."""

from collections.abc import Callable
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, pmod, spark_partition_id, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from districtlens.sources.storage import list_directory
from districtlens.sources.stored import JobOutput

# A callable that starts a job's streaming queries on an input stream.
StreamingJob = Callable[[DataFrame, JobOutput], list[StreamingQuery]]

# Maximum number of tasks that the duplicates of a single row are spread across.
_NUM_SALTS = 256


def read_file_stream(
    spark: SparkSession, input_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream the Parquet files that arrive in `input_dir` or any of its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )


def deduplicate_stream(
    stream: DataFrame, key_cols: list[str] | None = None
) -> DataFrame:
    """Deduplicate a stream on `key_cols` (default: all columns), however late duplicates arrive.

    Only a 128-bit digest of each row is kept in state. Streaming dropDuplicates sends all
    duplicates of a row to one task, so a first pass salted by input partition limits the skew.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [
        expr
        for name in key_cols or stream.columns
        for expr in (isnull(name), col(name))
    ]
    digest_cols = {
        f"_digest_{seed}": xxhash64(lit(seed), *hash_inputs) for seed in range(2)
    }
    salted = stream.withColumns(
        digest_cols | {"_salt": spark_partition_id() % _NUM_SALTS}
    )
    partially_deduplicated = salted.dropDuplicates([*digest_cols, "_salt"])
    return partially_deduplicated.dropDuplicates([*digest_cols]).drop(
        *digest_cols, "_salt"
    )


def process_all_available(queries: list[StreamingQuery]) -> None:
    """Wait for the queries to process all available data. If one fails, stop them all."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay_as_stream(
    df: DataFrame, start_job: StreamingJob, output: JobOutput, deliveries: int = 3
) -> None:
    """Replay `df` through a streaming job, split into deliveries by hash regardless of row order.

    The job stops after each delivery and restarts from its checkpoint. An interrupted replay
    resumes from the first delivery that has not been written.
    """
    input_dir = output.folder("inbox")
    delivery_index = pmod(xxhash64(*df.columns), lit(deliveries))
    for index in range(deliveries):
        delivery_dir = join(input_dir, f"delivery-{index + 1}-of-{deliveries}")
        if not _has_success_marker(delivery_dir):
            df.filter(delivery_index == index).write.parquet(
                delivery_dir, mode="append"
            )
        process_all_available(
            start_job(read_file_stream(output.spark, input_dir, df.schema), output)
        )


def _has_success_marker(directory: str) -> bool:
    file_names = list_directory(directory)
    if "_SUCCESS" not in file_names and any(
        name.endswith(".parquet") for name in file_names
    ):
        raise FileExistsError(
            f"{directory} arrived in part; sending it again would double its rows"
        )
    return "_SUCCESS" in file_names
