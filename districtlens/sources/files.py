"""Write named files of any size in parallel from ordered fragments.

Maps, shapefiles and sorted exports must each be a single file, and the data is skewed: one state
may hold a third of all rows. A file is therefore never built as a single value. Its fragments are
rows that Spark encodes, sorts and writes as part files across executors; the part files are then
concatenated with a plain byte copy.

A rerun overwrites files with the same names, along with the folder's `_index` table, which lists
the current files. Nothing is deleted: a file written only by the previous run is replaced with a
valid empty file, so readers that ignore the index never see stale data.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from posixpath import join, splitext
from urllib.parse import quote_plus

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    regexp_replace,
)

from districtlens import limits
from districtlens.execution import broadcast_if_small, repartition_for_compute
from districtlens.sources.storage import (
    concatenate_files,
    exists,
    make_unique_path,
    move,
    open_output,
    staging_folder,
)
from districtlens.sources.stored import StoredTable

INDEX_NAME = "_index"


@dataclass(frozen=True)
class WrittenFiles:
    """The files written by one run. The file column of `names` holds paths relative to `folder`.

    `blanks` maps each extension to the contents of a valid empty file of that type.
    """

    folder: str
    names: DataFrame
    blanks: Mapping[str, bytes]

    def own_rows(self, scan_df: DataFrame) -> DataFrame:
        """Filter a scan of the folder to the rows that come from these files.

        Adds the columns file, block (the start offset of the row's file split) and line (an ID
        that is consecutive within a block).
        """
        with_metadata_df = scan_df.selectExpr(
            "*",
            # The path is a URI, so the percent signs produced by `file_name` are double-encoded.
            "replace(substring_index(_metadata.file_path, '/', -2), '%25', '%') AS file",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS line",
        )
        return with_metadata_df.join(self.names, "file", "left_semi")


def add_line_numbers(
    df: DataFrame, group_cols: Sequence[str], output_col: str, max_rows: int
) -> DataFrame:
    """Add 0-based line numbers within groups of consecutive lines (e.g. files) without sorting.

    `df` must be the materialized output of `own_rows`.
    """
    block_keys = [*group_cols, "block"]
    block_stats_df = df.groupBy(*block_keys).agg(
        count("*").alias("size"), F.min("line").alias("first")
    )
    preceding_rows = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy("block")
    ) - col("size")
    offsets_df = block_stats_df.select(
        *block_keys, (preceding_rows - col("first")).alias(output_col)
    )
    joined_df = df.join(broadcast_if_small(offsets_df, max_rows), block_keys, "left")
    return joined_df.withColumn(output_col, col(output_col) + col("line")).drop(
        "block", "line"
    )


def file_name(prefix: str, key_cols: Sequence[str], extension: str = "") -> Column:
    """Build a path such as `0001/plan_2012.topojson` for each combination of `key_cols` values.

    The first column names a subfolder, which keeps folders small. Values are escaped to prevent
    path collisions and path traversal.
    """
    format_escape_expr = (
        "replace(replace(url_encode(string(`{}`)), '_', '%5F'), '*', '%2A')".format
    )
    escaped_cols = [
        expr(f"coalesce({format_escape_expr(column)}, '~null')") for column in key_cols
    ]
    # Spark treats dot-prefixed folders as hidden, and an empty name would not create a subfolder.
    folder = (
        regexp_replace(escaped_cols[0], r"^(?=\.|$)", "~") if key_cols else lit("all")
    )
    stem = concat_ws("_", lit(quote_plus(prefix)), *escaped_cols[1:])
    return concat(folder, lit("/"), stem, lit(extension))


def write_files(
    fragments_df: DataFrame,
    folder: str,
    blanks: Mapping[str, bytes] | None = None,
    max_rows: int | None = None,
    sort_cols: Sequence[Column] | None = None,
    data_col: Column | None = None,
    num_partitions: int | None = None,
) -> WrittenFiles:
    """Write files from rows of file (a path relative to `folder`) and data (binary or string).

    The remaining columns sort the fragments within each file. No file is committed until all part
    files are staged; each file then appears atomically, replacing any existing file of that name.
    If `max_rows` guarantees that every file has few fragments, files are not split into parts.

    Rows that are smaller than their serialized text are cheaper to shuffle unserialized. For
    those, pass `sort_cols` and `data_col` as expressions instead of columns, and set
    `num_partitions` for the sort: Spark sizes partitions by shuffle bytes and would otherwise
    assign too many rows to each task.
    """
    other_cols = [name for name in fragments_df.columns if name not in ("file", "data")]
    sort_cols = ["file", *(other_cols if sort_cols is None else sort_cols)]
    data_col = (
        (col("data") if data_col is None else data_col).cast("binary").alias("data")
    )
    is_small = max_rows is not None and max_rows <= limits.ROWS_PER_FILE
    range_args = [num_partitions, *sort_cols] if num_partitions else sort_cols
    partitioned_df = (
        fragments_df.repartition("file")
        if is_small
        else fragments_df.repartitionByRange(*range_args)
    )
    with staging_folder(folder) as staging:
        sorted_df = partitioned_df.sortWithinPartitions(*sort_cols).select(
            "file", data_col
        )
        parts_df = sorted_df.mapInArrow(
            partial(_write_part_files, staging),
            "file string, place bigint, piece string",
        )
        sorted_parts = expr(
            "sort_array(collect_list(struct(place, piece))).piece AS pieces"
        )
        manifest_df = (
            (parts_df if is_small else repartition_for_compute(parts_df, "file"))
            .groupBy("file")
            .agg(sorted_parts)
        )
        return _commit_files(manifest_df, staging, folder, blanks or {}, consume=True)


def copy_files(files: WrittenFiles, folder: str) -> WrittenFiles:
    """Copy committed files to another folder on the same filesystem, each one atomically."""
    source_path = concat(lit(join(files.folder, "")), "file")
    manifest_df = repartition_for_compute(files.names, "file").select(
        "file", array(source_path).alias("pieces")
    )
    with staging_folder(files.folder) as staging:
        return _commit_files(manifest_df, staging, folder, files.blanks, consume=False)


def load_written_files(spark: SparkSession, folder: str) -> WrittenFiles:
    """Load the index of files that the last completed run wrote or copied to `folder`."""
    index = StoredTable(spark, join(folder, INDEX_NAME))
    files_df = index.read()
    blanks = {
        extension: bytes.fromhex(blank)
        for extension, blank in index.notes()["blanks"].items()
    }
    return WrittenFiles(folder, files_df, blanks)


def _commit_files(
    manifest_df: DataFrame,
    staging: str,
    folder: str,
    blanks: Mapping[str, bytes],
    consume: bool,
) -> WrittenFiles:
    """Commit the manifest's files, empty stale files from the old index, and write a new index."""
    index = StoredTable(manifest_df.sparkSession, join(folder, INDEX_NAME))
    if index.exists():
        manifest_df = manifest_df.join(index.read(), "file", "full")
    merge_parts = partial(_merge_part_files, staging, folder, blanks, consume)
    hex_blanks = {extension: blank.hex() for extension, blank in blanks.items()}
    index.write(manifest_df.mapInArrow(merge_parts, "file string"), blanks=hex_blanks)
    return load_written_files(manifest_df.sparkSession, folder)


def _write_part_files(
    staging: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    parts = []
    for file, chunks in groupby(_concat_fragments_by_file(batches), key=itemgetter(0)):
        part_path = make_unique_path(staging)
        with open_output(part_path) as output:
            for _, data in chunks:
                output.write(data)
        parts.append({"file": file, "place": partition_id, "piece": part_path})
    if parts:
        yield pa.RecordBatch.from_pylist(parts)


def _concat_fragments_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Yield (file, concatenated data) for each run of consecutive same-file rows in a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file"])
        run_ends = runs.run_ends.to_pylist()
        for file, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
            yield file, b"".join(batch["data"][start:end].to_pylist())


def _merge_part_files(
    staging: str,
    folder: str,
    blanks: Mapping[str, bytes],
    consume: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each file's parts and move the result into place.

    A file with no parts is stale: it is emptied and dropped from the index.
    """
    for batch in batches:
        for file, part_paths in zip(
            batch["file"].to_pylist(), batch["pieces"].to_pylist()
        ):
            merged_path = make_unique_path(staging)
            target_path = join(folder, file)
            if part_paths and len(part_paths) == 1 and consume:
                merged_path = part_paths[0]
            elif part_paths:
                concatenate_files(part_paths, merged_path)
            elif empty_content := blanks.get(splitext(file)[1]):
                with open_output(merged_path) as output:
                    output.write(empty_content)
            else:
                continue
            moved_by_earlier_attempt = not exists(merged_path) and exists(target_path)
            if not moved_by_earlier_attempt:
                move(merged_path, target_path)
        yield batch.select(["file"]).filter(batch["pieces"].is_valid())
