"""Parallel reader for polygon shapefiles.

Each shapefile is a row with the columns shp, shx and dbf, which hold either file contents or file
paths, and the text columns prj and cpg. The first stage reads only the headers and splits each
valid shapefile into blocks of records. The second stage decodes the blocks after a shuffle, so a
single large file is read by many tasks.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, get, map_filter, map_values
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from districtlens import limits
from districtlens.execution import materialize_with_metrics, repartition_for_compute
from districtlens.functions.crs import SUPPORTED_CRS, PER_ROW, describe_wkt, with_crs
from districtlens.functions.geometry import GEOM, SHAPE_TYPE
from districtlens.kernels.arrays import batch_slices, to_shape_array
from districtlens.sources.files import WrittenFiles, write_files
from districtlens.sources.shapefile_format import (
    FIELDS_TYPE,
    DbfLayout,
    Field,
    count_deleted,
    read_dbf_layout,
    decode_rows,
    decode_shapes,
    is_polygon_shapefile,
    read_record_offsets,
    parse_cpg_encoding,
)
from districtlens.sources.storage import open_input

BINARY_EXTENSIONS = ("shp", "shx", "dbf")
TEXT_EXTENSIONS = ("prj", "cpg")

_INSPECTION_SCHEMA = f"""
    status string, n_records int, n_deleted int, record_bytes int, fields {FIELDS_TYPE},
    blocks array<struct<
        first_record:int, shp_start:bigint, shp_bytes:bigint, dbf_start:bigint, dbf_bytes:bigint
    >>"""
_RECORD_SCHEMA = f"record_no int, content_bytes bigint, attributes map<string,string>, {GEOM} {SHAPE_TYPE}"


def read_layer(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read all shapefile records under `paths`, tagged by stem. Fail on any invalid shapefile."""
    shapefiles = inspect_folder(spark, paths)
    status_check = (
        "if(status = 'ok', status, raise_error(concat(stem, ' is damaged: ', status)))"
    )
    return read_records(shapefiles.withColumn("status", expr(status_check)), ["stem"])


def inspect_folder(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Run `inspect_shapefiles` on `paths`, skipping standalone .dbf tables (no .shp or .shx)."""
    return inspect_shapefiles(
        list_shapefiles(spark, paths).dropna(how="all", subset=["shp", "shx"])
    )


def list_shapefiles(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """List the shapefiles under `paths`, one row per stem (the path without its extension).

    Empty files are treated as missing.
    """

    def scan_files(extensions: Sequence[str], value_expr: str) -> DataFrame:
        extension_glob = ",".join(
            f"{extension},{extension.upper()}" for extension in extensions
        )
        reader = spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=f"*.{{{extension_glob}}}"
        )
        return reader.load(paths, "binaryFile").selectExpr(
            "left(path, length(path) - 4) AS stem",
            "lower(right(path, 3)) AS part",
            value_expr,
        )

    files = scan_files(BINARY_EXTENSIONS, "path AS value").union(
        scan_files(TEXT_EXTENSIONS, "string(content)")
    )
    pivot_exprs = [
        f"max(if(part = '{ext}', value, NULL)) AS {ext}"
        for ext in BINARY_EXTENSIONS + TEXT_EXTENSIONS
    ]
    return (
        repartition_for_compute(files, "stem")
        .groupBy("stem")
        .agg(*map(expr, pivot_exprs))
    )


def unpack_shapefiles(shapefiles: DataFrame, stem: Column, folder: str) -> WrittenFiles:
    """Write shapefiles stored as binary columns to `folder`, using `stem` as the base file name."""
    stack_args = ", ".join(
        f"'.{ext}', binary({ext})" for ext in BINARY_EXTENSIONS + TEXT_EXTENSIONS
    )
    files = shapefiles.select(
        stem.alias("stem"), expr(f"stack(5, {stack_args}) AS (extension, data)")
    )
    non_null_files = files.where("data IS NOT NULL")
    return write_files(
        non_null_files.selectExpr("concat(stem, extension) AS file", "data"), folder
    )


def inspect_shapefiles(shapefiles: DataFrame) -> DataFrame:
    """Validate shapefiles and add the crs, status, n_records, n_deleted, fields and blocks columns.

    status is the first match among no_dbf, bad_length (the .shp size differs from its declared
    length), count_mismatch (the .shp and .dbf record counts differ), not_polygons,
    unknown_encoding and ok.
    """
    result_schema = StructType.fromDDL(_INSPECTION_SCHEMA)
    block_bytes = limits.SHAPEFILE_BLOCK_BYTES

    @arrow_udf(result_schema)
    def inspect_udf(
        shp: pa.Array, shx: pa.Array, dbf: pa.Array, cpg: pa.Array
    ) -> pa.Array:
        results = [
            _inspect_shapefile(
                [component.as_py() for component in components],
                code_page.as_py(),
                block_bytes,
            )
            for *components, code_page in zip(shp, shx, dbf, cpg)
        ]
        return pa.array(results, to_arrow_type(result_schema))

    # Mark the UDF as nondeterministic, or a filter on status would open every file a second time.
    inspected = shapefiles.withColumn(
        "_found", inspect_udf.asNondeterministic()(*BINARY_EXTENSIONS, "cpg")
    )
    crs = describe_wkt("prj")["crs"].alias("crs")
    return inspected.select(*shapefiles.columns, crs, "_found.*")


def read_records(inspected: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Read the non-deleted records of valid shapefiles as a layer with a per-row CRS.

    The result has the passthrough columns in `keep`, plus record_no (1-based, counting deleted
    records), content_bytes and attributes. Attributes are a string map because schemas may differ
    between shapefiles.
    """
    keep = [*keep, "crs"]
    blocks = inspected.where("status = 'ok'").selectExpr(
        *dict.fromkeys([*keep, "shp", "dbf", "cpg", "record_bytes", "fields"]),
        "inline(blocks)",
    )
    if dict(blocks.dtypes)["shp"] == "binary":
        slice_expr = "substring({0}, int({0}_start) + 1, int({0}_bytes))".format
        blocks = blocks.withColumns(
            {ext: expr(slice_expr(ext)) for ext in ("shp", "dbf")}
        )
    schema = StructType(
        [*(blocks.schema[name] for name in keep), *StructType.fromDDL(_RECORD_SCHEMA)]
    )
    blocks, metrics = materialize_with_metrics(
        blocks, size=expr("coalesce(sum(shp_bytes + dbf_bytes), 0)")
    )
    n_tasks = metrics["size"] // limits.SHAPEFILE_BLOCK_BYTES
    repartitioned = repartition_for_compute(
        blocks, *keep, "first_record", tasks=n_tasks
    )
    return with_crs(repartitioned.mapInArrow(partial(_decode, keep), schema), PER_ROW)


def flag_unknown_crs(inspected: DataFrame) -> DataFrame:
    """Set status to crs_<reason> for otherwise valid shapefiles without a supported CRS."""
    status_expr = (
        f"if(status = 'ok' AND crs NOT IN {SUPPORTED_CRS}, concat('crs_', crs), status)"
    )
    return inspected.withColumn("status", expr(status_expr))


def get_attribute(pattern: str) -> Column:
    """Return the value of the first attribute whose name matches the regex `pattern`."""
    matching = map_filter("attributes", lambda name, _: name.rlike(pattern))
    return get(map_values(matching), 0)


def _inspect_shapefile(
    components: list[bytes | str | None], cpg: str | None, block_bytes: int
) -> dict:
    with ExitStack() as stack:
        shp, shx, dbf = (
            None if c is None else stack.enter_context(_open_component(c))
            for c in components
        )
        if dbf is None:
            return {"status": "no_dbf"}
        layout = read_dbf_layout(dbf)
        offsets = None if shp is None else read_record_offsets(shp, shx)
        metadata = {
            "n_records": layout.n_records,
            "n_deleted": count_deleted(dbf, layout, block_bytes),
            "record_bytes": layout.record_bytes,
            "fields": [field._asdict() for field in layout.fields],
        }
        if offsets is None:
            return metadata | {"status": "bad_length"}
        if len(offsets) - 1 != layout.n_records:
            return metadata | {"status": "count_mismatch"}
        if not is_polygon_shapefile(shp):
            return metadata | {"status": "not_polygons"}
        if not parse_cpg_encoding(cpg):
            return metadata | {"status": "unknown_encoding"}
        return metadata | {
            "status": "ok",
            "blocks": _split_into_blocks(offsets, layout, block_bytes),
        }


def _open_component(component: bytes | str) -> pa.NativeFile:
    return (
        pa.BufferReader(component)
        if isinstance(component, bytes)
        else open_input(component)
    )


def _split_into_blocks(
    shp_offsets: np.ndarray, layout: DbfLayout, block_bytes: int
) -> list[dict]:
    return [
        {
            "first_record": records.start + 1,
            "shp_start": shp_offsets[records.start],
            "shp_bytes": shp_offsets[records.stop] - shp_offsets[records.start],
            "dbf_start": layout.header_bytes + layout.record_bytes * records.start,
            "dbf_bytes": layout.record_bytes * (records.stop - records.start),
        }
        for records in batch_slices(
            np.diff(shp_offsets) + layout.record_bytes, block_bytes
        )
    ]


def _decode(
    keep: list[str], blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in blocks:
        for row_index, block in enumerate(batch.to_pylist()):
            fields = [Field(**field) for field in block["fields"]]
            encoding = parse_cpg_encoding(block["cpg"])
            rows = decode_rows(
                _read_block_bytes(block, "dbf"), block["record_bytes"], fields, encoding
            )
            records = zip(
                decode_shapes(_read_block_bytes(block, "shp")), rows, strict=True
            )
            active_records = [
                (record_no, size, attributes, polygons)
                for record_no, ((size, polygons), attributes) in enumerate(
                    records, block["first_record"]
                )
                if attributes is not None
            ]
            if active_records:
                record_numbers, sizes, attributes, shapes = zip(*active_records)
                passthrough = batch.select(keep).take(
                    np.full(len(active_records), row_index)
                )
                yield (
                    passthrough.append_column(
                        "record_no", pa.array(record_numbers, pa.int32())
                    )
                    .append_column("content_bytes", pa.array(sizes, pa.int64()))
                    .append_column(
                        "attributes",
                        pa.array(attributes, pa.map_(pa.string(), pa.string())),
                    )
                    .append_column(GEOM, to_shape_array(shapes))
                )


def _read_block_bytes(block: dict, extension: str) -> bytes:
    if isinstance(block[extension], bytes):
        return block[extension]
    with open_input(block[extension]) as file:
        return file.read_at(block[f"{extension}_bytes"], block[f"{extension}_start"])
