"""Read a user-supplied folder of CSV files and shapefiles as typed tables and layers."""

import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    lit,
    nullif,
    substr,
    when,
)
from pyspark.sql.types import IntegralType, StructType

from districtlens.execution import (
    materialize_to_parquet,
    materialize,
    materialize_with_metrics,
)
from districtlens.functions.crs import with_crs
from districtlens.functions.geometry import GEOM
from districtlens.operators.fields import short_names
from districtlens.operators.reproject import to_wgs84
from districtlens.sources.csv_tables import bind_columns, list_files, read_headers
from districtlens.sources.shapefile_reader import (
    get_attribute,
    inspect_folder,
    read_records,
    flag_unknown_crs,
)
from districtlens.sources.storage import normalise_path
from districtlens.sources.stored import qualify_path


class InvalidLayerError(ValueError):
    """Raised when a shapefile set is corrupt, has an unknown CRS or is missing a required field."""


class RawFolder:
    """Reader that selects files by a case-insensitive regex search on their relative path.

    A pattern with no matches returns an empty DataFrame, or raises if `required` is set.
    """

    def __init__(self, spark: SparkSession, path: str, required: bool = False):
        self.spark = spark
        self.path = normalise_path(qualify_path(spark, path))
        self.required = required

    @cached_property
    def sets(self) -> DataFrame:
        """All inspected shapefile sets, with a source column holding the folder-relative stem."""
        sets_df = flag_unknown_crs(inspect_folder(self.spark, self.path))
        relative_stem = substr("stem", lit(len(self.path) + 2))
        return materialize(sets_df.withColumn("source", relative_stem))

    @cached_property
    def files(self) -> list[str]:
        """The paths of all files under the folder."""
        return list_files(self.spark, self.path)

    def table(self, pattern: str, schema: str) -> DataFrame:
        """Read the `schema` columns from the matching CSV files. Raise if any is missing."""
        path_regex = re.compile(rf"(?:{pattern}).*\.csv(\.gz|\.bz2)?\Z", re.IGNORECASE)
        files = [f for f in self.files if path_regex.search(f, len(self.path))]
        self._require(files, "CSV file", pattern)
        return bind_columns(self.spark, read_headers(files), schema)

    def layer(self, pattern: str, schema: str, suffix: str = "") -> DataFrame:
        """Read the `schema` fields and the geometry from the matching shapefile sets.

        Source field names may end in `suffix`. The layer keeps the CRS of its files, or is
        reprojected to WGS84 if their CRSs differ.
        """
        fields = StructType.fromDDL(schema)
        field_patterns = {
            name: rf"(?i)^(?:{name}(?:{suffix})?|{short_name})\z"
            for name, short_name in short_names(fields.names).items()
        }
        error_exprs = [nullif("status", lit("ok"))]
        for name, field_pattern in field_patterns.items():
            has_field = exists(
                "fields", lambda field: field["name"].rlike(field_pattern)
            )
            error_exprs.append(when(~has_field, f"it has no field {name}"))
        sets_df, metrics = materialize_with_metrics(
            self.sets.filter(col("source").rlike(f"(?i){pattern}")),
            fault=F.min(concat("stem", lit(" is unusable: "), coalesce(*error_exprs))),
            systems=collect_set("crs"),
        )
        if metrics["fault"]:
            raise InvalidLayerError(metrics["fault"])
        self._require(metrics["systems"], "shapefile", pattern)

        columns = []
        for field in fields:
            raw_value = get_attribute(field_patterns[field.name])
            # Some tools write integers with decimal places.
            value = (
                raw_value.cast("decimal(38)")
                if isinstance(field.dataType, IntegralType)
                else raw_value
            )
            columns.append(value.cast(field.dataType).alias(field.name))
        records_df = read_records(sets_df, ["source"])
        crs_values = metrics["systems"]
        layer = (
            with_crs(records_df, crs_values[0])
            if len(crs_values) == 1
            else to_wgs84(records_df)
        )
        # Spark estimates the size of the decoded records from the much smaller block list, so
        # without materializing it would broadcast a layer of any size in a join.
        return materialize_to_parquet(layer.select(*columns, GEOM))[0]

    def _require(self, matches: list, file_type: str, pattern: str) -> None:
        if self.required and not matches:
            raise FileNotFoundError(
                f"{self.path} has no {file_type} whose path holds {pattern!r}"
            )
