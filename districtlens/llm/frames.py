"""DataFrame helpers for deterministic random values, bounded sampling and document keys."""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from districtlens.execution import broadcast_if_small
from districtlens.operators.fields import unique_column_name


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def bounded_sample(
    df: DataFrame, key_cols: list[str], sample_size: int, n_rows: int
) -> DataFrame:
    """Sample up to `sample_size` of the `n_rows` rows, taking the smallest hashes of `key_cols`.

    Rows are pre-filtered, so the input to the final top-k is small for any number of partitions.
    """
    fraction = (sample_size + 6 * sqrt(sample_size) + 20) / max(n_rows, 1)
    return (
        df.filter(uniform(*key_cols) < fraction)
        .orderBy(uniform(*key_cols), *key_cols)
        .limit(sample_size)
    )


def sample_per_class(
    labels: DataFrame, max_per_class: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return up to `max_per_class` rows (doc_id, label) per binary label, and the full class counts.

    Rows are deduplicated. Rows with a null id or a label other than 0 or 1 are dropped.
    """
    labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").select(
        "doc_id", "label"
    )
    labels = labels.distinct()
    class_counts = {0: 0, 1: 0} | dict(labels.groupBy("label").count().collect())
    negative, positive = (
        bounded_sample(
            labels.filter(col("label") == label), ["doc_id"], max_per_class, n_rows
        )
        for label, n_rows in class_counts.items()
    )
    return negative.union(positive), class_counts


def document_key() -> Column:
    """Build a key from the id and text hash to identify documents despite null or duplicate ids.

    Keys sort by id, with null ids last.
    """
    return F.struct(
        col("doc_id").isNull().alias("anonymous"),
        col("doc_id"),
        xxhash64("text").alias("digest"),
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop the documents whose `document_key` is in the single-column DataFrame `excluded_keys`."""
    join_key = unique_column_name(docs, "document")
    keyed_docs = docs.withColumn(join_key, document_key())
    return keyed_docs.join(
        broadcast_if_small(excluded_keys.toDF(join_key)), join_key, "left_anti"
    ).drop(join_key)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: df[temp_col][field] for field in fields}).drop(
        temp_col
    )
