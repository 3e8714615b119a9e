"""Skew-tolerant lookups against tables of any size, using Bloom filters and salted joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

from districtlens import limits
from districtlens.execution import (
    check_broadcastable,
    materialize,
    get_shuffle_partitions,
)
from districtlens.operators.fields import unique_column_name

# Maps each word of a Bloom filter block to the SQL for the bit that a hash sets in that word.
_FILTER_BITS = {
    f"_word_{n}": f"shiftleft(1L, int(shiftright(xxhash64(_digest), {6 * n}) & 63))"
    for n in range(6)
}


def with_possible_match(
    df: DataFrame, output_col: str, key_hash: Column, hashes_df: DataFrame
) -> DataFrame:
    """Add `output_col`, which is false only if the 64-bit `key_hash` is null or not in `hashes_df`.

    The hashes are broadcast as a bounded-size Bloom filter, so `df` is not shuffled. False
    positives are rare up to several million hashes, but flagged rows still need an exact check.
    """
    block_id = expr(f"pmod(_digest, {limits.BROADCAST_ROWS}) AS _block")
    word_aggs = [expr(f"bit_or({bit}) AS {word}") for word, bit in _FILTER_BITS.items()]
    bloom_filter_df = materialize(
        hashes_df.toDF("_digest").groupBy(block_id).agg(*word_aggs)
    )
    all_bits_set = " AND ".join(
        f"({word} & {bit}) != 0" for word, bit in _FILTER_BITS.items()
    )
    return (
        df.withColumn("_digest", key_hash)
        .select("*", block_id)
        .join(broadcast(bloom_filter_df), "_block", "left")
        .withColumn(output_col, expr(f"coalesce({all_bits_set}, false)"))
        .drop("_digest", "_block", *_FILTER_BITS)
    )


def salted_join(
    df: DataFrame, table: DataFrame, join_key: str, how: str, spread_by: Column
) -> DataFrame:
    """Join `df` to a `table` of any size on `join_key`, salting the key to handle skew.

    The salt is a hash of `spread_by`. Each row of `table` is replicated only for the salts that
    occur with its key in `df`. Finding those salts scans `df` a second time.
    """
    salt_col = unique_column_name(df, "salt")
    n_salts = get_shuffle_partitions(df.sparkSession)
    df = df.withColumn(salt_col, pmod(xxhash64(spread_by), lit(n_salts)))
    salted_table = df.select(join_key, salt_col).distinct().join(table, join_key)
    return df.join(salted_table, [join_key, salt_col], how).drop(salt_col)


class Lookup:
    """A materialized lookup table, joined by broadcast if small and by `salted_join` otherwise."""

    def __init__(self, table: DataFrame):
        self.table, self.is_small = check_broadcastable(table)

    def join(
        self, df: DataFrame, how: str, spread_by: Column, names: Sequence[str] = ()
    ) -> DataFrame:
        """Join `df` on the table's first column, after renaming its columns to `names` if given."""
        table = self.table.toDF(*names) if names else self.table
        if self.is_small:
            return df.join(broadcast(table), table.columns[0], how)
        return salted_join(df, table, table.columns[0], how, spread_by)
