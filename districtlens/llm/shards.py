"""Partition 64-bit fingerprints into bounded-size groups so that near-duplicates share a group.

Fingerprints that differ in few bits agree on whole blocks of bits. Each fingerprint is therefore
assigned to several shards, keyed on different blocks, so that any two within the Hamming radius
share at least one shard.

A large cluster of near-duplicates agrees on most blocks and skews a few shards. Such a shard is
split again using blocks that divide up the bits that vary within it, for as long as that at least
halves its comparisons. Any shard that is still oversized is salted into parts, and each pair of
parts forms a group.
"""

from functools import reduce
from itertools import combinations, count
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    explode,
    explode_outer,
    expr,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from districtlens.execution import checkpoint_iteration
from districtlens.operators.lookup import Lookup

# Target number of fingerprints per shard. A shard with more than twice as many is oversized.
SHARD_ROWS = 2048


def group_into_shards(nodes: DataFrame, n_nodes: int, radius: int) -> GroupedData:
    """Group `nodes` (fingerprint, node) into overlapping shards. Fingerprints must be unique."""
    fingerprint = col("fingerprint")
    size = col("size")
    # Up to this size, pairing a shard's parts replicates each row no more than splitting it would.
    is_skewed = size > 2 * SHARD_ROWS * (radius + 2)
    sharded = _assign_shards(nodes, n_nodes, radius)
    finalized = []
    while True:
        shard_sizes = sharded.groupBy("shard").agg(F.count("*").alias("size"))
        oversized = Lookup(shard_sizes.filter(size > 2 * SHARD_ROWS))
        sharded = oversized.join(sharded, "left", spread_by=fingerprint)
        if oversized.table.filter(is_skewed).isEmpty():
            return _group_part_pairs(reduce(DataFrame.unionByName, finalized, sharded))
        resharded, _ = checkpoint_iteration(
            _split_skewed_shards(sharded.filter(is_skewed), radius)
        )
        accepted_splits = Lookup(_with_half_the_work(resharded))
        finalized.append(
            accepted_splits.join(
                sharded, "left_anti", spread_by=fingerprint, names=["shard"]
            )
        )
        sharded = accepted_splits.join(
            resharded, "left_semi", spread_by=fingerprint
        ).drop("origin", "size")


def block_masks(n_shards: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` match under at least one.

    Of radius + k blocks, at least k are identical (Manku et al. 2007). k is the smallest value that
    leaves enough bits to distinguish the shards.
    """
    min_bits = min(n_shards.bit_length() + 2, 32) if n_shards > 1 else 0
    k = next(k for k in count() if 64 * k >= min_bits * max(radius + k, 1))
    blocks = [
        sum(1 << bit for bit in range(i, 64, radius + k)) for i in range(radius + k)
    ]
    return [sum(combination) for combination in combinations(blocks, k)]


def _assign_shards(nodes: DataFrame, n_nodes: int, radius: int) -> DataFrame:
    """Explode the nodes into one row per shard that they belong to."""
    n_shards = max(1, ceil(n_nodes / SHARD_ROWS))
    masks = np.array(block_masks(n_shards, radius), np.uint64).view(np.int64).tolist()
    shard_ids = [
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), lit(n_shards))
        + i * n_shards
        for i, mask in enumerate(masks)
    ]
    return nodes.withColumn("shard", explode(array(*shard_ids)))


def _split_skewed_shards(skewed: DataFrame, radius: int) -> DataFrame:
    """Assign each row to radius + 1 new shards, keeping its previous shard as `origin`.

    `skewed` must include each shard's `size`. A shard's bits are ranked by how evenly they split
    it, then assigned to its blocks round-robin.
    """
    bit_counts = array(*(F.sum(getbit("fingerprint", lit(bit))) for bit in range(64)))
    ranked_bits_expr = "sort_array(transform(ones, (n, bit) -> struct(abs(2 * n - size), bit AS bit))).bit"
    masks_expr = f"""transform(sequence(0, {radius}), block -> aggregate(
        filter({ranked_bits_expr}, (bit, rank) -> rank % {radius + 1} = block),
        0L, (mask, bit) -> mask | shiftleft(1L, bit))) AS masks"""
    shard_masks = (
        skewed.groupBy("shard", "size")
        .agg(bit_counts.alias("ones"))
        .selectExpr("shard", masks_expr)
    )
    rows = Lookup(shard_masks).join(skewed, "inner", spread_by=col("fingerprint"))
    bucket_expr = (
        f"pmod(xxhash64(shard, fingerprint & mask), ceil(size / {SHARD_ROWS}))"
    )
    rows = rows.withColumn("mask", explode("masks"))
    shard_expr = f"xxhash64(shard, mask, {bucket_expr}) AS shard"
    return rows.selectExpr("shard AS origin", "size", shard_expr, "fingerprint", "node")


def _with_half_the_work(resharded: DataFrame) -> DataFrame:
    """Return the origin shards whose split at least halves the number of pairwise comparisons."""
    shard_counts = resharded.groupBy("origin", "size", "shard").count()
    cost_ratios = shard_counts.groupBy("origin").agg(
        expr("sum(pow(count / size, 2)) AS share")
    )
    return cost_ratios.filter("share <= 0.5").select("origin")


def _group_part_pairs(sharded: DataFrame) -> GroupedData:
    """Group rows by shard, salting oversized shards into parts with one group per pair of parts.

    Only oversized shards have a non-null `size`.
    """
    n_parts = F.ceil(col("size") / (2 * SHARD_ROWS))
    part = pmod(xxhash64("fingerprint", "shard"), n_parts)
    other_parts = array_remove(sequence(lit(0), n_parts - 1), part)
    pair_ids = transform(
        other_parts, lambda other: least(part, other) * n_parts + greatest(part, other)
    )
    paired = sharded.select(
        "shard", "fingerprint", "node", explode_outer(pair_ids).alias("parts")
    )
    return paired.groupBy("shard", "parts")
