"""Near-duplicate detection with SimHash (Charikar 2002) and exact, tiled Hamming comparison.

Fingerprints are sorted by popcount and split into tiles. Each pair of tiles is compared with XOR
and popcount, and is skipped if the tiles' popcounts differ by more than the radius.

The comparison is quadratic, so large inputs are first partitioned into bounded shards (see
`shards`). Any two fingerprints within the radius share at least one shard, so no match is missed.
"""

from collections.abc import Iterator
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if
from xxhash import xxh64_intdigest

from districtlens.execution import (
    broadcast_if_small,
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)
from districtlens.llm.components import connected_components
from districtlens.llm.frames import document_key, exclude_documents
from districtlens.llm.shards import group_into_shards
from districtlens.llm.text import map_texts
from districtlens.operators.fields import unique_column_name
from districtlens.operators.lookup import Lookup

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
SEED = 42

TILE_ROWS = 192


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a long.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Words are split
    on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count once per occurrence.
    A text shorter than `shingle_words` is a single shingle; one with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: list[str]) -> np.ndarray:
        return np.frombuffer(
            b"".join(_fingerprint(doc_text, shingle_words) for doc_text in texts), "<i8"
        )

    return map_texts(lambda: fingerprint_batch, "long", text)


def _fingerprint(text: str, shingle_words: int) -> bytes:
    words = text.encode().lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def near_duplicate_groups(
    docs: DataFrame, radius: int = HAMMING_RADIUS, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's doc_id, fingerprint and component_id (its component's smallest doc_id).

    Components are the transitive closure of pairs within Hamming distance `radius`. Null and empty
    texts are duplicates of each other. Duplicate input rows each produce an output row, and
    component_id is null if every doc_id in the component is null.
    """
    assignments = _assign_representatives(docs, radius, shingle_words)
    return assignments.select(
        "document.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, radius: int = HAMMING_RADIUS, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the smallest doc_id, unchanged, from each of the `near_duplicate_groups`.

    Null ids sort last. Among rows with the same id and text, an arbitrary one is kept.
    """
    assignments = _assign_representatives(docs, radius, shingle_words)
    row_counts = assignments.groupBy("document", "leader").count()
    duplicates, metrics = materialize_with_metrics(
        row_counts.filter("document != leader OR count > 1"),
        repeated=count_if(col("document") == col("leader")),
    )
    representatives = exclude_documents(
        docs, duplicates.filter("document != leader").select("document")
    )
    if not metrics["repeated"]:
        return representatives
    row_number_col = unique_column_name(docs, "copy_no")
    row_number = F.row_number().over(
        Window.partitionBy(document_key()).orderBy("doc_id")
    )
    return (
        representatives.withColumn(row_number_col, row_number)
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
    )


def _assign_representatives(
    docs: DataFrame, radius: int, shingle_words: int
) -> DataFrame:
    """Return each row's fingerprint, key (document) and its component's smallest key (leader)."""
    if not 0 <= radius < 32:
        raise ValueError("the radius must be from 0 to 31 bits")
    simhash = fingerprint(col("text"), shingle_words).alias("fingerprint")
    hashed_docs = materialize(docs.select(simhash, document_key().alias("document")))
    nodes, n_nodes = materialize_with_count(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("document").alias("node"), count("*").alias("n")
        )
    )
    shards = group_into_shards(nodes.drop("n"), n_nodes, radius)
    schema = nodes.select("node", col("node").alias("parent")).schema
    parents = connected_components(
        shards.applyInArrow(lambda shard: _shard_components(shard, radius), schema)
    )

    duplicate_nodes = nodes.join(broadcast_if_small(parents, n_nodes), "node", "left")
    duplicate_nodes = duplicate_nodes.filter("n > 1 OR parent IS NOT NULL")
    representatives = Lookup(
        duplicate_nodes.select(
            "fingerprint", coalesce("parent", "node").alias("leader")
        )
    )
    hashed_docs = representatives.join(hashed_docs, "left", spread_by=col("document"))
    return hashed_docs.withColumn("leader", coalesce("leader", "document"))


def _shard_components(shard: pa.Table, radius: int) -> pa.Table:
    """Link each node to the smallest node in its connected component within the shard.

    Emits at most one edge per node, regardless of how many pairs match.
    """
    nodes = shard["node"].combine_chunks()
    order = pc.sort_indices(nodes, [(field.name, "ascending") for field in nodes.type])
    nodes, fingerprints = nodes.take(order), shard["fingerprint"].take(
        order
    ).to_numpy().view(np.uint64)
    root = np.arange(len(fingerprints))
    for a, b in find_close_pairs(fingerprints, radius):
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(fingerprints)))
    return pa.table(
        {"node": nodes.take(non_roots), "parent": nodes.take(root[non_roots])}
    )


def find_close_pairs(
    fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within Hamming distance `radius`, one tile pair at a time."""
    order = np.argsort(np.bitwise_count(fingerprints), kind="stable")
    tiles = np.array_split(order, ceil(len(fingerprints) / TILE_ROWS))
    tile_values = [fingerprints[tile] for tile in tiles]
    popcount_ranges = [
        np.bitwise_count(values[[0, -1]]).tolist() for values in tile_values
    ]
    for left in range(len(tiles)):
        for right in range(left, len(tiles)):
            if popcount_ranges[right][0] - popcount_ranges[left][1] > radius:
                break
            matches = (
                np.bitwise_count(tile_values[left][:, None] ^ tile_values[right])
                <= radius
            )
            if np.count_nonzero(matches) > (len(matches) if left == right else 0):
                a, b = np.divmod(np.flatnonzero(matches), matches.shape[1])
                yield tiles[left][a], tiles[right][b]
