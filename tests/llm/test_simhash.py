"""Tests for SimHash near-duplicate grouping against brute-force fingerprints and edges."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list
from xxhash import xxh64_intdigest

from districtlens import limits
from districtlens.llm import shards, simhash
from districtlens.llm.components import connected_components
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    insert_words,
)
from tests.support import brute_force as bf
from tests.support.tables import assert_rows_equal


def fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^ \t-\r]+", lowercased)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


@pytest.fixture(params=["one shard", "crowded shards"])
def either_sharding(request, monkeypatch):
    if request.param == "crowded shards":
        monkeypatch.setattr(shards, "SHARD_ROWS", 4)
        monkeypatch.setattr(simhash, "TILE_ROWS", 3)
        monkeypatch.setattr(limits, "BROADCAST_ROWS", 2)


def test_groups_match_all_pairs_comparison(spark, either_sharding):
    rng = random.Random(3)
    texts = [
        None,
        "",
        " \x0b",
        "One",
        "one\x0ctwo",
        "ÄB c\xa0d\x1ce f",
        "a b c a b c a b d",
    ]
    for _ in range(3):
        texts.append(generate_text(rng, 500))
        for _ in range(25):
            texts.append(
                insert_words(rng, rng.choice(texts[-1:] * 3 + texts[-3:]), "x", "y")
            )
    texts += texts[-1:] * 40
    rng.shuffle(texts)
    fingerprints = list(map(fingerprint, texts))
    adjacency = [
        {n for n, b in enumerate(fingerprints) if (a ^ b).bit_count() <= 3}
        for a in fingerprints
    ]
    graph = dict(enumerate(adjacency))
    components = list(bf.components(graph, graph))
    assert any(graph[min(component)] != set(component) for component in components)

    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    expected = [
        (n, signed[n], min(component)) for component in components for n in component
    ]
    assert_rows_equal(simhash.near_duplicate_groups(documents(spark, texts)), expected)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    row = documents(spark, ["a\tB  é"]).select(simhash.fingerprint(col("text"))).first()
    assert row[0] == spark.sql("SELECT xxhash64('a b é')").first()[0]


def test_tile_pruning_misses_no_close_pairs(monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 7)
    fingerprints = (
        np.random.default_rng(2).choice(2**14, 300, replace=False).astype(np.uint64)
    )
    actual = {
        frozenset(pair)
        for a, b in simhash.find_close_pairs(fingerprints, 3)
        for pair in zip(a, b)
    }
    pairs = combinations(range(len(fingerprints)), 2)
    expected = {
        frozenset((a, b))
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    }
    assert {pair for pair in actual if len(pair) == 2} == expected


@pytest.mark.parametrize("radius", [0, 1, 3])
@pytest.mark.parametrize("n_shards", [1, 100, 10**5, 10**7])
def test_at_least_one_block_mask_excludes_all_differing_bits(n_shards, radius):
    masks = shards.block_masks(n_shards, radius)
    for positions in combinations(range(64), radius):
        difference = sum(1 << position for position in positions)
        assert any(not mask & difference for mask in masks)


@pytest.mark.parametrize(("n_varying", "n_flipped"), [(64, 4), (20, 8)])
def test_skewed_shards_are_split_without_losing_close_pairs(
    spark, monkeypatch, n_varying, n_flipped
):
    monkeypatch.setattr(shards, "SHARD_ROWS", 8)
    rng = random.Random(11)
    # The first varying bits fall outside one of the four blocks, so all rows share that block's key.
    varying_bits = sorted(range(64), key=lambda bit: bit % 4 == 0)[:n_varying]
    flip_masks = {
        sum(1 << bit for bit in rng.sample(varying_bits, n_flipped))
        for _ in range(3000)
    }
    fingerprints = np.array(sorted(flip_masks), np.uint64) ^ np.uint64(
        rng.getrandbits(64)
    )
    rows = list(enumerate(fingerprints.view(np.int64).tolist()))
    nodes = spark.createDataFrame(rows, "node long, fingerprint long")
    groups = shards.group_into_shards(nodes, len(rows), 3).agg(
        collect_list("node").alias("nodes")
    )

    cooccurrences = np.zeros((len(rows), len(rows)), np.int32)
    for group in groups.collect():
        cooccurrences[np.ix_(group.nodes, group.nodes)] += 1
        assert len(group.nodes) <= 8 * shards.SHARD_ROWS
    is_close = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    assert is_close.sum() > 2 * len(rows) and cooccurrences[is_close].all()

    monkeypatch.setattr(
        shards, "_with_half_the_work", lambda rows: rows.select("origin").limit(0)
    )
    unsplit_sizes = shards.group_into_shards(nodes, len(rows), 3).count()
    n_rows, n_comparisons = unsplit_sizes.agg(
        F.sum("count"), F.sum(F.pow("count", 2))
    ).first()
    assert cooccurrences.trace() < n_rows and cooccurrences.sum() < n_comparisons / 2


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(5).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(999, leaf) for leaf in range(500, 600)]
    parents = connected_components(
        spark.createDataFrame(edges, "node long, parent long")
    )
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
    assert_rows_equal(parents, expected.items())


def test_deduplication_keeps_one_row_per_group_for_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    deduplicated = simhash.drop_near_duplicates(docs)
    assert (
        deduplicated.columns == docs.columns and deduplicated.exceptAll(docs).isEmpty()
    )
    assert_rows_equal(
        deduplicated.select("doc_id"),
        [(n,) for n in (None, 9000, 9003, 9004, 9004, 9005)],
    )
    assert simhash.near_duplicate_groups(docs).count() == docs.count()


def test_empty_table_has_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()
