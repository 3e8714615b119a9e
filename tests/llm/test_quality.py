"""Tests that the quality ranker scores synthetic prose above deliberately corrupted text."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from districtlens.llm import quality
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support.tables import assert_rows_equal

TEXT_CORRUPTIONS = [
    lambda text: " | ".join(text.split()),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: " ".join(word for word in text.split()[:8] for _ in range(9)),
    lambda text: (text[:40] + "\n") * 12,
]


def make_docs_df(spark, rows, column_ddl):
    return spark.createDataFrame(list(rows), f"doc_id long, {column_ddl}")


def with_utility_score(docs, ranker):
    return docs.withColumn("utility", ranker.utility(col("text")))


def test_classifies_unlabelled_documents_accurately(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(20, 300)) for _ in range(600)]
    texts[::5] = [rng.choice(TEXT_CORRUPTIONS)(text) for text in texts[::5]]
    docs = documents(spark, texts)
    labels = make_docs_df(spark, ((n, int(n % 5 > 0)) for n in range(300)), "label int")

    ranked = with_utility_score(
        docs, quality.fit_ranker(docs, quality.preferences_from_labels(labels))
    )
    quantile = quality.find_threshold_quantile(ranked, labels)
    held_out_rows = (
        quality.add_quality_predictions(ranked, quantile)
        .filter("doc_id >= 300")
        .collect()
    )
    assert quantile == pytest.approx(0.2, abs=0.01)
    assert (
        np.mean([row.predicted == (row.doc_id % 5 > 0) for row in held_out_rows])
        >= 0.98
    )


def test_learns_ranking_from_noisy_preferences(spark):
    rng = random.Random(2)
    corruption_rates = [rng.random() for _ in range(300)]
    texts = [
        " ".join(
            word + "#" * (rng.random() < rate)
            for word in generate_text(rng, 300).split()
        )
        for rate in corruption_rates
    ]
    pairs = [
        sorted(
            rng.sample(range(200), 2),
            key=lambda n: rng.gauss(corruption_rates[n], 0.15),
        )
        for _ in range(3000)
    ]
    pairs += [(None, 1), (1, 999)]
    preferences = spark.createDataFrame(pairs, "winner_id long, loser_id long")
    docs = documents(spark, texts)
    ranker = quality.fit_ranker(docs, preferences, max_pairs=2000)
    utilities = [
        row.utility for row in sorted(with_utility_score(docs, ranker).collect())
    ]
    assert np.corrcoef(utilities[200:], corruption_rates[200:])[0, 1] < -0.95


def test_pair_count_is_linear_in_sample_size(spark):
    labels = make_docs_df(spark, ((n, int(n >= 100)) for n in range(1000)), "label int")
    pairs = quality.preferences_from_labels(labels, per_class=200, partners=3).collect()
    assert len(set(pairs)) == len(pairs) == 600
    assert all(loser < 100 <= winner for winner, loser in pairs)
    assert len({loser for _, loser in pairs}) == 100


@pytest.mark.parametrize(
    ("quantile", "rejected"), [(0, 0), (0.2, 2), (0.55, 6), (0.9, 9), (1, 10)]
)
def test_rejects_bottom_quantile_without_splitting_ties(spark, quantile, rejected):
    utilities = [-7.0, -0.5, 1.0, 1.0, 1.0, 1.0, 1.011, 2.0, 3.0, 30.0]
    predictions = quality.add_quality_predictions(
        make_docs_df(spark, enumerate(utilities), "utility double"), quantile
    )
    assert_rows_equal(
        predictions.select("doc_id", "predicted"),
        [(n, int(n >= rejected)) for n in range(10)],
    )


@pytest.mark.parametrize(
    "rows", [[], [(9003, 1)], [(9004, 1), (9000, 0), (None, 0), (9001, None)]]
)
def test_scores_edge_case_rows_with_degenerate_labels(spark, rows):
    docs = make_edge_case_documents(spark)
    labels = make_docs_df(spark, rows, "label int")
    ranked = with_utility_score(
        docs, quality.fit_ranker(docs, quality.preferences_from_labels(labels))
    )
    predictions = quality.add_quality_predictions(
        ranked, quality.find_threshold_quantile(ranked, labels)
    ).collect()
    assert len(predictions) == docs.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(row.predicted for row in predictions if row.doc_id == 9004)
    assert quality.add_quality_predictions(ranked.limit(0), 0.5).isEmpty()
