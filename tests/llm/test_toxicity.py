"""Tests for the toxicity classifier. All insults and surrounding texts are synthetic."""

import random
from collections import Counter
from itertools import combinations
from math import hypot

import numpy as np
import pytest

from districtlens.llm import string_kernel
from districtlens.llm.text import WordSplitter
from districtlens.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    INSULTS,
    assert_same_rows,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    insert_words,
)


def sentences(rng, count):
    """Generate sentences and their labels, making every third sentence toxic."""
    texts = [generate_text(rng, rng.randint(3, 9)) for _ in range(count)]
    texts[::3] = [insert_words(rng, text, rng.choice(INSULTS)) for text in texts[::3]]
    return texts, [int(n % 3 == 0) for n in range(count)]


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id long, label int")


@pytest.fixture(scope="module")
def copied():
    return generate_text(random.Random(8), 80)


@pytest.fixture(scope="module")
def model(spark, copied):
    rng = random.Random(6)
    texts, labels = sentences(rng, 450)
    texts += [insert_words(rng, f"{copied} You dimwit.", "so") for _ in range(200)] + [
        None,
        "",
    ]
    labels += [1] * 200 + [0, 0]
    rows = [*enumerate(labels), (0, 1), (None, 1), (1, None), (10**6, 1)]
    return fit_toxicity(
        with_conflicting_columns(documents(spark, texts)), make_labels_df(spark, rows)
    )


def predict_labels(spark, model, texts):
    scored = score_toxicity(documents(spark, texts), model)
    return [row.predicted for row in sorted(scored.collect())]


def test_kernel_counts_gapped_subsequences():
    def featurize(word):
        weights, padded = Counter(), f" {word.lower()} "
        for positions in combinations(
            range(len(padded)), string_kernel.SUBSEQUENCE_LENGTH
        ):
            n_skipped = positions[-1] - positions[0] + 1 - len(positions)
            if n_skipped <= string_kernel.MAX_SKIPPED:
                weights[tuple(padded[n] for n in positions)] += (
                    string_kernel.DECAY**n_skipped
                )
        return {
            key: weight / hypot(*weights.values()) for key, weight in weights.items()
        }

    spellings = [
        "nitwit",
        "NitXwit",
        "niitwiit",
        "banana",
        "ananas",
        "öl",
        "a",
        "aaaaaaa",
    ]
    vectors = list(map(featurize, spellings))
    expected = [
        [sum(a[key] * b.get(key, 0) for key in a) ** 2 for b in vectors]
        for a in vectors
    ]
    words = WordSplitter()(spellings)
    actual = string_kernel.LandmarkKernel(words).matrix(words, np.arange(len(words)))
    assert np.allclose(actual, expected)


def test_classifies_unseen_sentences_accurately(spark, model):
    texts, labels = sentences(random.Random(7), 300)
    assert np.mean(np.equal(predict_labels(spark, model, texts), labels)) >= 0.99


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "d.i.m.w.i.t",
        "n i t w i t",
        "NUMB-SKULL",
        "blockxhead",
        "dunderheaad",
        "nit8wit",
    ]
    assert (
        predict_labels(spark, model, [f"Kalo {word} misa." for word in obfuscated])
        == [1] * 6
    )


@pytest.mark.parametrize(
    "disguise",
    [
        lambda word: word[:2] + word[2] * 6 + word[3:],
        lambda word: "".join(2 * letter for letter in word),
        lambda word: "x".join(word).upper(),
        lambda word: "".join(f"{letter}{n}" for n, letter in enumerate(word)),
        lambda word: word.replace("i", "1").replace("e", "3").replace("s", "5"),
    ],
    ids=["stretched", "doubled", "filled", "numbered", "lookalikes"],
)
def test_predictions_are_robust_to_obfuscation(spark, model, disguise):
    benign_words = generate_text(random.Random(13), 40).lower().replace(".", "").split()
    texts = [f"Kalo {disguise(word)} misa." for word in INSULTS + benign_words]
    assert predict_labels(spark, model, texts) == [1] * len(INSULTS) + [0] * len(
        benign_words
    )


def test_predictions_are_robust_to_document_length(spark, model, copied):
    long_text = generate_text(random.Random(9), 30_000)
    texts = [
        long_text,
        f"{long_text} Nitwit!",
        long_text.replace(".", "") + " nitwit",
        copied,
    ]
    assert predict_labels(spark, model, texts) == [0, 1, 1, 0]


def test_repeated_word_counts_once_per_sentence(spark, model):
    scored = score_toxicity(documents(spark, ["Blockade", "Blockade " * 20]), model)
    single, repeated = scored.collect()
    assert single.score == repeated.score < 0.5


def test_score_depends_only_on_text(spark, model):
    texts = sentences(random.Random(10), 30)[0] * 7
    scored = score_toxicity(documents(spark, texts).repartition(5), model)
    assert scored.select("text", "score").distinct().count() == 30


def test_edge_case_rows_are_kept_and_scored(spark, model):
    docs = make_edge_case_documents(spark)
    assert_same_rows(drop_toxic(docs, model), docs)
    assert all(0 <= row.score < 0.5 for row in score_toxicity(docs, model).collect())
    assert drop_toxic(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([0, 0], 0), ([1, 1], 1), ([0, 1], 0)]
)
def test_uninformative_training_data_gives_constant_prediction(
    spark, labels, predicted
):
    model = fit_toxicity(
        documents(spark, ["", None]), make_labels_df(spark, enumerate(labels))
    )
    assert predict_labels(spark, model, ["Kalo dimwit.", None]) == [predicted] * 2
