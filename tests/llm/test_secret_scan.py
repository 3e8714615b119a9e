"""Tests for secret detection and redaction. All passwords and keys are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, inline

from districtlens.llm import randomness
from districtlens.llm.secret_scan import (
    BASE_KINDS,
    calibrate_thresholds,
    find_secrets,
    redact_secrets,
    secret_spans,
)
from districtlens.llm.spans import span_report
from tests.llm.corpus import (
    assert_same_rows,
    documents,
    make_edge_case_documents,
    generate_text,
    format_spans,
)

TEXT_FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "AKIA",
        "ABCDEFGH2345",
        "0123456789ab",
    ),
    *("=", ":", " ", '"', "'", ".", "-", "é", "😀", "\n", "abc", "?"),
]


def find_secrets_with_regex(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    searches = [
        (
            "assign",
            re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE),
            2,
            6,
        ),
        ("access", re.finditer("AKIA[A-Z0-9]+", text), 0, 20),
        ("hex", re.finditer("[0-9a-f]+", text), 0, 24),
    ]
    return [
        (kind, *match.span())
        for kind, matches, group, min_length in searches
        for match in matches
        if len(match[group]) >= min_length
    ]


def random_key(rng, encoding, length):
    return bytes(rng.choices(randomness.ALPHABETS[encoding], k=length)).decode()


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8, max_size=30).map("".join))
def test_base_kinds_match_regex_reference(text):
    assert sorted(find_secrets(text, {})) == sorted(find_secrets_with_regex(text))


@pytest.mark.parametrize("encoding", randomness.ENCODINGS)
def test_randomness_tests_rarely_reject_random_strings(encoding):
    alphabet_size = len(randomness.ALPHABETS[encoding])
    strings = np.random.default_rng(1).integers(alphabet_size, size=(4000, 40))
    p_values = randomness.combined_p_values(strings, encoding)
    assert 0.02 < np.mean(p_values < 0.05) < 0.09


@pytest.mark.parametrize(
    "string", [b"0123456789abcdef" * 3, b"a" * 32, b"0f1e2d3c4b5a6978" * 3]
)
def test_randomness_tests_reject_patterned_strings(string):
    assert randomness.infer_encoding(string) == "hex"
    assert (
        randomness.combined_p_values(
            randomness.to_symbol_matrix([string], "hex"), "hex"
        )[0]
        < 1e-4
    )


def test_detects_keys_without_keywords_and_ignores_long_words(spark):
    rng = random.Random(1)
    key_formats = [("base62", 32), ("base64", 44), ("upper hex", 40), ("base36", 25)]
    keys = [random_key(rng, *key_format) for key_format in key_formats * 15]
    words = [re.sub(r"\W", "", generate_text(rng, 6)) for _ in range(100)]
    words += [word.lower() for word in words] + [
        "0" * 30 + "F",
        "/usr/local/share/documentation",
    ]
    texts = [
        f"{generate_text(rng, 60)} {string} {generate_text(rng, 9)}"
        for string in keys + words
    ]
    docs = documents(spark, texts)

    spans = docs.select(
        "text", inline(secret_spans(col("text"), calibrate_thresholds(docs)))
    ).collect()
    detected = {row.text[row.start : row.end] for row in spans if row.kind == "random"}
    assert len(detected & set(keys)) >= 0.95 * len(keys)
    assert len(detected & set(words)) <= 0.05 * len(detected)


def test_detects_rare_keys_among_many_slugs(spark):
    rng = random.Random(2)
    keys = [random_key(rng, "base64url", 63) + "_" for _ in range(5)]
    slugs = [
        f"{re.sub(r'\W+', '-', generate_text(rng, 16))}{n}" for n in range(100_000)
    ]
    texts = [" ".join([generate_text(rng, 60), *slugs[n::200]]) for n in range(200)]
    thresholds = calibrate_thresholds(documents(spark, texts + keys))

    assert [find_secrets(key, thresholds) for key in keys] == [[("random", 0, 64)]] * 5
    assert find_secrets(texts[0], thresholds) == []


def test_report_includes_counts_digest_and_spans(spark):
    text = "😀 token: " + "ab12" * 6 + " AKIA" + "Q" * 16 + " secret=abc"
    report = span_report(
        documents(spark, [text, None]), secret_spans(col("text"), {}), BASE_KINDS
    )
    expected_spans = format_spans(find_secrets_with_regex(text), BASE_KINDS)
    assert list(map(tuple, sorted(report.collect()))) == [
        (0, 1, 1, 1, sha256(expected_spans.encode()).hexdigest(), expected_spans),
        (1, 0, 0, 0, sha256().hexdigest(), ""),
    ]
    redacted = redact_secrets(documents(spark, [text]), {}).first()
    assert (redacted.text, redacted.n_chars) == ("😀 [ASSIGN] [ACCESS] secret=abc", 30)


def test_edge_case_rows_and_empty_tables_are_unchanged(spark):
    for docs in (make_edge_case_documents(spark), documents(spark, [])):
        assert_same_rows(redact_secrets(docs, calibrate_thresholds(docs)), docs)
