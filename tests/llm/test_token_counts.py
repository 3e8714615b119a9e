"""Tests for token attribution against offsets from a reference tokenizer with the same vocabulary."""

import os
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from districtlens.llm.token_counts import (
    ATTRIBUTION_RULES,
    SECTION_TYPE,
    Vocabulary,
    count_tokens,
    join_fields,
)
from tests.llm.corpus import documents, make_edge_case_documents

TEXTS = [
    "Tokenization isn't trivial.  It splits 12345 numbers!\n\n\tAnd <|endoftext|> too. ",
    "naïve 😀😀 café. 你好，世界。 Ende",
    "",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def token_spans():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens = True

    def get_spans(text):
        byte_to_char_index = [
            n for n, character in enumerate(text) for _ in character.encode()
        ]
        spans, offset = [], 0
        for token in tokenizer.encode(text, add_special_tokens=False).tokens:
            spans.append(
                (
                    byte_to_char_index[offset],
                    byte_to_char_index[offset + len(token) - 1] + 1,
                )
            )
            offset += len(token)
        return spans

    return get_spans


def share(rule, token_span, section_span):
    in_section = [
        section_span[0] <= position < section_span[1] for position in range(*token_span)
    ]
    index_by_rule = {"first": 0, "last": -1, "middle": len(in_section) // 2}
    return (
        in_section[index_by_rule[rule]]
        if rule in index_by_rule
        else sum(in_section) / len(in_section)
    )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attributes_tokens_to_arbitrary_sections(spark, vocabulary, token_spans, rule):
    rng = random.Random(1)
    rows = [
        (
            text,
            [("s", *sorted(rng.choices(range(len(text) + 1), k=2))) for _ in range(60)],
        )
        for text in TEXTS
    ]
    docs = spark.createDataFrame(
        rows, f"text string, sections array<{SECTION_TYPE}>"
    ).coalesce(1)
    for row in count_tokens(docs, vocabulary, col("sections"), rule).collect():
        tokens = token_spans(row.text)
        assert row.n_tokens == len(tokens) and len(row.sections) == 60
        for _, start, end, count, n_crossing in row.sections:
            assert count == pytest.approx(
                sum(share(rule, token, (start, end)) for token in tokens)
            )
            assert n_crossing == (start < end) * sum(
                a < start < b or a < end < b for a, b in tokens
            )


@pytest.mark.parametrize("rule", ["middle", "proportional"])
def test_sentence_counts_sum_to_document_total(spark, vocabulary, token_spans, rule):
    docs = make_edge_case_documents(spark).unionByName(
        documents(spark, TEXTS), allowMissingColumns=True
    )
    counts_df = count_tokens(docs, vocabulary, rule=rule)
    assert counts_df.columns == [*docs.columns, "n_tokens", "sections"]
    for row in counts_df.collect():
        text = row.text or ""
        assert (
            "".join(text[section.start : section.end] for section in row.sections)
            == text
        )
        assert sum(section.tokens for section in row.sections) == pytest.approx(
            row.n_tokens
        )
        assert row.n_tokens == len(token_spans(text))


def test_encodes_very_long_character_runs(spark, vocabulary, token_spans):
    texts = [" " * 1_100_000 + "a", "\n" * 1_100_000, "ab" * 100_000]
    counts_df = count_tokens(documents(spark, texts), vocabulary).select(
        "doc_id", "n_tokens"
    )
    assert [n for _, n in sorted(counts_df.collect())] == [
        len(token_spans(text)) for text in texts
    ]


def test_token_spanning_two_fields_follows_attribution_rule(spark, vocabulary):
    records = spark.sql("SELECT 'Hello' AS title, NULL AS note, 'world' AS text")
    docs = join_fields(records, ["note", "title", "text"], separator=" ")
    for rule, expected in {"first": [1, 1, 0], "last": [0, 1, 1]}.items():
        row = count_tokens(docs, vocabulary, col("sections"), rule).first()
        assert row.text == " Hello world"
        assert [section.name for section in row.sections] == ["note", "title", "text"]
        assert [section.tokens for section in row.sections] == expected


def test_clips_invalid_sections_and_handles_empty_tables(spark, vocabulary):
    invalid_sections = [
        ("all", None, None),
        None,
        ("wide", -5, 99),
        ("backwards", 2, 1),
    ]
    rows = [("a b", invalid_sections), ("a", None)]
    docs = spark.createDataFrame(rows, f"text string, parts array<{SECTION_TYPE}>")
    counts_df = count_tokens(docs, vocabulary, col("parts")).select("sections.tokens")
    assert sorted(row.tokens for row in counts_df.collect()) == [[], [2, 2, 2, 0]]
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()
