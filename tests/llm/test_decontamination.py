"""Test benchmark decontamination. All questions are synthetic."""

import random

from districtlens.llm import decontamination
from districtlens.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from tests.llm.corpus import (
    assert_same_rows,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support.tables import assert_rows_equal

QUESTION_TEMPLATE = (
    "{a} walks {x} {u} with {b} and then {y} {u} alone, while {c} rests {z} hours. "
    "How far did {d} walk beyond {e}?"
)
TEMPLATE_VALUES = dict(
    a="Ann", b="Bob", c="Bob", d="Ann", e="Bob", x=3, y=8, z=2, u="miles"
)
ALTERNATE_VALUES = dict(
    a="Li Wei", b="Sam", c="Sam", d="Li Wei", e="Sam", x="1,250.5", y="twenty one", z=6
)


def make_benchmark_df(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_detects_question_variants_only_with_consistent_substitutions(
    spark, either_size
):
    original = QUESTION_TEMPLATE.format(**TEMPLATE_VALUES)
    consistent_variant = QUESTION_TEMPLATE.format(**ALTERNATE_VALUES, u="km")
    inconsistent_variant = QUESTION_TEMPLATE.format(
        **ALTERNATE_VALUES | dict(c="Tom", d="Eve", e="Uma"), u="km"
    )
    copies = [original, original.upper(), original.title()]
    texts = [f"😀 intro: {consistent_variant} the end", inconsistent_variant, *copies]
    docs_df = documents(spark, texts)
    benchmark_df = make_benchmark_df(spark, original)

    leaks_df = find_leaks(docs_df, benchmark_df).drop(
        "item_id", "matched_tokens", "consistency"
    )
    verbatim_matches = [(n, 0, len(original) - 1, 1.0, 0) for n in (2, 3, 4)]
    assert_rows_equal(
        leaks_df, [(0, 9, 8 + len(consistent_variant), 1.0, 10), *verbatim_matches]
    )
    lenient_leaks_df = find_leaks(
        docs_df, benchmark_df, LeakRule(consistency=0)
    ).filter("doc_id = 1")
    assert_rows_equal(
        lenient_leaks_df.select("coverage", "consistency"), [(1.0, 1 - 3 / 11)]
    )


def test_parallel_clauses_align_with_corresponding_clauses(spark):
    template = "{} has {} apples, {} has {} apples, {} has {} apples. "
    template += "How many apples do they have in all?"
    texts = [
        template.format("Ann", 4, "Bob", 6, "Sam", 9),
        template.format("Eve", 4, "Tom", 6, "Uma", 9),
        template.format("Eve", 4, "Eve", 6, "Eve", 9),
    ]
    benchmark_df = make_benchmark_df(
        spark, template.format("Ann", 3, "Bob", 5, "Sam", 7)
    )
    leaks_df = find_leaks(documents(spark, texts), benchmark_df).drop("item_id")
    end = len(texts[0]) - 1
    assert_rows_equal(
        leaks_df, [(0, 0, end, 20, 1.0, 3, 1.0), (1, 0, end, 20, 1.0, 6, 1.0)]
    )


def test_parallel_clauses_count_once_despite_insertions_and_adjacent_copies(spark):
    def make_question_clauses(names, start):
        clauses = [f"{name} has {n} apples," for n, name in enumerate(names, start)]
        return [*clauses, f"so do {names[0]} and {names[1]} have most?"]

    item = make_question_clauses(["Ann", "Bob", "Sam", "Kim", "Joe", "Liz"], 1)
    variant = make_question_clauses(["Eve", "Tom", "Uma", "Ida", "Max", "Ned"], 11)
    texts = [[*variant[:n], "and", *variant[n:]] for n in (2, 4)]
    texts += [make_question_clauses(["Eve"] * 6, 21) + variant, variant[:3]]
    docs_df = documents(spark, [*map(" ".join, texts)])
    benchmark_df = make_benchmark_df(spark, " ".join(item))
    leaks_df = find_leaks(docs_df, benchmark_df).select(
        "doc_id", "coverage", "consistency"
    )
    assert_rows_equal(leaks_df, [(n, 1.0, 1.0) for n in range(3)])


def test_detects_placeholder_heavy_questions_but_not_number_lists(spark, either_size):
    def join_numbers(numbers):
        return ", ".join(map(str, numbers))

    items = [
        "Tom ran 5 miles, Ann 3 miles and Bob 8 miles. Who ran farthest?",
        "What is the mean of 3, 7, 9, 12, 15, 20, 22, 31?",
        "Tom: 5 miles, Ann: 3 miles, Bob: 8 miles?",
        "3 feet 2 inches in meters?",
        f"What is the largest of {join_numbers(range(30))}?",
    ]
    variants = [
        "Eve ran 2 km, Sam 9 km and Uma 4 km. Who ran farthest?",
        "What is the mean of 4, 8, 10, 13, 16, 21, 25, 40?",
        "Eve: 2 km, Sam: 9 km, Uma: 4 km?",
        "7 pounds 9 ounces in grams?",
        f"What is the largest of {join_numbers(range(50, 80))}?",
    ]
    number_list = join_numbers(range(100, 400))
    clean_texts = [
        number_list,
        f"What is the largest of 2 towns? {generate_text(random.Random(5), 60)} {number_list}",
    ]
    docs_df = documents(spark, variants + clean_texts)
    benchmark_df = make_benchmark_df(spark, *items)
    leaks_df = find_leaks(docs_df, benchmark_df).select(
        "doc_id", "item_id", "coverage", "consistency"
    )
    assert_rows_equal(leaks_df, [(n, n, 1.0, 1.0) for n in range(5)])
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df), docs_df.filter("doc_id >= 5")
    )


def test_detects_passages_at_any_offset_but_not_incidental_overlaps(spark):
    rng = random.Random(4)
    items = [
        generate_text(rng, 40),
        generate_text(rng, 16),
        "what is the airspeed",
        "too short",
        "",
        None,
    ]
    words = items[0].split()
    fragments = [" ".join(words[n : n + 7]) for n in (0, 10, 20)]
    texts = [
        f"{generate_text(rng, 50_000)} {items[0]}",
        " ".join([*words[:10], "indeed", *words[10:20], *words[22:30]]),
        f"{items[1]}\n{generate_text(rng, 30)} What is the airspeed? {items[1]}",
        f" {generate_text(rng, 90)} ".join(fragments),
        " ".join(words[:8]),
        " ".join(words[8:16]),
        "too short",
    ]
    docs_df = documents(spark, texts).coalesce(1)
    benchmark_df = make_benchmark_df(spark, *items)
    leaks_df = find_leaks(docs_df, benchmark_df.union(benchmark_df))
    expected = [(0, 0, 40), (1, 0, 28), (2, 1, 16), (2, 2, 4)]
    assert_rows_equal(leaks_df.select("doc_id", "item_id", "matched_tokens"), expected)
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df), docs_df.filter("doc_id > 2")
    )


def test_short_boilerplate_counts_towards_match_but_is_not_a_leak_alone(
    spark, monkeypatch, either_size
):
    rng = random.Random(12)
    phrase = "which of the following is the best answer"
    instruction = generate_text(rng, 14).lower()
    items = [
        f"{prefix} {generate_text(rng, 20).lower()}"
        for prefix in [phrase, instruction] * 20
    ]
    at_threshold, below_threshold = (
        " ".join(items[4].split()[:n_words]) for n_words in (13, 12)
    )
    texts = [
        items[0],
        at_threshold,
        instruction,
        below_threshold,
        *[f"{phrase} {generate_text(rng, 9)}"] * 30,
    ]
    docs_df = documents(spark, texts)
    benchmark_df = make_benchmark_df(spark, *items)

    leaks_df = find_leaks(docs_df, benchmark_df)
    expected = [
        (0, 0, 28),
        (1, 4, 13),
        *((2, item_id, 14) for item_id in range(1, 40, 2)),
    ]
    assert_rows_equal(leaks_df.select("doc_id", "item_id", "matched_tokens"), expected)
    monkeypatch.setattr(decontamination, "STOCK_USES", len(items))
    assert_same_rows(leaks_df, find_leaks(docs_df, benchmark_df))


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    docs_df = make_edge_case_documents(spark)
    is_leak = "coalesce(n_chars IN (1, 5), false)"
    benchmark_df = docs_df.filter(is_leak).selectExpr("doc_id AS item_id", "text")
    assert_rows_equal(
        find_leaks(docs_df, benchmark_df).select("doc_id", "item_id"),
        [(None,) * 2, (9004,) * 2],
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df), docs_df.filter(f"NOT {is_leak}")
    )


def test_empty_tables(spark):
    docs_df = documents(spark, ["one two three four five six"])
    assert_same_rows(drop_contaminated(docs_df, make_benchmark_df(spark)), docs_df)
    assert find_leaks(
        documents(spark, []), make_benchmark_df(spark, QUESTION_TEMPLATE)
    ).isEmpty()
