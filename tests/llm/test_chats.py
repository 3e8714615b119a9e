"""Test chat normalization and templating. All chat turns are synthetic."""

import json
import random

from pyspark.sql.functions import col, struct

from districtlens.llm.chat_layouts import (
    TURNS_TYPE,
    ChatLayout,
    SingleTurn,
    normalize_turns,
    collect_turns,
)
from districtlens.llm.chat_template import (
    TURN_END,
    TURN_START,
    format_chats,
    parse_turns,
    extract_trained_texts,
)
from tests.llm.corpus import with_conflicting_columns

EXPECTED_TURNS = [("user", "Add\n\n2+2"), ("assistant", "4")]
RECORDS_BY_FORMAT = {
    "messages": {
        "messages": [
            {
                "role": "user",
                "content": [{"text": "Add\n"}, {"image": "x"}, {"text": "\n2+2"}],
            },
            {"content": "4", "role": "assistant", "rating": 5},
        ]
    },
    "speakers": {
        "conversations": [
            {"from": "human", "value": "Add\n\n2+2"},
            {"from": "gpt", "value": "4"},
        ]
    },
    "parts": {
        "contents": [
            {"role": "user", "parts": [{"text": "Add\n\n2+2"}]},
            {"role": "model", "parts": [{"text": "4"}]},
        ]
    },
    "instruction": {
        "instruction": "Add",
        "input": "2+2",
        "output": "4",
        "system": None,
    },
    "prompt": {"prompt": "Add\n\n2+2", "completion": "4"},
    "question": {"context": "Add", "question": "2+2", "answer": 4},
}


def run_conversion(spark, texts, **options):
    records_df = spark.createDataFrame(enumerate(texts), "id int, record string")
    records_df = with_conflicting_columns(records_df)
    result_df = normalize_turns(records_df, **options)
    assert result_df.columns == [*records_df.columns, "fingerprint", "layout", "turns"]
    return result_df.orderBy("id").collect()


def test_all_layouts_normalize_to_same_turns(spark):
    rows = run_conversion(spark, map(json.dumps, RECORDS_BY_FORMAT.values()))
    assert [(row.layout, row.turns) for row in rows] == [
        (name, EXPECTED_TURNS) for name in RECORDS_BY_FORMAT
    ]
    assert len({row.fingerprint for row in rows}) == len(RECORDS_BY_FORMAT)


def test_fingerprint_depends_only_on_field_paths(spark):
    texts = [
        '{"a": {"b": [1]}, "c": "x"}',
        '{"c": null, "a": {"b": [2, 3]}}',
        '{"b": [1], "c": 1}',
    ]
    first, second, third = (row.fingerprint for row in run_conversion(spark, texts))
    assert first == second != third


def test_unrecognized_records_are_retained_and_custom_layouts_apply(spark):
    texts = ['{"q": {"body": "hi \\ud800"}}', "7", "{broken", "", None, "[" * 100_000]
    rows = run_conversion(spark, texts)
    assert [(row.layout, row.turns) for row in rows] == [(None, [])] * 6
    assert [row.fingerprint is None for row in rows] == [False] * 2 + [True] * 4
    forum_layout = ChatLayout("forum", {"q.body"}, [SingleTurn("user", ["q.body"])])
    assert run_conversion(spark, texts, layouts=[forum_layout])[0].turns == [
        ("user", "hi ?")
    ]


def test_turns_round_trip_without_delimiter_injection(spark):
    rng = random.Random(1)
    fragments = [
        TURN_START,
        TURN_END,
        "<",
        "|",
        "\\",
        "\n",
        "%0A",
        "%",
        "$1",
        "😀",
        "assistant",
        " ",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", generate_fuzz_text()]),
                generate_fuzz_text(),
            )
            for _ in range(rng.randrange(5))
        ]
        for _ in range(500)
    ]
    chats.append([("assistant", "<" + "\\" * 200_000 + "|")])
    result_df = format_chats(
        spark.createDataFrame(zip(chats), f"turns {TURNS_TYPE}")
    ).select(
        "*",
        parse_turns(col("formatted")).alias("read"),
        extract_trained_texts(col("formatted"), col("loss_mask")).alias("trained"),
    )
    for row in result_df.collect():
        assert row.read == row.turns
        assert row.trained == [text for role, text in row.turns if role == "assistant"]
        assert (
            row.formatted.count(TURN_START)
            == row.formatted.count(TURN_END)
            == len(row.turns)
        )


def test_collect_turns_sorts_and_splits_into_parts(spark):
    turns = [
        (None, "user", "last"),
        (5, "assistant", None),
        (1, None, "b"),
        (1, "user", "a"),
    ]
    rows = [(7, *turn) for turn in [*turns, turns[-1]]]
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn int, role string, text string"
    )
    parts_df = collect_turns(with_conflicting_columns(turns_df), turns_per_part=4)
    chats_df = format_chats(
        normalize_turns(parts_df.withColumn("record", struct("turns")))
    )
    expected_turns = [
        ("", "b"),
        ("user", "a"),
        ("user", "a"),
        ("assistant", ""),
        ("user", "last"),
    ]
    formatted = [row.formatted for row in chats_df.orderBy("part").collect()]
    assert len(formatted) == 3
    assert "".join(formatted) == "".join(
        f"{TURN_START}{r}\n{t}{TURN_END}\n" for r, t in expected_turns
    )


def test_nulls_and_empty_tables(spark):
    chats_df = spark.createDataFrame(
        [(None,), ([None, (None, None)],)], f"turns {TURNS_TYPE}"
    )
    formatted_df = format_chats(with_conflicting_columns(chats_df)).select(
        "formatted", "loss_mask"
    )
    assert sorted(formatted_df.collect()) == [
        ("", []),
        (f"{TURN_START}\n{TURN_END}\n" * 2, []),
    ]
    assert run_conversion(spark, []) == [] and format_chats(chats_df.limit(0)).isEmpty()
