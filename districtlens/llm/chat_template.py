r"""The ChatML template as column expressions: `<|im_start|>role\ntext<|im_end|>\n` for each turn.

Escaping prevents text from injecting a turn. Every control token starts with `<|`, so an extra
backslash is inserted wherever `<` and `|` are separated by zero or more backslashes. Parsing
removes it again.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
)

from districtlens.operators.fields import unique_column_name

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# A role must stay on one line. Percent signs are escaped first and unescaped last.
_ROLE_ESCAPES = (("%", "%25"), ("\n", "%0A"))


def format_chats(
    chats: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Add `formatted` (the rendered turns) and `loss_mask` (the text spans of `trained_roles`).

    Spans (start, end) are code point offsets with an exclusive end. Null roles, texts and turn
    arrays are treated as empty.
    """

    def build_segment(turn: Column) -> Column:
        role = _escape(turn["role"])
        for raw, escaped in _ROLE_ESCAPES:
            role = replace(role, lit(raw), lit(escaped))
        return struct(
            concat(lit(TURN_START), role, lit("\n")).alias("head"),
            _escape(turn["text"]).alias("body"),
            turn["role"].isin(*trained_roles).alias("trained"),
        )

    def add_span(acc: Column, segment: Column) -> Column:
        start = acc["length"] + length(segment["head"])
        end = start + length(segment["body"])
        updated_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        return struct(
            (end + len(TURN_END) + 1).alias("length"),
            when(segment["trained"], updated_spans)
            .otherwise(acc["spans"])
            .alias("spans"),
        )

    segments_col = unique_column_name(chats, "pieces")
    chats = chats.withColumn(
        segments_col, coalesce(transform("turns", build_segment), array())
    )
    rendered = transform(
        segments_col, lambda s: concat(s["head"], s["body"], lit(TURN_END + "\n"))
    )
    initial_acc = struct(lit(0), array()).cast(
        "struct<length: long, spans: array<struct<start: long, end: long>>>"
    )
    mask = aggregate(segments_col, initial_acc, add_span)["spans"]
    return chats.withColumns(
        {"formatted": array_join(rendered, ""), "loss_mask": mask}
    ).drop(segments_col)


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted chat back into its exact original turns (role, text)."""

    def parse_turn(rendered: Column) -> Column:
        parts = split(rendered, "\n", 2)
        role = _unescape(parts[0].substr(lit(len(TURN_START) + 1), length(parts[0])))
        for raw, escaped in reversed(_ROLE_ESCAPES):
            role = replace(role, lit(escaped), lit(raw))
        return struct(role.alias("role"), _unescape(parts[1]).alias("text"))

    return transform(
        array_remove(split(formatted, rf"\Q{TURN_END}\E\n"), ""), parse_turn
    )


def extract_trained_texts(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""
    return transform(
        loss_mask,
        lambda span: _unescape(
            formatted.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _escape(text: Column) -> Column:
    return regexp_replace(coalesce(text, lit("")), r"<(\\*+)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")
