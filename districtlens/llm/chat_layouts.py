"""Normalisation of chat records in many layouts to canonical turns, using schema fingerprinting.

A record's fingerprint is a hash of its nested field paths, such as `messages[].role`. The layout is
resolved for the first record with each fingerprint and cached for the rest. Layouts are
declarative: to support a new record format, specify the paths to its turns.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StringType
from xxhash import xxh64_hexdigest

from districtlens.llm.frames import expand_struct
from districtlens.llm.text import map_texts

TURNS_TYPE = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class SingleTurn:
    """One turn that joins the values at `paths` with blank lines. Skipped if all are missing."""

    role: str
    paths: Sequence[str]

    def turns(self, record: Any) -> Iterator[tuple[str, str]]:
        """Yield the turn's (role, text) if it is present in the record."""
        if texts := _extract_texts(record, self.paths):
            yield self.role, "\n\n".join(filter(None, texts))


@dataclass(frozen=True)
class TurnList:
    """One turn per list item. Paths are relative to the item, and missing values become empty."""

    items: str
    role: str
    paths: Sequence[str]
    aliases: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Any) -> Iterator[tuple[str, str]]:
        """Yield (role, text) for each item."""
        for item in _extract_values(record, self.items):
            role = "".join(_extract_texts(item, [self.role]))
            yield self.aliases.get(role, role), "".join(
                _extract_texts(item, self.paths)
            )


@dataclass(frozen=True)
class ChatLayout:
    """Describes how to extract turns from records that contain all the required paths."""

    name: str
    requires: set[str]
    parts: Sequence[SingleTurn | TurnList]


_SYSTEM_TURN = SingleTurn(
    "system", ["system", "system_prompt", "system_instruction.parts[].text"]
)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant", "model": "assistant"}

# Common layouts of public chat and instruction datasets. The first match is used.
LAYOUTS = (
    ChatLayout(
        "messages",
        {"messages[].role"},
        [_SYSTEM_TURN, TurnList("messages[]", "role", ["content", "content[].text"])],
    ),
    ChatLayout(
        "speakers",
        {"conversations[].from"},
        [_SYSTEM_TURN, TurnList("conversations[]", "from", ["value"], _ROLE_ALIASES)],
    ),
    ChatLayout(
        "parts",
        {"contents[].role"},
        [_SYSTEM_TURN, TurnList("contents[]", "role", ["parts[].text"], _ROLE_ALIASES)],
    ),
    ChatLayout("turns", {"turns[].role"}, [TurnList("turns[]", "role", ["text"])]),
    ChatLayout(
        "instruction",
        {"instruction"},
        [
            _SYSTEM_TURN,
            SingleTurn("user", ["instruction", "input", "context"]),
            SingleTurn("assistant", ["output", "response"]),
        ],
    ),
    ChatLayout(
        "prompt",
        {"prompt"},
        [
            _SYSTEM_TURN,
            SingleTurn("user", ["prompt"]),
            SingleTurn("assistant", ["completion", "response"]),
        ],
    ),
    ChatLayout(
        "question",
        {"question", "answer"},
        [
            _SYSTEM_TURN,
            SingleTurn("user", ["context", "question"]),
            SingleTurn("assistant", ["answer"]),
        ],
    ),
)


def normalize_turns(
    df: DataFrame, column: str = "record", layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Add fingerprint, layout and turns (role, text) from a column of JSON strings or structs.

    No rows are dropped. A record that matches no layout gets a null layout and no turns, so counting
    those rows by fingerprint shows which layouts are missing. Null records and invalid JSON also
    get a null fingerprint.
    """
    is_string = isinstance(df.schema[column].dataType, StringType)
    json_col = (
        df[column] if is_string else to_json(column, {"ignoreNullFields": "false"})
    )
    return_type = f"struct<fingerprint: string, layout: string, turns: {TURNS_TYPE}>"
    return expand_struct(
        df, map_texts(lambda: _TurnConverter(layouts), return_type, json_col)
    )


def collect_turns(df: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Aggregate per-turn rows (conv_id, turn, role, text) into (conv_id, part, turns).

    Long conversations are split into parts of `turns_per_part` turn numbers so that no task has to
    hold an entire one; formatted parts can be concatenated in order. Rows with duplicate turn
    numbers are all kept, ordered by role and text. Null turn numbers sort last. Null roles and texts
    become empty strings.
    """
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn")
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    df = df.select("conv_id", turn_number, struct(role, text).alias("said"))
    grouped = df.groupBy("conv_id", expr(f"turn div {turns_per_part} AS part"))
    return grouped.agg(
        sort_array(collect_list(struct("turn", "said")))["said"].alias("turns")
    )


class _TurnConverter:
    """Converts JSON records to turns, caching the layout for each fingerprint."""

    _MAX_REMEMBERED = 100_000

    def __init__(self, layouts: Sequence[ChatLayout]):
        self._layouts = layouts
        self._chosen: dict[str, ChatLayout | None] = {}

    def __call__(self, texts: list[str]) -> list[tuple]:
        if len(self._chosen) > self._MAX_REMEMBERED:
            self._chosen.clear()
        return list(map(self._convert, texts))

    def _convert(self, text: str) -> tuple:
        try:
            record = json.loads(text)
            paths = set(_iter_paths(record, ""))
        except (ValueError, RecursionError):
            return None, None, []
        fingerprint = xxh64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in self._chosen:
            matching_layouts = (
                layout for layout in self._layouts if layout.requires <= paths
            )
            self._chosen[fingerprint] = next(matching_layouts, None)
        if not (layout := self._chosen[fingerprint]):
            return fingerprint, None, []
        turns = [turn for part in layout.parts for turn in part.turns(record)]
        return fingerprint, layout.name, turns


def _iter_paths(value: Any, prefix: str) -> Iterator[str]:
    if isinstance(value, dict):
        for key, child in value.items():
            yield from _iter_paths(child, f"{prefix}.{key}" if prefix else key)
    elif isinstance(value, list):
        for child in value:
            yield from _iter_paths(child, f"{prefix}[]")
    else:
        yield prefix


def _extract_values(record: Any, path: str) -> list[Any]:
    values = [record]
    for segment in path.split("."):
        values = [
            value.get(segment.removesuffix("[]"))
            for value in values
            if isinstance(value, dict)
        ]
        if segment.endswith("[]"):
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
    return values


def _extract_texts(record: Any, paths: Sequence[str]) -> list[str]:
    """Return the strings and numbers at `paths` as text, replacing lone surrogates with `?`."""
    values = [value for path in paths for value in _extract_values(record, path)]
    return [
        (
            value.encode(errors="replace").decode()
            if isinstance(value, str)
            else json.dumps(value)
        )
        for value in values
        if isinstance(value, (str, int, float))
    ]
