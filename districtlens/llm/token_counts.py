"""Count tokens per document section from a single encoding of the full text.

Encoding each section separately yields different tokens from those the model will see, and counts
that do not sum to the document total. Instead, each token is mapped to its character interval and
merge-joined to the section intervals within the task, so tokens are never shuffled. An attribution
rule assigns tokens that cross a section boundary:

first, last    to the section containing the token's first or last character
middle         to the section containing its middle character (the later one if there are two)
proportional   to each section in proportion to its share of the token's characters
"""

import os
import re
from base64 import b64decode
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, lit, struct

from districtlens.kernels.arrays import list_lengths, counts_to_offsets
from districtlens.llm.frames import expand_struct
from districtlens.llm.text import Kernel, map_texts

ATTRIBUTION_RULES = ("first", "last", "middle", "proportional")

SECTION_TYPE = "struct<name: string, start: long, end: long>"

# A sentence includes its trailing whitespace.
SENTENCE_END = r"[.!?]\s+|\n\s*"

# The pattern that byte-level BPE uses to split a text before applying merges.
PRETOKENIZER_PATTERN = (
    r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_RESULT_TYPE = """struct<n_tokens: long, sections: array<struct<
    name: string, start: long, end: long, tokens: double, crossing: int>>>"""


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary: a base64 token and rank per line, plus the split pattern."""

    lines: bytes
    pattern: str = PRETOKENIZER_PATTERN

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.tiktoken", folder: str | None = None
    ) -> "Vocabulary":
        """Read a rank file from `folder` or TOKENIZER_DIR. Executors do not need the file."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())

    def ranks(self) -> dict[bytes, int]:
        """Return a mapping from token bytes to token id."""
        entries = map(bytes.split, filter(None, self.lines.splitlines()))
        return {b64decode(token): int(rank) for token, rank in entries}


def join_fields(
    records: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Add text (`fields` concatenated with `separator`) and sections (one named after each field).

    Each separator belongs to the preceding field's section. Null fields are treated as empty.
    """
    parts = [coalesce(records[field].cast("string"), lit("")) for field in fields]
    parts = [*(concat(part, lit(separator)) for part in parts[:-1]), parts[-1]]
    sections, start = [], lit(0)
    for field, part in zip(fields, parts):
        end = start + F.length(part)
        sections.append(struct(lit(field), start, end).cast(SECTION_TYPE))
        start = end
    return records.withColumns({"text": concat(*parts), "sections": array(*sections)})


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sections: Column | str = SENTENCE_END,
    rule: str = "middle",
) -> DataFrame:
    """Add n_tokens and sections, each with its name, start, end, token count and crossing count.

    `sections` is either an array of SECTION_TYPE with code point offsets, or a regex whose matches
    end unnamed sections. If the sections partition a text, their counts sum to n_tokens under every
    rule. Explicit sections may overlap or leave gaps; they are clipped to the text, and null bounds
    default to its start or end. A null or empty text has 0 tokens. Special token strings are
    encoded as ordinary text.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    boundary = re.compile(sections) if isinstance(sections, str) else None

    def make_kernel() -> Kernel:
        encoder = OffsetEncoder(vocabulary)
        if boundary:
            return lambda texts: _count_tokens_by_section(
                encoder, texts, _cut(texts, boundary), rule
            )
        return lambda texts, batch_sections: _count_tokens_by_section(
            encoder, texts, batch_sections, rule
        )

    extra_cols = [] if boundary else [sections.cast(f"array<{SECTION_TYPE}>")]
    return expand_struct(
        docs, map_texts(make_kernel, _RESULT_TYPE, col("text"), *extra_cols)
    )


class OffsetEncoder:
    """Encodes texts and maps each token to its character offsets."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = vocabulary.ranks()
        self._pattern = vocabulary.pattern
        self._build = partial(
            tiktoken.Encoding, "own", mergeable_ranks=ranks, special_tokens={}
        )
        self._encoding = self._build(pat_str=vocabulary.pattern)
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._sizes[list(ranks.values())] = list(map(len, ranks))

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's token count, and each token's start and end in the concatenated texts.

        A character split across several tokens is included in each token's range.
        """
        token_ids = list(map(self._encode, texts))
        byte_offsets = counts_to_offsets(self._sizes[np.concatenate(token_ids)])
        utf8_bytes = np.frombuffer("".join(texts).encode(), np.uint8)
        cumulative_chars = np.cumsum((utf8_bytes & 0xC0) != 0x80)
        counts = np.array(list(map(len, token_ids)))
        return (
            counts,
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
        )

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's pretokenizer fails on a run of a million spaces; the regex module does not.
            no_split_encoding = self._build(pat_str="(?s).+")
            encoded_pieces = map(
                no_split_encoding.encode_ordinary, regex.findall(self._pattern, text)
            )
            return np.fromiter(chain.from_iterable(encoded_pieces), np.uint32)


def _cut(texts: list[str], boundary: re.Pattern) -> pa.ListArray:
    starts, ends, counts = [], [], []
    for text in texts:
        split_points = sorted(
            {0, len(text), *map(re.Match.end, boundary.finditer(text))}
        )
        starts += split_points[:-1]
        ends += split_points[1:]
        counts.append(len(split_points) - 1)
    fields = [pa.nulls(len(starts), pa.string()), *np.array([starts, ends], np.int64)]
    sections = pa.StructArray.from_arrays(fields, names=["name", "start", "end"])
    return pa.ListArray.from_arrays(
        counts_to_offsets(counts).astype(np.int32), sections
    )


def _count_tokens_by_section(
    encoder: OffsetEncoder, texts: list[str], sections: pa.ListArray, rule: str
) -> pa.StructArray:
    n_tokens, token_starts, token_ends = encoder(texts)
    n_sections = list_lengths(sections)
    lengths = np.array(list(map(len, texts)))
    text_offset = np.repeat(counts_to_offsets(lengths)[:-1], n_sections)
    text_length = np.repeat(lengths, n_sections)
    name, start, end = sections.flatten().flatten()
    start = np.clip(start.fill_null(0).to_numpy(), 0, text_length)
    end = np.clip(end.fill_null(2**62).to_numpy(), start, text_length)

    n_before_start, split_at_start = _count_tokens_before_offsets(
        text_offset + start, token_starts, token_ends, rule
    )
    n_before_end, split_at_end = _count_tokens_before_offsets(
        text_offset + end, token_starts, token_ends, rule
    )
    n_crossing = (split_at_start >= 0) * 1 + (
        (split_at_end >= 0) & (split_at_end != split_at_start)
    )
    section_counts = pa.StructArray.from_arrays(
        [name, start, end, n_before_end - n_before_start, n_crossing * (end > start)],
        names=["name", "start", "end", "tokens", "crossing"],
    )
    sections_by_text = pa.ListArray.from_arrays(
        counts_to_offsets(n_sections).astype(np.int32), section_counts
    )
    return pa.StructArray.from_arrays(
        [n_tokens, sections_by_text], names=["n_tokens", "sections"]
    )


def _count_tokens_before_offsets(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count before each offset under `rule`, and the split token's index or -1."""
    n_complete = np.searchsorted(ends, offsets, side="right")
    start = np.append(starts, 2**62)[n_complete]
    end = np.append(ends, 2**62 + 1)[n_complete]
    chars_before = np.maximum(offsets - start, 0)
    length = end - start
    fraction = {
        "first": chars_before > 0,
        "last": chars_before >= length,
        "middle": 2 * chars_before > length,
        "proportional": chars_before / length,
    }[rule]
    return n_complete + fraction.astype(float), np.where(
        chars_before > 0, n_complete, -1
    )
