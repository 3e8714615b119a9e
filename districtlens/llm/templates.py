"""Normalize texts into templates by replacing numbers, names and units with typed placeholders.

"Ann walks 3.5 miles" and "Li Wei walks twelve kilometres" both become "NAME walks NUMBER UNIT".
Matching ignores case and punctuation. Names are detected by capitalization, so each text is also
tokenized verbatim, without placeholders, to catch duplicates whose case was changed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from districtlens.kernels.arrays import counts_to_offsets, expand_ranges
from districtlens.llm.text import (
    DIGIT,
    LINE_BREAK,
    LOWER,
    SPACE,
    UPPER,
    WordBatch,
    WordSplitter,
    mix64,
)

WORD, NUMBER, NAME, UNIT = range(4)

# Spelled-out English numbers.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)

# Units of length, mass, volume, time, currency and more. Plurals ending in "s" also match.
UNITS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches
    foot feet yard mile milligram gram kilogram ounce pound ton tonne milliliter millilitre liter
    litre cup pint quart gallon second minute hour day week month year cent dollar euro yen rupee
    percent degree acre hectare watt volt joule newton""".split()

# Abbreviations treated as units only when they directly follow a number.
UNIT_SYMBOLS = (
    "mm cm m km ft yd mi mg g kg oz lb lbs ml l s sec min h hr hrs mph kph".split()
)

# English words that are often capitalized at the start of a sentence but are not names.
SENTENCE_STARTERS = """a after an and as at before but by calculate compute each every find for from given he
    her his how i if in is it its let of on she so suppose that the their then there these they this
    to we what when where which while who why with you""".split()

WINDOWS_TYPE = """array<struct<
    key: long, templated: boolean, place: int, width: int, n_tokens: int, start: long, end: long,
    slots: array<struct<place: int, kind: tinyint, value: long>>>>"""

_SIEVE_SIZE = 1 << 16
_OPENER, _SYMBOL = UNIT + 1, UNIT + 2


@dataclass(frozen=True)
class TokenBatch:
    """One tokenization of a batch of texts. A placeholder's value is a hash of what it replaced."""

    kinds: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray


# Takes a window width and, for each window of that width, its key, its placeholder count and the
# token count of its text. Returns the indices of the windows to keep.
WindowFilter = Callable[[int, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class TemplateTokenizer:
    """Extracts hashed sliding windows from the verbatim and templated tokenizations of texts."""

    def __init__(self):
        self._split = WordSplitter()
        lexicon = (
            {word: (_OPENER, word) for word in SENTENCE_STARTERS}
            | {word: (_SYMBOL, word) for word in UNIT_SYMBOLS}
            | {word + suffix: (UNIT, word) for word in UNITS for suffix in ("", "s")}
            | {word: (NUMBER, word) for word in NUMBER_WORDS}
        )
        kinds, stems = zip(*lexicon.values())
        hashes = self._split(list(lexicon)).hashes
        order = np.argsort(hashes)
        self._listed = hashes[order]
        self._kinds = np.array(kinds, np.int8)[order]
        self._stems = self._split(list(stems)).hashes[order]
        self._sieve = np.zeros(_SIEVE_SIZE, bool)
        self._sieve[hashes % _SIEVE_SIZE] = True

    def windows(
        self, texts: list[str], widths: Sequence[int], window_filter: WindowFilter
    ) -> pa.ListArray:
        """Return each text's windows of the given widths that pass the filter, as WINDOWS_TYPE."""
        words = self._split(texts)
        word_kinds = np.full(len(words), WORD, np.int8)
        verbatim = TokenBatch(
            word_kinds, words.hashes, words.starts, words.ends, words.text
        )
        text_idx_arrays, window_arrays = zip(
            *(
                self._cut(words, tokens, templated, width, window_filter)
                for templated, tokens in (
                    (False, verbatim),
                    (True, self.canonical(words)),
                )
                for width in widths
            )
        )
        text_idx = np.concatenate(text_idx_arrays)
        offsets = counts_to_offsets(np.bincount(text_idx, minlength=len(texts))).astype(
            np.int32
        )
        sorted_windows = pa.concat_arrays(window_arrays).take(
            np.argsort(text_idx, kind="stable")
        )
        return pa.ListArray.from_arrays(offsets, sorted_windows)

    def canonical(self, words: WordBatch) -> TokenBatch:
        """Tokenize with placeholders, merging each multi-word name or number into one token."""
        kinds = np.full(len(words), WORD, np.int8)
        values = words.hashes.copy()
        first_char_class = words.classes[words.starts]
        kinds[
            (first_char_class == UPPER) & (words.classes[words.starts + 1] == LOWER)
        ] = NAME
        kinds[first_char_class == DIGIT] = NUMBER

        candidates = np.flatnonzero(
            self._sieve[values.view(np.int64) & (_SIEVE_SIZE - 1)]
        )
        lexicon_idx = np.searchsorted(self._listed[:-1], values[candidates])
        in_lexicon = self._listed[lexicon_idx] == values[candidates]
        kinds[candidates[in_lexicon]] = self._kinds[lexicon_idx[in_lexicon]]
        values[candidates[in_lexicon]] = self._stems[lexicon_idx[in_lexicon]]

        gap_before = np.roll(words.gaps(), 1)
        kinds[
            (kinds == _SYMBOL) & (np.roll(kinds, 1) == NUMBER) & (gap_before == SPACE)
        ] = UNIT
        kinds[kinds > UNIT] = WORD
        no_whitespace = (gap_before & (SPACE | LINE_BREAK)) == 0
        in_number = (kinds == NUMBER) & (
            no_whitespace | ((gap_before == SPACE) & (first_char_class != DIGIT))
        )
        in_name = (kinds == NAME) & (gap_before == SPACE)
        is_token_start = ~((kinds == np.roll(kinds, 1)) & (in_number | in_name))

        merged_values = values[is_token_start]
        continuations = np.flatnonzero(~is_token_start)
        np.add.at(
            merged_values,
            continuations - np.arange(1, len(continuations) + 1),
            mix64(values[continuations]),
        )
        ends = words.ends[np.roll(is_token_start, -1)]
        return TokenBatch(
            kinds[is_token_start],
            merged_values,
            words.starts[is_token_start],
            ends,
            words.text[is_token_start],
        )

    def _cut(
        self,
        words: WordBatch,
        tokens: TokenBatch,
        templated: bool,
        width: int,
        window_filter: WindowFilter,
    ) -> tuple[np.ndarray, pa.StructArray]:
        """Return the text indices and filtered windows for one tokenization and width."""
        is_slot = tokens.kinds != WORD
        token_ids = np.where(is_slot, tokens.kinds.astype(np.uint64), tokens.values)
        text_offsets = np.searchsorted(tokens.text, np.arange(len(words.text_starts)))
        n_tokens = np.diff(text_offsets)
        slot_offsets = counts_to_offsets(is_slot)

        starts = np.arange(max(0, len(token_ids) - width + 1))
        keys = self._split.hash_ranges(
            token_ids + np.uint64(templated), starts, starts + width
        )
        n_slots = slot_offsets[width:] - slot_offsets[: len(starts)]
        starts = window_filter(
            width, keys, n_slots, n_tokens[tokens.text[: len(starts)]]
        )
        starts = starts[tokens.text[starts] == tokens.text[starts + width - 1]]
        text_idx = tokens.text[starts]

        window_idx, slot_idx = expand_ranges(slot_offsets[starts], n_slots[starts])
        slot_idx = np.flatnonzero(is_slot)[slot_idx]
        slots = _to_struct_array(
            place=slot_idx - text_offsets[text_idx[window_idx]],
            kind=tokens.kinds[slot_idx],
            value=tokens.values[slot_idx].view(np.int64),
        )
        return text_idx, _to_struct_array(
            key=keys[starts].view(np.int64),
            templated=np.full(len(starts), templated),
            place=starts - text_offsets[text_idx],
            width=np.full(len(starts), width),
            n_tokens=n_tokens[text_idx],
            start=tokens.starts[starts] - words.text_starts[text_idx],
            end=tokens.ends[starts + width - 1] - words.text_starts[text_idx],
            slots=pa.ListArray.from_arrays(
                counts_to_offsets(n_slots[starts]).astype(np.int32), slots
            ),
        )


def _to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
