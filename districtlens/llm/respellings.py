"""Alternative spellings for words that look obfuscated.

The subsequence kernel tolerates one or two inserted characters, but not padding between every
letter, so such words are also scored with the padding removed.
"""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np

from districtlens.llm.text import DIGIT, LINE_BREAK, SPACE, WordBatch

# Maps digits to the letters they resemble.
_LEETSPEAK_TABLE = str.maketrans("013457", "oieast")

_DIGITS = re.compile(r"\d+")
_REPEATED_CHARACTER = re.compile(r"(.)\1+")
_ELONGATED_WORD = re.compile(r"(.)\1\1|(.)\2(.)\3(.)\4")
_INTERLEAVED_FILLER = re.compile(r".(.).(?:\1.){2,}\1?")


def generate_respellings(
    words: WordBatch, gaps: np.ndarray
) -> tuple[np.ndarray, list[str]]:
    """Return the starting word index and the text of each alternative spelling."""
    respellings = list(chain(_join_split_words(words, gaps), _strip_padding(words)))
    return np.array([index for index, _ in respellings], int), [
        spelling for _, spelling in respellings
    ]


def _join_split_words(words: WordBatch, gaps: np.ndarray) -> Iterator[tuple[int, str]]:
    """Rejoin words that may have been split, as in "w.o.r.d", "wo*rd" or "w o r d"."""
    is_single_char = words.ends - words.starts == 1
    joins_next = ((gaps & SPACE) == 0) | (is_single_char & np.roll(is_single_char, -1))
    boundaries = np.flatnonzero(
        np.diff(joins_next & ((gaps & LINE_BREAK) == 0), prepend=False)
    )
    return (
        (first, "".join(words.spelled(first, last + 1)))
        for first, last in zip(boundaries[::2], boundaries[1::2])
    )


def _strip_padding(words: WordBatch) -> Iterator[tuple[int, str]]:
    """Undo padding and leetspeak, as in "wooord", "wwoorrdd", "wxoxrxd", "wo7rd" or "w0rd"."""
    for index in _find_padding_candidates(words):
        word = words.spelled(index, index + 1)[0].lower()
        if _ELONGATED_WORD.search(word):
            yield index, _REPEATED_CHARACTER.sub(r"\1", word)
        if _INTERLEAVED_FILLER.fullmatch(word):
            yield index, word[::2]
        if (letters := _DIGITS.sub("", word)) not in ("", word):
            yield index, letters
            yield index, word.translate(_LEETSPEAK_TABLE)


def _find_padding_candidates(words: WordBatch) -> np.ndarray:
    """Return the indices of all words `_strip_padding` can respell, with few false positives."""
    letters, classes = words.folded, words.classes
    repeats_at_1 = letters == np.roll(letters, -1)
    repeats_at_2 = letters == np.roll(letters, -2)
    is_candidate = repeats_at_1 & (
        repeats_at_2 | np.roll(repeats_at_1, -2) & np.roll(repeats_at_1, -4)
    )
    is_candidate |= repeats_at_2 & np.roll(repeats_at_2, -2)
    is_candidate |= (classes == DIGIT) & (
        (np.roll(classes, 1) > DIGIT) | (np.roll(classes, -1) > DIGIT)
    )
    offsets = np.flatnonzero(is_candidate & (classes >= DIGIT))
    return np.unique(np.searchsorted(words.starts, offsets, side="right") - 1)
