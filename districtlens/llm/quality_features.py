"""Document features that separate prose from low-quality text in any space-delimited language."""

import numpy as np

from districtlens.llm.text import (
    DIGIT,
    LINE_BREAK,
    LOWER,
    PUNCTUATION,
    SPACE,
    STOP,
    SYMBOL,
    UPPER,
    WordSplitter,
)

_CHARACTER_CLASSES = (SPACE, LINE_BREAK, STOP, PUNCTUATION, SYMBOL, DIGIT, UPPER, LOWER)
_TEXT_SHIFT = 44


def text_features(splitter: WordSplitter, texts: list[str]) -> np.ndarray:
    """Return a feature row per text: length, character class ratios, word shape and repetition."""
    words = splitter(texts)
    n_chars = np.diff(words.text_starts)
    n_words = np.bincount(words.text, minlength=len(texts))

    def mean_per_word(
        values: np.ndarray, text_ids: np.ndarray = words.text
    ) -> np.ndarray:
        return np.bincount(text_ids, values, len(texts)) / np.maximum(n_words, 1)

    def count_hashes(
        hashes: np.ndarray, text_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and the text index of each distinct (text, hash) pair."""
        keys = (hashes >> (64 - _TEXT_SHIFT)).view(np.int64) | text_ids << _TEXT_SHIFT
        keys, counts = np.unique(keys, return_counts=True)
        return counts, keys >> _TEXT_SHIFT

    def duplicate_fraction(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return, per text, the fraction of the given word ranges that repeat an earlier one."""
        counts, text_ids = count_hashes(
            splitter.hash_ranges(words.hashes, starts, ends), words.text[starts]
        )
        total = np.bincount(text_ids, counts, len(texts))
        return np.bincount(text_ids, counts - 1, len(texts)) / np.maximum(total, 1)

    lengths = words.ends - words.starts
    gaps = words.gaps()
    term_counts, term_text_ids = count_hashes(words.hashes, words.text)
    trigram_starts = np.flatnonzero(words.text[:-2] == words.text[2:])
    line_ends = np.flatnonzero(gaps & LINE_BREAK) + 1
    repeats_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        words.text[1:] == words.text[:-1]
    )
    class_counts = (
        np.add.reduceat(
            words.classes == char_class, words.text_starts[:-1], dtype=np.int32
        )
        for char_class in _CHARACTER_CLASSES
    )
    return np.column_stack(
        [
            np.log1p(n_words),
            *(counts / n_chars for counts in class_counts),
            mean_per_word(lengths),
            mean_per_word(lengths <= 3),
            mean_per_word(lengths >= 15),
            mean_per_word(words.classes[words.starts] == UPPER),
            mean_per_word((gaps & STOP) > 0),
            mean_per_word((gaps & SYMBOL) > 0),
            mean_per_word((gaps & (LINE_BREAK | STOP)) == LINE_BREAK),
            mean_per_word(repeats_previous, words.text[1:]),
            mean_per_word(term_counts - 1, term_text_ids),
            mean_per_word(term_counts == 1, term_text_ids),
            mean_per_word(term_counts * (term_counts - 1), term_text_ids)
            / np.maximum(n_words - 1, 1),
            duplicate_fraction(trigram_starts, trigram_starts + 3),
            duplicate_fraction(np.append(0, line_ends)[:-1], line_ends),
        ]
    )
