"""Utilities for running NumPy kernels over whole texts in size-bounded batches."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from districtlens.kernels.arrays import batch_slices, expand_ranges

# Sized so that a batch's arrays fit in the CPU cache. Texts are never split to fit a batch.
BATCH_BYTES = 256 * 1024
_ROW_OVERHEAD_BYTES = 64

# Character class bit flags. LOWER includes letters from caseless scripts.
SPACE, LINE_BREAK, STOP, PUNCTUATION, SYMBOL, DIGIT, UPPER, LOWER = (
    1 << bit for bit in range(8)
)

_HASH_BASE = 0x9E3779B97F4A7C15

Kernel = Callable[..., list | np.ndarray | pa.Array]


def map_texts(
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    text: Column,
    *extra_cols: Column,
) -> Column:
    """Apply a kernel to batches of texts with an Arrow UDF, returning a `return_type` column.

    Each task calls `kernel_factory` once. The kernel takes a list of strings, followed by an Arrow
    array for each of `extra_cols`, and returns one value per string. Null texts are passed as
    empty strings, and invalid UTF-8 bytes as replacement characters.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            encoded, *extra_arrays = batch.flatten()
            for row_slice, texts in decode_batches(encoded):
                kernel = kernel or kernel_factory()
                result = kernel(texts, *(array[row_slice] for array in extra_arrays))
                is_arrow = isinstance(result, pa.Array)
                yield (
                    result.cast(arrow_type)
                    if is_arrow
                    else pa.array(result, arrow_type)
                )

    arguments = [
        column.alias(f"_{n}")
        for n, column in enumerate([encode_utf8(text), *extra_cols])
    ]
    return arrow_udf(apply_kernel, spark_type)(struct(*arguments))


def encode_utf8(text: Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text.cast("string"), lit("")).cast("binary")


def decode_batches(encoded: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Decode an `encode_utf8` column into (row slice, texts) batches of about BATCH_BYTES."""
    for row_slice in batch_slices(
        pc.binary_length(encoded).to_numpy() + _ROW_OVERHEAD_BYTES, BATCH_BYTES
    ):
        yield row_slice, [
            raw.decode(errors="replace") for raw in encoded[row_slice].to_pylist()
        ]


class RangeHasher:
    """Computes position-independent 64-bit polynomial hashes of array ranges."""

    def __init__(self):
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        if len(values) >= len(self._powers):
            size = len(values) + BATCH_BYTES
            self._powers = np.full(size, _HASH_BASE, np.uint64).cumprod()
            self._inverses = np.full(
                size, pow(_HASH_BASE, -1, 2**64), np.uint64
            ).cumprod()
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, self._powers[: len(values)], out=prefix_sums[1:])
        np.cumsum(prefix_sums, out=prefix_sums)
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on all input bits."""
    values = (values ^ (values >> 31)) * np.uint64(_HASH_BASE)
    return values ^ (values >> 29)


@dataclass(frozen=True)
class WordBatch:
    """The words (alphanumeric runs) in a batch of concatenated, newline-terminated texts."""

    joined: str
    text_starts: (
        np.ndarray
    )  # start offset of each text in `joined`, plus the final end offset
    folded: np.ndarray  # per character: lowercase code point
    classes: np.ndarray  # per character: class flag
    starts: np.ndarray  # per word, as are the fields below
    ends: np.ndarray
    text: np.ndarray  # index of the text containing the word
    hashes: np.ndarray  # hash of the lowercased word

    def __len__(self) -> int:
        return len(self.starts)

    def spelled(self, start: int, end: int) -> list[str]:
        """Return the words with indices in [start, end) as strings."""
        return [
            self.joined[a:b]
            for a, b in zip(self.starts[start:end], self.ends[start:end])
        ]

    def gaps(self) -> np.ndarray:
        """Return a bitmask of the character classes between each word and the next."""
        return np.bitwise_or.reduceat(self.classes, self.starts) & (DIGIT - 1)


class WordSplitter:
    """Vectorized word tokenizer. Words longer than `max_length` are split into chunks."""

    def __init__(self, max_length: int | None = None):
        self.max_length = max_length
        self.hash_ranges = RangeHasher()
        self._folded = np.arange(0x110000, dtype=np.uint32)
        characters = self._folded.view("U1")
        uppercase = np.flatnonzero(np.strings.isupper(characters))
        combining_marks = [
            point for point in range(0x300, 0x2000) if category(chr(point))[0] == "M"
        ]

        self._classes = np.full(len(characters), SYMBOL, np.uint8)
        for members, char_class in [
            (np.strings.isspace(characters), SPACE),
            (code_points("\n"), LINE_BREAK),
            (code_points(".!?…。！？"), STOP),
            (code_points(",;:'\"()-–—‘’“”«»¿¡、，"), PUNCTUATION),
            (np.strings.isdecimal(characters), DIGIT),
            (np.strings.isalpha(characters), LOWER),
            (combining_marks, LOWER),
            (uppercase, UPPER),
        ]:
            self._classes[members] = char_class
        self._folded[uppercase] = [ord(chr(point).lower()[0]) for point in uppercase]

    def __call__(self, texts: list[str]) -> WordBatch:
        joined = "\n".join([*texts, ""])
        points = code_points(joined).astype(np.intp)
        classes = self._classes.take(points)
        folded = self._folded.take(points)
        boundaries = np.flatnonzero(np.diff(classes >= DIGIT, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        if self.max_length and (ends - starts > self.max_length).any():
            word_idx, chunk_idx = expand_ranges(
                np.zeros_like(starts), -((starts - ends) // self.max_length)
            )
            starts = starts[word_idx] + chunk_idx * self.max_length
            ends = np.minimum(ends[word_idx], starts + self.max_length)
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
        )
        hashes = self.hash_ranges(folded, starts, ends)
        return WordBatch(
            joined, text_starts, folded, classes, starts, ends, text_idx, hashes
        )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string as an array."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
