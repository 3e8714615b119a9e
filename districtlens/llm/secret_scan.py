"""Secret detection using three fixed patterns plus randomness tests on long strings.

Each candidate string is scored with the randomness tests for its encoding. Passing is weak
evidence for a short string, because words pass too. Calibration therefore fits a character bigram
model to the corpus and simulates the null distribution of scores for each encoding and length.
Within each encoding and length, the Benjamini-Hochberg (1995) procedure then sets a threshold that
keeps the false discovery rate below a given level. The rarer keys are among the candidates, the
smaller the required p-values, so the number of simulated strings grows with the number of
candidates.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct
from xxhash import xxh64_digest

from districtlens.llm.randomness import (
    ALPHABETS,
    to_symbol_matrix,
    combined_p_values,
    infer_encoding,
)
from districtlens.llm.spans import Span, find_spans, sort_unique_spans, redact
from districtlens.llm.text import decode_batches, encode_utf8

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

# Minimum string length of each length class.
LENGTH_CLASSES = (20, 24, 32, 40, 64, 128)

# A string's nonrandomness score is -10 log10 of its p-value. At this cap it is rejected outright.
MAX_NONRANDOMNESS = 40

# Maps (encoding, length class) to the highest nonrandomness score that is reported as a secret.
Thresholds = Mapping[tuple[str, int], int]

# Null strings are simulated in blocks of this size, each block with its own seed.
_STRINGS_PER_BLOCK = 20_000
_BLOCKS_PER_TASK = 100

# Expected number of simulated hits needed to estimate a probability to about 10% relative error.
_MIN_RESOLUTION_STRINGS = 100

# Patterns over ASCII bytes. The first is matched against lowercased input.
_ASSIGNMENT = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
_LONG_PATTERNS = {
    "access": re.compile(rb"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(rb"[0-9a-f]{24,}"),
}
_ALPHANUMERIC = re.compile(rb"[A-Za-z0-9]{%d,}" % LENGTH_CLASSES[0])

_KEY_CHARACTERS = sorted(set(b"".join(ALPHABETS.values())))
_KEY_CHARACTER_MASK = bytes(
    ord("x" if byte in _KEY_CHARACTERS else " ") for byte in range(256)
)


def calibrate_thresholds(
    docs: DataFrame, false_discovery_rate: float = 0.02
) -> Thresholds:
    """Scan the corpus and compute a score threshold for each encoding and length class.

    Duplicate strings count once. If there is no ordinary text to compare against, or there are no
    candidates, no string is reported as random.
    """
    schema = "encoding string, length int, cell int, digest binary, times long"
    stats = docs.select(encode_utf8(col("text"))).mapInArrow(
        _collect_calibration_stats, schema
    )
    totals = stats.groupBy("encoding", "length", "cell").agg(
        coalesce(F.sum("times"), count_distinct("digest"))
    )
    bigram_counts = np.zeros(128 * 128)
    score_counts = defaultdict(lambda: np.zeros(MAX_NONRANDOMNESS + 1))
    for encoding, length, cell, total in totals.collect():
        (score_counts[encoding, length] if encoding else bigram_counts)[cell] = total

    thresholds = {}
    for (encoding, length), observed in score_counts.items():
        simulate = partial(
            _simulate_null_distribution,
            docs.sparkSession,
            bigram_counts.reshape(128, 128),
            encoding,
            length,
        )
        if (
            threshold := _find_threshold(observed, false_discovery_rate, simulate)
        ) >= 0:
            thresholds[encoding, length] = threshold
    return thresholds


def secret_spans(text: Column, bars: Thresholds) -> Column:
    """Return the (kind, start, end) spans of a text's secrets, sorted by start, then KINDS order.

    assign: a password, secret, token or API key assigned a value of six or more characters.
    access: an access key ID.
    hex: 24 or more lowercase hex digits.
    random: a string whose nonrandomness score is at or below its threshold in `bars`.

    Spans of different kinds may overlap. A null or empty text has no spans.
    """
    return find_spans(lambda: partial(find_secrets, bars=bars), text)


def redact_secrets(docs: DataFrame, bars: Thresholds) -> DataFrame:
    """Replace each of the documents' `secret_spans` with a placeholder."""
    return redact(docs, lambda: partial(find_secrets, bars=bars))


def find_secrets(text: str, bars: Thresholds) -> list[Span]:
    """Return the `secret_spans` of a single text."""
    data, spans = _to_ascii_bytes(text), []
    if b"=" in data or b":" in data:
        assignments = _ASSIGNMENT.finditer(data.lower())
        spans += [
            ("assign", *match.span()) for match in assignments if len(match[2]) >= 6
        ]
    for run in _find_long_runs(data):
        for kind, pattern in _LONG_PATTERNS.items():
            spans += [(kind, *match.span()) for match in pattern.finditer(data, *run)]
        for start, end, group in _find_candidates(data, *run):
            if (
                group in bars
                and _nonrandomness_score(data[start:end], group[0]) <= bars[group]
            ):
                spans.append(("random", start, end))
                if (start, end) == run:
                    break
    return sort_unique_spans(spans, KINDS)


def _to_ascii_bytes(text: str) -> bytes:
    return text.encode("ascii", "replace")


def _find_long_runs(data: bytes) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for each run of key characters that is long enough to be a key."""
    mask = data.translate(_KEY_CHARACTER_MASK) + b" "
    end = 0
    while (start := mask.find(b"x" * LENGTH_CLASSES[0], end)) >= 0:
        end = mask.find(b" ", start)
        yield start, end


def _find_candidates(
    data: bytes, run_start: int, run_end: int
) -> Iterator[tuple[int, int, tuple[str, int]]]:
    """Yield the whole run, then its long alphanumeric parts, each with (encoding, length class).

    Digit-only strings are skipped.
    """
    parts = [match.span() for match in _ALPHANUMERIC.finditer(data, run_start, run_end)]
    for start, end in dict.fromkeys([(run_start, run_end), *parts]):
        encoding = infer_encoding(data[start:end])
        if encoding and not data[start:end].isdigit():
            yield start, end, (
                encoding,
                LENGTH_CLASSES[bisect_right(LENGTH_CLASSES, end - start) - 1],
            )


def _nonrandomness_scores(symbols: np.ndarray, encoding: str) -> np.ndarray:
    p_values = np.maximum(combined_p_values(symbols, encoding), 1e-30)
    return np.minimum(-10 * np.log10(p_values), MAX_NONRANDOMNESS).astype(int)


def _nonrandomness_score(string: bytes, encoding: str) -> int:
    return int(_nonrandomness_scores(to_symbol_matrix([string], encoding), encoding)[0])


def _collect_calibration_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a score row per candidate, then a count row per character bigram of ordinary text."""
    types = [pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.int64()]
    row_type = pa.struct(zip(["encoding", "length", "cell", "digest", "times"], types))
    bigram_counts = np.zeros(128 * 128, np.int64)
    for batch in batches:
        candidates_by_group = defaultdict(set)
        for _, texts in decode_batches(batch[0]):
            data = _to_ascii_bytes(" ".join(texts))
            background = np.frombuffer(data, np.uint8).astype(np.intp)
            for run_start, run_end in _find_long_runs(data):
                background[run_start:run_end] = ord(" ")
                for start, end, group in _find_candidates(data, run_start, run_end):
                    candidates_by_group[*group, end - start].add(data[start:end])
            bigram_counts += np.bincount(
                background[:-1] * 128 + background[1:], minlength=len(bigram_counts)
            )
        rows = []
        for (encoding, length, _), strings in candidates_by_group.items():
            scores = _nonrandomness_scores(
                to_symbol_matrix(list(strings), encoding), encoding
            )
            digests = map(xxh64_digest, strings)
            rows += [(encoding, length, *pair, None) for pair in zip(scores, digests)]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
    rows = [
        (None, None, cell, None, bigram_counts[cell])
        for cell in np.flatnonzero(bigram_counts)
    ]
    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _find_threshold(
    observed: np.ndarray, fdr: float, simulate: Callable[[range], np.ndarray]
) -> int:
    """Return the highest passing score, or -1, given the number of candidates with each score.

    The simulation grows until every comparison that affects a candidate is precise enough, or
    until its smallest possible p-value would let even a single key among all the candidates pass.
    """
    critical_values = fdr * np.cumsum(observed)[:MAX_NONRANDOMNESS] / observed.sum()
    observed_scores = np.flatnonzero(observed[:MAX_NONRANDOMNESS] * critical_values)
    cumulative_null_counts = np.zeros(MAX_NONRANDOMNESS)
    blocks = range(1)
    while blocks:
        cumulative_null_counts += np.cumsum(simulate(blocks))[:MAX_NONRANDOMNESS]
        n_strings = blocks.stop * _STRINGS_PER_BLOCK
        p_values = (1 + cumulative_null_counts) / (1 + n_strings)
        threshold = np.flatnonzero(p_values <= critical_values).max(initial=-1)
        # Scores below the highest passing score pass with it, so they need no more precision.
        relevant_scores = observed_scores[
            observed_scores
            >= observed_scores[observed_scores <= threshold].max(initial=0)
        ]
        if not len(relevant_scores):
            break
        min_probability = np.maximum(p_values, critical_values)[relevant_scores].min()
        n_required = min(
            _MIN_RESOLUTION_STRINGS / min_probability, observed.sum() / fdr
        )
        blocks = range(blocks.stop, ceil(n_required / _STRINGS_PER_BLOCK))
    return int(threshold)


def _simulate_null_distribution(
    spark: SparkSession, pairs: np.ndarray, encoding: str, length: int, blocks: range
) -> np.ndarray:
    """Return the score histogram of the null strings simulated for `blocks`.

    A single block runs on the driver. Multiple blocks are distributed across Spark tasks.
    """

    def simulate_block(block: int) -> np.ndarray:
        scores = _nonrandomness_scores(
            _sample_null_strings(pairs, encoding, length, block), encoding
        )
        return np.bincount(scores, minlength=MAX_NONRANDOMNESS + 1)

    def simulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in map(simulate_block, batch[0].to_pylist()):
                yield pa.record_batch(
                    {"doubt": np.arange(MAX_NONRANDOMNESS + 1), "times": counts}
                )

    if len(blocks) == 1:
        return simulate_block(blocks.start)
    parallelism = spark.sparkContext.defaultParallelism
    n_partitions = max(min(len(blocks), parallelism), len(blocks) // _BLOCKS_PER_TASK)
    seeds = spark.range(blocks.start, blocks.stop, numPartitions=n_partitions)
    totals = (
        seeds.mapInArrow(simulate_partition, "doubt long, times long")
        .groupBy("doubt")
        .sum("times")
    )
    return np.array([count for _, count in sorted(totals.collect())])


def _sample_null_strings(
    pairs: np.ndarray, encoding: str, length: int, seed: int
) -> np.ndarray:
    """Sample strings over an alphabet from a Markov chain fitted to the bigram counts `pairs`."""
    alphabet = ALPHABETS[encoding]
    # For a single-case alphabet, fold in the counts of letters in the other case.
    case_folded = [
        byte if byte in alphabet else ord(chr(byte).swapcase()) for byte in range(128)
    ]
    membership = np.equal.outer(list(alphabet), case_folded)
    transition_counts = membership @ pairs @ membership.T
    unigram_counts = membership @ pairs.sum(axis=1) + 1e-3
    transition_counts += unigram_counts / unigram_counts.sum()

    alphabet_size = len(alphabet)
    rng = np.random.default_rng(seed)
    # Offset the transition CDF of symbol k by k, so that one binary search covers all rows.
    cdf = transition_counts.cumsum(axis=1) / transition_counts.sum(
        axis=1, keepdims=True
    )
    flat_cdf = (cdf + np.arange(alphabet_size)[:, None]).ravel()
    strings = np.empty((_STRINGS_PER_BLOCK, length), np.uint8)
    symbol = rng.choice(
        alphabet_size, _STRINGS_PER_BLOCK, p=unigram_counts / unigram_counts.sum()
    )
    for position in range(length):
        strings[:, position] = symbol
        flat_index = np.searchsorted(flat_cdf, symbol + rng.random(_STRINGS_PER_BLOCK))
        symbol = np.clip(flat_index - symbol * alphabet_size, 0, alphabet_size - 1)
    return strings
