"""Detect benchmark contamination in documents, even when numbers, names or units were changed.

Items and documents are templated, split into token windows, and joined on the window hash. Aligned
windows form an occurrence of an item. An occurrence counts if it is long enough and binds the
item's slots consistently: equal values must stay equal, and distinct names must stay distinct.

A Bloom filter of the benchmark discards most windows in the task that reads the text. To limit join
fan-out, a frequent phrase that is too short to be an occurrence is joined only to the items that
the document also matches on another window. The same applies to placeholder-only windows.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    inline_outer,
    lag,
    lit,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from districtlens.execution import materialize_with_count, materialize
from districtlens.llm.alignment import align_runs
from districtlens.llm.frames import document_key, exclude_documents
from districtlens.llm.templates import (
    NAME,
    WINDOWS_TYPE,
    WindowFilter,
    TemplateTokenizer,
)
from districtlens.llm.text import Kernel, map_texts
from districtlens.operators.lookup import Lookup

# Caps the Bloom filter at 16 MB. A larger benchmark only sends more false positives to the join.
_MAX_FILTER_BITS = 27
_PROBE_SHIFTS = (0, 18, 36)

# Windows with more benchmark occurrences than this are frequent phrases. Affects performance only.
STOCK_USES = 16


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for counting a document span as an occurrence of a benchmark item."""

    window: int = 6  # window size in tokens; a shorter item is a single window
    shortest_item: int = 4  # items with fewer tokens are too ambiguous and never match
    enough_tokens: int = (
        13  # matched token count that suffices regardless of item length
    )
    enough_share: float = (
        0.8  # alternatively, the matched fraction that suffices for a short item
    )
    consistency: float = 0.8  # minimum fraction of conflict-free slots

    def is_enough(self, matched_tokens: Column, n_tokens: Column) -> Column:
        """Return whether a match meets the length or coverage threshold for an item of `n_tokens`."""
        long_enough = matched_tokens >= self.enough_tokens
        return long_enough | (matched_tokens / n_tokens >= self.enough_share)

    def is_telling(self, matched_words: Column, coverage: Column) -> Column:
        """Return whether a match is complete or has at least a third of a window in literal words.

        Without this check, any list of numbers could count as a partial match.
        """
        return (3 * matched_words >= self.window) | (coverage == 1)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the best occurrence of each benchmark item (item_id, text) in each matching document.

    Columns: doc_id, item_id, start and end (code point offsets in the document), matched_tokens,
    coverage (the matched fraction of the item), changed_slots and consistency. Null and empty texts
    never match. Both inputs are deduplicated by id and text, and null is treated as a regular id.
    """
    leaks = _find_occurrences(docs, benchmark, rule)
    match_cols = [
        "start",
        "end",
        "matched_tokens",
        "coverage",
        "changed_slots",
        "consistency",
    ]
    best = F.min(struct(-col("coverage"), "templated", *match_cols)).alias("best")
    leaks = leaks.groupBy("document", "item").agg(best)
    return leaks.select(
        "document.doc_id", "item.item_id", *(f"best.{name}" for name in match_cols)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents that `find_leaks` matches and return the rest unchanged."""
    return exclude_documents(
        docs, _find_occurrences(docs, benchmark, rule).select("document")
    )


def _find_occurrences(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> DataFrame:
    pair_cols = ["document", "item", "templated", "n_tokens"]
    bindings = """zip_with(item_slots, slots,
        (slot, filled) -> struct(slot.place, slot.kind, slot.value AS old, filled.value AS new))"""
    runs = (
        _matching_windows(docs, benchmark, rule)
        .groupBy(*pair_cols, expr("place - item_place AS shift"))
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            _collect_union(_item_token_positions()).alias("covered"),
            _collect_union(expr(bindings)).alias("bindings"),
        )
    )
    # Group runs with similar offsets, since insertions and deletions shift the rest of a match.
    by_shift = Window.partitionBy(*pair_cols).orderBy("shift")
    has_gap = col("shift") - lag("shift").over(by_shift) > rule.window
    runs = runs.repartition("document", "item").withColumn("apart", has_gap)
    runs = runs.withColumn("stretch", count_if("apart").over(by_shift))
    run = struct("shift", "start", "end", "covered", "bindings")
    run_groups = runs.groupBy(*pair_cols, "stretch").agg(
        collect_list(run).alias("runs")
    )
    max_matched_tokens = size(array_distinct(flatten("runs.covered")))
    run_groups = run_groups.filter(rule.is_enough(max_matched_tokens, col("n_tokens")))
    occurrences = run_groups.select(
        *pair_cols, inline_outer(align_runs(col("runs"), rule.window))
    )
    scored = occurrences.withColumns(
        {
            "coverage": col("matched_tokens") / col("n_tokens"),
            "changed_slots": expr(
                "size(filter(bindings, slot -> slot.old != slot.new))"
            ),
            "consistency": _consistency(col("bindings")),
        }
    )
    has_enough_tokens = rule.is_enough(col("matched_tokens"), col("n_tokens"))
    is_distinctive = rule.is_telling(
        col("matched_tokens") - size("bindings"), col("coverage")
    )
    return scored.filter(
        has_enough_tokens & is_distinctive & (col("consistency") >= rule.consistency)
    )


def _item_token_positions() -> Column:
    return expr("sequence(item_place, item_place + width - 1)")


def _is_placeholder_only() -> Column:
    """Return whether an item's window contains only placeholders."""
    return size("item_slots") == col("width")


def _collect_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _consistency(bindings: Column) -> Column:
    """Return 1 minus the conflicts per slot: one-to-many value and many-to-one name mappings."""

    def count_conflicts(slots: Column, side: str) -> Column:
        pairs = transform(slots, lambda slot: xxhash64(slot["old"], slot["new"]))
        return size(array_distinct(pairs)) - size(array_distinct(slots[side]))

    name_bindings = F.filter(bindings, lambda slot: slot["kind"] == NAME)
    conflicts = count_conflicts(bindings, "old") + count_conflicts(name_bindings, "new")
    return greatest(1 - conflicts / greatest(size(bindings), lit(1)), lit(0.0))


def _matching_windows(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> DataFrame:
    """Join document windows to item windows with the same hash, for all candidate occurrences."""

    def select_widest(
        width: int, _: np.ndarray, __: np.ndarray, n_tokens: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the windows that have the maximum width for their item."""
        return np.flatnonzero(np.minimum(n_tokens, rule.window) == width)

    item_key = struct("item_id", xxhash64("text").alias("digest")).alias("item")
    allowed_widths = range(min(rule.shortest_item, rule.window), rule.window + 1)
    item_windows = (
        benchmark.select("item_id", "text")
        .distinct()
        .select(item_key, _explode_windows(allowed_widths, select_widest))
    )
    item_cols = col("place").alias("item_place"), col("slots").alias("item_slots")
    index = Lookup(
        item_windows.select("key", "item", "templated", "n_tokens", "width", *item_cols)
    )
    width_stats = (
        index.table.groupBy("width")
        .agg(count("*"), count_if(_is_placeholder_only()))
        .collect()
    )
    counts_by_width = {width: n_windows for width, n_windows, _ in width_stats}
    bloom_filter = _build_bloom_filter(index.table, sum(counts_by_width.values()))
    doc_windows = docs.select(
        document_key().alias("document"),
        _explode_windows(counts_by_width or allowed_widths, bloom_filter),
    )
    doc_windows = doc_windows.drop("templated", "n_tokens", "width")
    frequent_keys, n_frequent = materialize_with_count(
        index.table.groupBy("key").count().filter(f"count > {STOCK_USES}")
    )
    if n_frequent or any(n_placeholder_only for *_, n_placeholder_only in width_stats):
        index_entries = Lookup(frequent_keys).join(
            index.table, "left", spread_by=col("item")
        )
        return _join_rare_first(materialize(doc_windows), index_entries, rule)
    doc_windows = doc_windows if index.is_small else materialize(doc_windows)
    return index.join(doc_windows, "inner", spread_by=col("document"))


def _join_rare_first(
    doc_windows: DataFrame, index_entries: DataFrame, rule: LeakRule
) -> DataFrame:
    """Join `doc_windows` to `index_entries` in two passes. Only frequent phrases have a count.

    An item's placeholder-only windows are deferred to the second pass, as are its most frequent
    phrases while together they cover too few tokens for an occurrence. Every occurrence therefore
    has a first-pass match, and those matches give the (document, item) pairs for the second pass.
    A placeholder-only item can only match in full, so its first window is enough for the first pass.
    """
    by_variant = Window.partitionBy("item", "templated")
    by_frequency = by_variant.orderBy(
        _is_placeholder_only().desc(), desc("count"), "item_place"
    )
    # Each window adds at least one token, so this frame meets the threshold if any longer one does.
    trailing_frame = by_frequency.rowsBetween(-rule.enough_tokens, 0)
    n_covered = size(
        array_distinct(
            flatten(collect_list(_item_token_positions()).over(trailing_frame))
        )
    )
    is_deferred = col("count").isNotNull() & ~rule.is_enough(n_covered, col("n_tokens"))
    starts_placeholder_item = bool_and(_is_placeholder_only()).over(by_variant) & (
        col("item_place") == 0
    )
    is_deferred = when(_is_placeholder_only(), ~starts_placeholder_item).otherwise(
        is_deferred
    )
    index_entries = materialize(index_entries.withColumn("waits", is_deferred))

    document = col("document")
    payload_cols = index_entries.drop("key", "item", "count", "waits").columns
    rare_lookup = Lookup(
        index_entries.filter("NOT waits").select("key", "item", *payload_cols)
    )
    deferred_lookup = Lookup(
        index_entries.filter("waits").select("item", "key", *payload_cols)
    )
    rare_matches = rare_lookup.join(doc_windows, "inner", spread_by=document)
    deferred_candidates = deferred_lookup.join(
        rare_matches.select("document", "item").distinct(), "inner", spread_by=document
    )
    return rare_matches.unionByName(
        deferred_candidates.join(doc_windows, ["key", "document"])
    )


def _explode_windows(widths: Iterable[int], window_filter: WindowFilter) -> Column:
    def create_kernel() -> Kernel:
        tokenizer = TemplateTokenizer()
        return lambda texts: tokenizer.windows(texts, sorted(widths), window_filter)

    return inline(map_texts(create_kernel, WINDOWS_TYPE, col("text")))


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> WindowFilter:
    """Build a Bloom filter that accepts every key in `windows`, with few false positives."""
    mask = 2 ** min((64 * n_windows + 64).bit_length(), _MAX_FILTER_BITS) - 1
    probes = [shiftright("key", shift).bitwiseAND(mask) for shift in _PROBE_SHIFTS]
    by_word = windows.select(explode(array(*probes)).alias("bit")).groupBy(
        expr("bit div 64")
    )
    word_indices, word_values = (
        by_word.agg(expr("bit_or(shiftleft(1L, int(bit % 64)))")).toArrow().columns
    )
    bitset = np.zeros(mask // 64 + 1, np.int64)
    bitset[word_indices.to_numpy()] = word_values.to_numpy()

    def filter_keys(_: int, keys: np.ndarray, *__: np.ndarray) -> np.ndarray:
        indices = np.arange(len(keys))
        keys = keys.view(np.int64)
        for shift in _PROBE_SHIFTS:
            bit = (keys >> shift) & mask
            hits = np.flatnonzero((bitset[bit >> 6] >> (bit & 63)) & 1)
            indices, keys = indices[hits], keys[hits]
        return indices

    return filter_keys
