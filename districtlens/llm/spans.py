"""Find, redact and report labeled text spans. Offsets are in code points and end-exclusive."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from districtlens.llm.text import Kernel, map_texts
from districtlens.operators.fields import unique_column_name

Span = tuple[str, int, int]
SpanFinder = Callable[[str], list[Span]]

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


def sort_unique_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Deduplicate spans and sort by start, then by the index of their kind in `kinds`, then end."""
    return sorted(set(spans), key=lambda span: (span[1], kinds.index(span[0]), span[2]))


def find_spans(finder_factory: Callable[[], SpanFinder], text: Column) -> Column:
    """Return the spans found in a text column. `finder_factory` is called once per task."""

    def make_kernel() -> Kernel:
        finder = finder_factory()
        return lambda texts: list(map(finder, texts))

    return map_texts(make_kernel, SPANS_TYPE, text)


def redact(docs: DataFrame, finder_factory: Callable[[], SpanFinder]) -> DataFrame:
    """Replace each span in the text column with a placeholder for its kind, such as [EMAIL].

    Overlapping spans merge into one placeholder, named after the first. Texts without spans,
    including nulls, are unchanged. If the n_chars column exists, it is updated for redacted texts.
    """

    def make_kernel() -> Kernel:
        finder = finder_factory()
        return lambda texts: [_mask_spans(text, finder(text)) for text in texts]

    masked_col = unique_column_name(docs, "masked")
    updates = {"text": coalesce(masked_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(length(masked_col), "n_chars")
    docs = docs.withColumn(masked_col, map_texts(make_kernel, "string", col("text")))
    return docs.withColumns(updates).drop(masked_col)


def _mask_spans(text: str, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else None


def span_report(docs: DataFrame, spans: Column, base_kinds: Sequence[str]) -> DataFrame:
    """Return a flat row per document: counts per base kind, a digest of those spans, and all spans.

    Spans are serialized as comma-separated kind:start:end entries.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize(span_array: Column) -> Column:
        entries = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return docs.select("doc_id", spans.alias("spans")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize(col("spans")).alias("spans"),
    )
