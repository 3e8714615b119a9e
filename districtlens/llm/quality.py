"""Document quality scoring from pairwise preferences, using the Bradley-Terry model.

Each text has a utility, and the log-odds that one text is preferred to another is the difference
of their utilities. Utility is linear in a basis expansion of the text features, so it is fitted
with logistic loss on the differences between preferred and rejected texts. Preferences determine
utility only up to a constant, so a corpus quantile serves as the baseline: a text's score is the
probability that it is preferred to a text at that quantile.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    exp,
    explode,
    floor,
    sort_array,
    struct,
    when,
    xxhash64,
)

from districtlens.execution import materialize_with_count, materialize
from districtlens.llm.frames import bounded_sample, sample_per_class
from districtlens.llm.linear import fit_linear, logistic_loss
from districtlens.llm.quality_features import text_features
from districtlens.llm.text import Kernel, WordSplitter, map_texts

# Feature quantiles used as knots of each feature's piecewise linear contribution to the utility.
_KNOT_QUANTILES = (0.0, 0.05, 0.15, 0.3, 0.5, 0.7, 0.85, 0.95, 1.0)
# Utility quantiles are computed over all documents, from a histogram with this bin width.
_UTILITY_BIN_WIDTH = 0.01


@dataclass(frozen=True)
class Ranker:
    """Additive utility model: a piecewise linear function per feature, flat outside its knots."""

    knots: list[np.ndarray]
    heights: list[np.ndarray]

    def utility(self, text: Column) -> Column:
        """Return the utility of a text; higher is better. Also defined for empty text."""

        def make_kernel() -> Kernel:
            splitter = WordSplitter()
            return lambda texts: sum(
                map(
                    np.interp,
                    text_features(splitter, texts).T,
                    self.knots,
                    self.heights,
                ),
                np.zeros(len(texts)),
            )

        return map_texts(make_kernel, "double", text)


def preferences_from_labels(
    labels: DataFrame, per_class: int = 5000, partners: int = 4
) -> DataFrame:
    """Build (winner_id, loser_id) pairs of a document labelled 1 and a document labelled 0.

    Samples at most `per_class` documents per label. Each appears in at least `partners` pairs.
    """
    sample, _ = sample_per_class(labels, per_class)
    sort_key = struct(xxhash64("doc_id"), "doc_id")
    positive_ids, negative_ids = (
        sort_array(collect_list(when(col("label") == label, sort_key)))["doc_id"]
        for label in (1, 0)
    )
    ids_by_class = sample.agg(positive_ids.alias("good"), negative_ids.alias("bad"))
    pairs_expr = f"""transform(
        sequence(0, greatest(size(good), size(bad)) * {partners} - 1),
        n -> struct(
            good[int(n div {partners}) % size(good)] AS winner_id,
            bad[int(n div {partners} + n % {partners}) % size(bad)] AS loser_id))"""
    return ids_by_class.filter("size(good) > 0 AND size(bad) > 0").selectExpr(
        f"inline({pairs_expr})"
    )


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = 20_000, ridge: float = 1.0
) -> Ranker:
    """Fit a ranker on at most `max_pairs` of the `preferences` (winner_id, loser_id) over `docs`.

    Pairs with a null or unknown ID are dropped. If no pairs remain, all utilities are 0.
    """
    id_cols = ["winner_id", "loser_id"]
    preferences, n_pairs = materialize_with_count(preferences.select(*id_cols))
    if n_pairs > max_pairs:
        preferences = materialize(
            bounded_sample(preferences, id_cols, max_pairs, n_pairs)
        )
    training_ids = broadcast(
        preferences.select(explode(array(*id_cols)).alias("doc_id"))
    )
    training_docs = docs.select("doc_id", "text").join(
        training_ids, "doc_id", "left_semi"
    )
    features = map_texts(_feature_kernel, "array<double>", col("text")).alias(
        "features"
    )
    doc_features = (
        training_docs.select("doc_id", features)
        .groupBy("doc_id")
        .agg(F.max("features"))
    )
    features_by_id = dict(doc_features.collect())
    index_by_id = {doc_id: i for i, doc_id in enumerate(sorted(features_by_id))}
    pairs = [
        (index_by_id[a], index_by_id[b])
        for a, b in preferences.collect()
        if a in features_by_id and b in features_by_id
    ]
    if not pairs:
        return Ranker([], [])

    columns = np.array([features_by_id[doc_id] for doc_id in index_by_id]).T
    knots = [np.unique(np.quantile(column, _KNOT_QUANTILES)) for column in columns]
    basis = np.hstack(
        [
            np.clip((x[:, None] - k[:-1]) / np.diff(k), 0, 1)
            for x, k in zip(columns, knots)
        ]
    )
    winners, losers = np.array(sorted(pairs)).T
    weights = fit_linear(basis[winners] - basis[losers], logistic_loss, ridge)
    weights_by_feature = np.split(weights, np.cumsum([len(k) - 1 for k in knots])[:-1])
    return Ranker(knots, [np.append(0.0, np.cumsum(w)) for w in weights_by_feature])


def _feature_kernel() -> Kernel:
    splitter = WordSplitter()
    return lambda texts: list(text_features(splitter, texts))


def find_threshold_quantile(ranked: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of `ranked` (doc_id, utility) to reject to minimize errors on `labels`.

    Ties resolve to the lowest threshold, so the result is 0 when there are no labels.
    """
    labels = labels.filter("label IN (0, 1)").select("doc_id", "label").distinct()
    labelled = ranked.select("doc_id", "utility").distinct().join(labels, "doc_id")
    bins, gains = _histogram(labelled, F.sum(1 - 2 * col("label")))
    n_rejected_bins = np.argmax(np.append(0, np.cumsum(gains)))
    if n_rejected_bins in (0, len(bins)):
        return float(n_rejected_bins > 0)
    threshold = (bins[n_rejected_bins - 1] + bins[n_rejected_bins]) / 2
    return ranked.agg(avg((_utility_bin() < float(threshold)).cast("int"))).first()[0]


def add_quality_predictions(ranked: DataFrame, quantile: float) -> DataFrame:
    """Add a `score` from 0 to 1, and a `predicted` label that is 0 below the utility `quantile`.

    Documents in the same utility bin get the same prediction, so the rejected fraction is the
    closest one that does not split a bin. `ranked` is read twice and should be materialized.
    """
    bins, counts = _histogram(ranked, count("*"))
    cutoff = 0.0
    if len(bins):
        cumulative_counts = np.append(0, np.cumsum(counts))
        cutoff_index = np.argmin(
            np.abs(cumulative_counts - quantile * cumulative_counts[-1])
        )
        padded_bins = np.concatenate([[bins[0] - 2], bins, [bins[-1] + 2]])
        cutoff = (
            float(padded_bins[cutoff_index] + 1 + padded_bins[cutoff_index + 1])
            / 2
            * _UTILITY_BIN_WIDTH
        )
    scored = ranked.withColumn("score", 1 / (1 + exp(cutoff - col("utility"))))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _utility_bin() -> Column:
    return floor(col("utility") / _UTILITY_BIN_WIDTH)


def _histogram(ranked: DataFrame, agg_expr: Column) -> np.ndarray:
    """Return the non-empty utility bins and the value of `agg_expr` for each.

    A ranker's output range is bounded, so there are few enough bins to collect.
    """
    rows = (
        ranked.filter("utility IS NOT NULL")
        .groupBy(_utility_bin())
        .agg(agg_expr)
        .collect()
    )
    return np.array(sorted(rows), np.int64).reshape(-1, 2).T
