"""Mix sources to target weights by Poisson resampling, using only column expressions.

A source's rate is the expected number of copies per document needed to reach its target weight.
Each document's copy count is drawn from a Poisson distribution with that mean. Draws are
hash-based, so the mixture does not depend on partitioning or task retries.
"""

from collections.abc import Mapping
from itertools import chain
from math import isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    ceil,
    coalesce,
    col,
    create_map,
    exp,
    explode,
    greatest,
    isnull,
    lit,
    log,
    sequence,
    sign,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from districtlens.execution import materialize, get_shuffle_partitions
from districtlens.llm.frames import uniform
from districtlens.operators.fields import unique_column_name
from districtlens.operators.lookup import Lookup


def source_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.5,
    size: Column | None = None,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute each source's size, target_weight and rate for a mixture `epochs` times the corpus.

    `size` is the size of a document, e.g. in characters or tokens, and defaults to 1. Null and
    negative sizes count as 0. Without `weights`, a source's weight is its size raised to `exponent`,
    which flattens the mixture, and null is treated as a regular source. With `weights`, unlisted
    sources are omitted. Weights are normalised to sum to 1. A source of size 0 cannot reach any
    target weight, so its rate defaults to `epochs`.
    """
    if not all(
        isfinite(value) and value >= 0 for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError("weights and epochs must be finite and not negative")
    weight = F.pow("size", exponent)
    if weights is not None:
        entries = chain.from_iterable(
            (name, float(value)) for name, value in weights.items()
        )
        weight_map = create_map(*map(lit, entries)).cast("map<string, double>")
        weight = try_element_at(weight_map, col("source"))

    size = lit(1) if size is None else greatest(size, lit(0))
    sources = docs.groupBy("source").agg(F.sum(size).alias("size"))
    sources = materialize(sources.withColumn("weight", weight * sign("size")))
    # Sum as decimals so the total does not depend on row order.
    weight_sum = F.sum(col("weight").cast("decimal(38, 15)"))
    total_size, total_weight = sources.agg(F.sum("size"), weight_sum).first()
    target_weight = col("weight") / float(total_weight or 1)
    rate = coalesce(
        try_divide(target_weight * (epochs * (total_size or 0)), "size"), lit(epochs)
    )
    weighted_sources = sources.filter("weight IS NOT NULL")
    return weighted_sources.select(
        "source", "size", target_weight.alias("target_weight"), rate.alias("rate")
    )


def poisson_quantile(rate: Column, probability: Column) -> Column:
    """Return the smallest k with P(X <= k) > `probability`, where X is Poisson with mean `rate`.

    Terms are computed in log space because the first ones underflow for a large rate. The sum is
    truncated where the remaining tail is below double precision.
    """

    def add_term(acc: Column, k: Column) -> Column:
        cdf = acc["reached"] + exp(acc["log_term"])
        return struct(
            (acc["log_term"] + log(rate / (k + 1))).alias("log_term"),
            cdf.alias("reached"),
            (acc["passed"] + (cdf <= acc["draw"]).cast("long")).alias("passed"),
            acc["draw"].alias("draw"),
        )

    initial_state = struct(
        (-rate).alias("log_term"),
        lit(0.0).alias("reached"),
        lit(0).cast("long").alias("passed"),
        probability.alias("draw"),
    )
    k_values = sequence(lit(0), ceil(rate + 9 * sqrt(rate) + 10))
    return when(
        rate > 0, aggregate(k_values, initial_state, add_term)["passed"]
    ).otherwise(0)


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample each document at its source's rate and put all copies in a global random order.

    Adds rate, copy_no (1-based) and position, a value in [0, 1) that is sorted both across and
    within partitions. Sources without a rate are dropped. Draws are seeded by the id, or by the text
    if the id is null, so duplicate rows get the same number of copies. Rows are never shuffled by
    source, so a large source does not cause skew.
    """
    join_key = unique_column_name(docs, "source_key")
    rate_col = unique_column_name(docs, "source_rate")
    # Wrap the key in a struct to make the join null-safe.
    source_key = struct("source")
    doc_hash = xxhash64(lit(seed), "doc_id", when(isnull("doc_id"), col("text")))
    rate_lookup = Lookup(
        rates.select(source_key.alias(join_key), col("rate").alias(rate_col))
    )
    docs_with_rate = rate_lookup.join(
        docs.withColumn(join_key, source_key), "inner", spread_by=doc_hash
    )

    n_copies = poisson_quantile(col(rate_col), uniform(doc_hash))
    copy_numbers = array_remove(sequence(lit(0), n_copies), 0)
    copies = docs_with_rate.withColumn("copy_no", explode(copy_numbers)).withColumn(
        "rate", col(rate_col)
    )
    copies = copies.drop(join_key, rate_col).withColumn(
        "position", uniform(doc_hash, "copy_no")
    )

    # Positions are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    partitioned = copies.repartitionById(
        n_partitions, (col("position") * n_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("position")
