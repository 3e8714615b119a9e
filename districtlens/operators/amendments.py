"""Recount decisions that set or void a candidate's vote count in a voting district."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when, xxhash64

from districtlens.operators.lookup import with_possible_match

VOTE_COUNT_KEY = ["statefp", "election_year", "cntyvtd", "office", "candidate"]

# Non-key columns of a vote count. The first two determine the precedence of its decisions.
DECISION_COLUMNS = ("issued_at", "amendment_id", "kind", "votes")


def is_incomplete() -> Column:
    """Return a condition that matches 'set' amendments with null votes."""
    return expr("kind = 'set' AND votes IS NULL")


def latest_decisions(decisions: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest decision and `aggregates` per key, breaking ties by highest amendment id.

    A void is kept as a tombstone with null votes, so an older decision cannot restore the count.
    """
    decisions = decisions.withColumn("votes", expr("if(kind = 'void', NULL, votes)"))
    latest = decisions.groupBy(*VOTE_COUNT_KEY).agg(
        F.max(struct(*DECISION_COLUMNS)).alias("latest"), *aggregates
    )
    return latest.select(
        *VOTE_COUNT_KEY, "latest.*", *latest.columns[len(VOTE_COUNT_KEY) + 1 :]
    )


def initial_counts(returns: DataFrame) -> DataFrame:
    """Return the reported counts as baseline decisions that any real decision supersedes."""
    counts = returns.groupBy(*VOTE_COUNT_KEY).agg(
        expr("sum(coalesce(votes, 0)) AS votes")
    )
    return counts.selectExpr(
        *VOTE_COUNT_KEY,
        "timestamp(NULL) AS issued_at",
        "bigint(NULL) AS amendment_id",
        "'reported' AS kind",
        "votes",
    )


def merge_decisions(counts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Upsert decisions into the vote counts. The merge is idempotent and order-independent.

    Only counts that may match a decision are shuffled. Counts without a decision are unchanged.
    """
    key_cols = [col(name).cast(counts.schema[name].dataType) for name in VOTE_COUNT_KEY]
    has_key = expr(" AND ".join(f"{name} IS NOT NULL" for name in VOTE_COUNT_KEY))
    key_hash = when(has_key, xxhash64(*key_cols))
    flagged = with_possible_match(
        counts, "is_contested", key_hash, decisions.select(key_hash)
    )
    candidates = flagged.filter("is_contested").drop("is_contested")
    updated = latest_decisions(
        candidates.unionByName(decisions.select(*VOTE_COUNT_KEY, *DECISION_COLUMNS))
    )
    return flagged.filter("NOT is_contested").drop("is_contested").unionByName(updated)
