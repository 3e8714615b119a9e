"""Profiling and classification jobs: approximate statistics, choropleth classes, tract clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from districtlens.execution import materialize, alias_columns
from districtlens.functions.shares import whole_percent
from districtlens.operators.census import (
    age_bands,
    band_sum,
    complete_adults,
    with_county,
)
from districtlens.operators.clustering import (
    fit_centres,
    fit_natural_breaks,
    nearest_centre,
)
from districtlens.operators.returns import VTD_KEY, party_votes, filter_has_vtd
from districtlens.sources.catalog import load_census, load_table
from districtlens.sources.stored import JobOutput

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a 0.8% standard error.
SKETCH_BITS = 14

AGE_GROUPS = {
    "under_18": age_bands(0, 18),
    "age_18_34": age_bands(18, 35),
    "age_35_64": age_bands(35, 65),
    "age_65_up": age_bands(65),
}


def approx_share_quantiles(
    spark: SparkSession, data_dir: str, n_classes: int = 5
) -> DataFrame:
    """Estimate quantile breaks of the VTDs' Democratic vote share, per election year and office."""
    group_key = ["election_year", "office"]
    returns = filter_has_vtd(load_table(spark, data_dir, "election_returns"))
    votes = party_votes(returns, [*group_key, *VTD_KEY], {"dem": "D"}).filter(
        "total_votes > 0"
    )
    probabilities = lit([i / n_classes for i in range(1, n_classes)])
    breaks = percentile_approx(
        expr("dem_votes / total_votes"), probabilities, QUANTILE_ACCURACY
    )
    quantiles = votes.groupBy(*group_key).agg(
        count("*").alias("n_vtds"), breaks.alias("breaks")
    )
    return quantiles.selectExpr(
        "*", "posexplode(breaks) AS (below, dem_share)"
    ).selectExpr(
        *group_key,
        f"int(100 * (below + 1) div {n_classes}) AS pct",
        "n_vtds",
        "dem_share",
    )


def approx_precinct_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct VTDs reporting each office, per election and overall (null year).

    Writes a HyperLogLog sketch per office and election, and merges them for the overall counts.
    """
    key = ["office", "election_year"]
    vtd_hash = expr("if(cntyvtd != '', xxhash64(statefp, cntyvtd), NULL)")
    sketches = (
        load_table(spark, data_dir, "election_returns")
        .groupBy(*key)
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(vtd_hash, SKETCH_BITS).alias("sketch"),
        )
    )
    saved_sketches = JobOutput(spark, out_dir).save(
        "sketches", sketches, by="election_year"
    )
    return saved_sketches.groupingSets([key, ["office"]], *key).agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_vtds"),
    )


def natural_breaks(spark: SparkSession, data_dir: str, n_classes: int = 5) -> DataFrame:
    """Compute each state's natural breaks classes for the tract-level Hispanic share choropleth."""
    tracts = complete_adults(*load_census(spark, data_dir))
    valid_tracts = with_county(
        tracts.filter("adults > 0 AND hispanic_adults <= adults")
    )
    shares = valid_tracts.withColumn(
        "percent", whole_percent("hispanic_adults", "adults")
    )
    classes = fit_natural_breaks(shares, ["statefp"], "percent", n_classes)
    return classes.toDF(
        "statefp", "class_no", "low_perc", "high_perc", "n_tracts", "state_tracts"
    )


def tract_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_clusters: int = 4
) -> DataFrame:
    """Cluster all tracts by age distribution, and write each cluster's mean and size."""
    age_groups = list(AGE_GROUPS)
    population_cols = alias_columns(
        {group: band_sum(bands) for group, bands in AGE_GROUPS.items()}
    )
    counts = (
        load_table(spark, data_dir, "census_total")
        .select("geoid2", *population_cols)
        .distinct()
    )
    age_shares = materialize(
        counts.withColumn("persons", band_sum(age_groups))
        .filter("persons > 0")
        .selectExpr(
            "geoid2", *(f"{group} / persons AS {group}" for group in age_groups)
        )
    )
    centroids = fit_centres(age_shares, age_groups, n_clusters)
    tracts = age_shares.withColumn("cluster_no", nearest_centre(age_groups, centroids))
    means = [avg(group).alias(group) for group in age_groups]
    clusters = tracts.groupBy("cluster_no").agg(*means, count("*").alias("n_tracts"))
    JobOutput(spark, out_dir).table("clusters").write(clusters)
    return tracts
