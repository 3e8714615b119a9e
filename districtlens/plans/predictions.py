"""Models that impute vote shares in uncontested races and forecast them for the next election.

Each model fits a ridge regression to the residuals of a simple baseline, so predictions shrink
toward that baseline when training data is sparse. Shares are the Democratic two-party vote share.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, xxhash64

from districtlens.execution import materialize, run_concurrently
from districtlens.functions.shares import clamp, two_party_share
from districtlens.operators.ranking import with_group_totals
from districtlens.operators.regression import LinearModel, fit_ridge
from districtlens.operators.returns import (
    ELECTION_KEY,
    RACE_KEY,
    VTD_KEY,
    YEARS_BETWEEN_ELECTIONS,
    value_at_election_offset,
    house_races,
    party_votes,
    top_race_votes,
)
from districtlens.plans.defaults import LATEST_ELECTION
from districtlens.sources.catalog import load_table
from districtlens.sources.stored import JobOutput

# Predictors of a VTD's House share minus its top race share. None is derived from House votes.
IMPUTATION_FEATURES = {
    "constant": "1D",
    "lean": "top_share - 0.5D",
    "lean_cubed": "pow(top_share - 0.5D, 3)",
    "lean_if_small": "(top_share - 0.5D) / sqrt(top_votes)",
    "presidential": "if(election_year % 4 = 0, 0.5D, -0.5D)",
}

# Predictors of the change in a VTD's lean (its share minus the state share) between elections.
FORECAST_FEATURES = {
    "last_lean": "lean",
    "last_lean_if_small": "lean / sqrt(votes)",
    "last_move": "coalesce(lean - previous_lean, 0D)",
}


def impute_uncontested_races(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each VTD's House share from its top race share, including in uncontested races.

    Saves the model, along with the RMSE of a separate fit evaluated on held-out races.
    """
    output = JobOutput(spark, out_dir)
    shares = _house_and_top_shares(load_table(spark, data_dir, "election_returns"))
    features_df = _with_features(materialize(shares), IMPUTATION_FEATURES)

    def fit(train_df: DataFrame) -> LinearModel:
        # VTDs in the same race share candidates, so each race counts as one independent sample.
        target = "house_share - top_share"
        return fit_ridge(
            train_df, [*IMPUTATION_FEATURES], target, "house_votes", case=RACE_KEY
        )

    def evaluate_holdout() -> None:
        is_holdout = xxhash64(*RACE_KEY) < 0
        test_df = features_df.filter(is_holdout).dropna(subset="house_share")
        scored_df = _with_predicted_share(
            test_df, "top_share", fit(features_df.filter(~is_holdout))
        )
        rmse = "sqrt(sum(house_votes * pow({0} - house_share, 2)) / sum(house_votes)) AS {0}_rmse"
        metrics = map(rmse.format, ("predicted_share", "top_share"))
        output.table("held_out_error").write(
            scored_df.selectExpr("count(*) AS n_rows", *metrics)
        )

    run_concurrently(
        spark, lambda: fit(features_df).save(output.table("model")), evaluate_holdout
    )
    return _with_predicted_share(
        features_df, "top_share", LinearModel.load(output.table("model"))
    ).select(
        *RACE_KEY, "cntyvtd", "contested", "top_share", "house_share", "predicted_share"
    )


def vote_share_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = LATEST_ELECTION,
) -> DataFrame:
    """Forecast each VTD's top race share in `year` from earlier elections.

    Statewide swing is not predictable, so the model forecasts VTDs relative to their state. Saves
    the model, along with its RMSE and that of a baseline that carries the previous share forward.
    """
    output = JobOutput(spark, out_dir)
    votes = top_race_votes(load_table(spark, data_dir, "election_returns"))
    series = _with_features(materialize(_share_series(votes)), FORECAST_FEATURES)
    prior_year = year - YEARS_BETWEEN_ELECTIONS

    train_df = series.filter(col("election_year") < prior_year)
    model = fit_ridge(
        train_df, [*FORECAST_FEATURES], "next.lean - lean", "next.votes", case=VTD_KEY
    )
    model.save(output.table("model"))

    prior_df = series.filter(col("election_year") == prior_year)
    forecast = _with_predicted_share(
        prior_df, "share", LinearModel.load(output.table("model"))
    ).selectExpr(
        *VTD_KEY,
        "share AS prior_share",
        "next.share AS actual_share",
        "predicted_share",
        "next.votes",
    )
    output.table("error").write(
        _errors_within_states(forecast.dropna(subset="actual_share"))
    )
    return forecast.drop("votes")


def _with_features(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    return df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in features.items()))


def _with_predicted_share(
    df: DataFrame, baseline_col: str, model: LinearModel
) -> DataFrame:
    return df.withColumn("predicted_share", clamp(col(baseline_col) + model.score()))


def _to_two_party_share(votes: DataFrame, prefix: str = "") -> DataFrame:
    """Replace the vote count columns with the two-party share and two-party vote total."""
    columns = {"share": two_party_share(), "votes": expr("dem_votes + rep_votes")}
    shares = votes.withColumns(
        {prefix + name: column for name, column in columns.items()}
    )
    return shares.drop("total_votes", "dem_votes", "rep_votes")


def _house_and_top_shares(returns: DataFrame) -> DataFrame:
    contested = expr("max(dem_votes) > 0 AND max(rep_votes) > 0")
    votes = party_votes(house_races(returns), [*RACE_KEY, "cntyvtd"])
    house = _to_two_party_share(
        with_group_totals(votes, RACE_KEY, contested=contested), "house_"
    )
    top = _to_two_party_share(top_race_votes(returns), "top_").filter("top_votes > 0")
    joined = house.join(top, [*ELECTION_KEY, "cntyvtd"])
    return joined.withColumn("house_share", expr("if(contested, house_share, NULL)"))


def _share_series(votes: DataFrame) -> DataFrame:
    """Return share, votes and lean per VTD and election.

    Each row also has the previous election's lean and the next election's share, votes and lean.
    """
    state_share = expr("try_divide(sum(dem_votes), sum(dem_votes + rep_votes))")
    shares = _to_two_party_share(
        with_group_totals(votes, ELECTION_KEY, state_share=state_share)
    )
    leans = shares.filter("votes > 0").withColumn("lean", expr("share - state_share"))
    return leans.withColumns(
        {
            "previous_lean": value_at_election_offset("lean", VTD_KEY, -1),
            "next": value_at_election_offset(
                struct("share", "votes", "lean"), VTD_KEY, 1
            ),
        }
    )


def _errors_within_states(forecast: DataFrame) -> DataFrame:
    """Compute vote-weighted RMSEs after subtracting each state's mean error."""
    prediction_cols = ("predicted_share", "prior_share")
    centered_sse = """
        sum(votes * pow({0} - actual_share, 2))
        - pow(sum(votes * ({0} - actual_share)), 2) / sum(votes) AS {0}"""
    state_errors = forecast.groupBy("statefp").agg(
        count("*").alias("n_rows"),
        F.sum("votes").alias("votes"),
        *(expr(centered_sse.format(name)) for name in prediction_cols),
    )
    rmse = "sqrt(abs(sum({0})) / sum(votes)) AS {0}_rmse"
    return state_errors.selectExpr(
        "coalesce(sum(n_rows), 0) AS n_rows", *map(rmse.format, prediction_cols)
    )
