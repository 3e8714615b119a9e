"""Tests for the estimation jobs: results stay within error bounds or fit held-out data."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pandas as pd
import pytest

from districtlens.plans import classes, group_voting, predictions
from districtlens.sources.stored import JobOutput
from tests.support import brute_force as bf
from tests.support import expected as want
from tests.support.tables import InputTables, as_tuples, assert_rows_equal, group_rows


def major(votes):
    return votes["D"] + votes["R"]


def dem_share(votes):
    return want.share(votes["D"], major(votes))


def get_top_race_votes(tables):
    tallies = want.tallies(tables, want.TOP_OFFICE_PATTERN).items()
    return {
        (state, year, key): votes
        for (state, year, _, key), votes in tallies
        if major(votes)
    }


def rmse(errors, weights):
    return np.sqrt(np.average(np.square(errors), weights=weights))


def scatter(values):
    return np.square(values - np.mean(values, axis=0)).sum()


def test_approx_share_quantiles(spark, tables):
    shares_by_group = defaultdict(list)
    for (_, year, office, _), votes in want.tallies(tables, "(?s).*").items():
        if votes.total():
            shares_by_group[year, office].append(votes["D"] / votes.total())
    rows = as_tuples(classes.approx_share_quantiles(spark, tables.path))

    expected = [
        (*key, pct, len(shares_by_group[key]))
        for key in shares_by_group
        for pct in (20, 40, 60, 80)
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    for year, office, pct, n, quantile in rows:
        shares = sorted(shares_by_group[year, office])
        ranks = range(
            bisect_left(shares, quantile) + 1, bisect_right(shares, quantile) + 1
        )
        assert min(abs(rank - n * pct / 100) for rank in ranks) <= 0.01 * n + 1


def test_approx_precinct_counts(spark, tables):
    exact_counts = tables.sql("""
        SELECT office, election_year, count(*),
               count(DISTINCT (statefp, cntyvtd)) FILTER (cntyvtd <> '')
        FROM election_returns GROUP BY office, ROLLUP (election_year)""")
    expected = {
        row[:3]: pytest.approx(row[3], rel=0.05) for row in as_tuples(exact_counts)
    }
    rows = as_tuples(classes.approx_precinct_counts(spark, tables.path))
    assert {row[:3]: row[3] for row in rows} == expected


def min_within_class_scatter(values, n_classes):
    @cache
    def min_cost(start, n_remaining):
        breaks = [
            i
            for i in range(start + 1, len(values))
            if n_remaining > 1 and values[i] > values[i - 1]
        ]
        split_costs = (
            scatter(values[start:stop]) + min_cost(stop, n_remaining - 1)
            for stop in breaks
        )
        return min([scatter(values[start:]), *split_costs])

    return min_cost(0, n_classes)


def test_natural_breaks(spark, tables):
    percents_by_state = defaultdict(list)
    for geoid, (adults, hispanic) in want.get_complete_adult_counts(tables).items():
        if adults > 0 and hispanic <= adults:
            percents_by_state[geoid[:4],].append(want.percent(hispanic, adults))
    rows_by_state = group_rows(
        sorted(classes.natural_breaks(spark, tables.path).collect()), "statefp"
    )

    assert rows_by_state.keys() == percents_by_state.keys()
    for state, rows in rows_by_state.items():
        values = sorted(percents_by_state[state])
        bins = [
            [v for v in values if row.low_perc <= v <= row.high_perc] for row in rows
        ]
        assert sum(bins, []) == values and len(bins) == min(5, len(set(values)))
        expected = [
            (n, b[0], b[-1], len(b), len(values)) for n, b in enumerate(bins, 1)
        ]
        assert [row[1:] for row in rows] == expected
        assert sum(map(scatter, bins)) == pytest.approx(
            min_within_class_scatter(values, 5)
        )


def test_tract_clusters(spark, tables, out):
    expected = {}
    for row in tables.rows("census_total"):
        cells = np.array(list(vars(row).values())[3:], dtype=float)
        age_bands = cells[2:25] + cells[26:]
        if age_bands.sum() > 0:
            expected[row.geoid2] = (
                np.add.reduceat(age_bands, [0, 4, 10, 17]) / age_bands.sum()
            )
    result = classes.tract_clusters(spark, tables.path, out)
    assert_rows_equal(
        result.drop("cluster_no"), [(k, *v.tolist()) for k, v in expected.items()]
    )

    rows = result.collect()
    points = np.array([r[1:5] for r in rows])
    labels = np.array([r.cluster_no for r in rows])
    clusters = [points[labels == cluster_no] for cluster_no in (1, 2, 3, 4)]
    distances = [
        np.linalg.norm(points - cluster.mean(axis=0), axis=1) for cluster in clusters
    ]
    assert np.mean(np.argmin(distances, axis=0) + 1 == labels) >= 0.99
    assert sum(map(scatter, clusters)) <= scatter(points) / 4
    expected_clusters = [
        (n, *c.mean(axis=0).tolist(), len(c)) for n, c in enumerate(clusters, 1)
    ]
    assert_rows_equal(JobOutput(spark, out).table("clusters").read(), expected_clusters)


def test_polarized_voting_regression(spark, tables):
    vtds = bf.with_regions(sorted(tables.rows("vtd_shapes"), key=lambda vtd: vtd.fid))
    counts = want.get_complete_adult_counts(tables)
    adults = defaultdict(lambda: np.zeros(2))
    for tract in (
        tract for tract in tables.rows("tracts_2010") if tract.geoid in counts
    ):
        point = want.internal_point(tract)
        containing_vtds = (
            v.cntyvtd for v, r in vtds if v.statefp == tract.statefp and r.holds(point)
        )
        adults[tract.statefp, next(containing_vtds, None)] += counts[tract.geoid]
    points_by_election = defaultdict(list)
    expected = []
    for (state, year, key), votes in get_top_race_votes(tables).items():
        total, hispanic = adults[state, key]
        if total:
            points_by_election[state, year].append(
                (hispanic / total, dem_share(votes), major(votes))
            )
    for election, points in points_by_election.items():
        x, y, weights = np.transpose(points)
        fitted_endpoints = None, None
        if len(set(x)) > 1:
            fitted_endpoints = np.polyval(
                np.polyfit(x, y, 1, w=weights**0.5), [0, 1]
            ).tolist()
        expected.append((*election, len(x), *fitted_endpoints))
    assert_rows_equal(
        group_voting.polarized_voting_regression(spark, tables.path), expected
    )


def test_vtd_demographics(spark, tables):
    total, hispanic = (
        want.adults(tables, f"census_{n}", True) for n in ("total", "hispanic")
    )
    features = (f for f in tables.rows("vtd_shapes") if f.cntyvtd and f.geom)
    deduplicated = {(f.statefp, f.cntyvtd, bf.segments_of(f.geom)): f for f in features}
    vtds = bf.with_regions(deduplicated.values())
    sums = defaultdict(lambda: np.zeros(4))
    for vtd, _ in vtds:
        sums[vtd.statefp, vtd.cntyvtd][3] += bf.area(vtd.geom)
    complete_counts = want.get_complete_adult_counts(tables)
    for tract, region, tract_area in want.projected_tracts(tables):
        overlaps = [
            (v, region.common_area(other))
            for v, other in vtds
            if v.statefp == tract.statefp
        ]
        total_area, adults = max(
            tract_area, sum(area for _, area in overlaps)
        ), total.get(tract.geoid, 0)
        densities = (
            np.array([adults, min(adults, hispanic.get(tract.geoid, 0))]) / total_area
        )
        for vtd, area in overlaps:
            sums[vtd.statefp, vtd.cntyvtd] += area * np.append(
                densities, [tract.geoid in complete_counts, 0]
            )
    expected = [
        (
            *vtd,
            adults,
            hispanic_adults,
            want.share(hispanic_adults, adults),
            covered_area / vtd_area,
        )
        for vtd, (adults, hispanic_adults, covered_area, vtd_area) in (
            (vtd, n.tolist()) for vtd, n in sums.items()
        )
    ]
    result = group_voting.vtd_demographics(spark, tables.path)
    assert_rows_equal(result.dropna(subset="cntyvtd"), expected, tolerance=1e-5)

    adults_by_state = Counter()
    for geoid, adults in total.items():
        adults_by_state[geoid[:4]] += float(adults)
    assert_rows_equal(
        result.groupBy("statefp").sum("adults"), adults_by_state.items(), tolerance=1e-3
    )


def test_inferred_rates_reconcile_with_observed_rates(spark, tables):
    vtds = group_voting.precinct_group_vote_inference(spark, tables.path).toPandas()
    keys = vtds[["statefp", "election_year", "cntyvtd"]].itertuples(index=False)
    reported_keys = {
        (state, year, key)
        for state, year, _, key in want.tallies(tables, want.TOP_OFFICE_PATTERN)
    }
    assert sorted(keys) == sorted(key for key in reported_keys if key[2])
    for column in (*group_voting.TURNOUT_COLUMNS, *group_voting.SUPPORT_COLUMNS):
        estimated = vtds.dropna(subset=column)
        assert (
            len(estimated)
            and estimated.eval("basis == 'sound' and total_votes <= adults").all()
        )
        assert estimated.eval(
            f"0 <= {column}_low <= {column} <= {column}_high <= 1"
        ).all()

    filled = vtds.fillna(0)
    hispanic_voters = filled.hispanic_share * filled.hispanic_turnout
    other_voters = (1 - filled.hispanic_share) * filled.other_turnout
    dem_voters = (
        hispanic_voters * filled.hispanic_support + other_voters * filled.other_support
    )
    assert np.allclose(hispanic_voters + other_voters, filled.turnout)
    assert np.allclose(dem_voters, filled.turnout * filled.dem_share)


def test_estimates_are_null_without_valid_demographics(spark):
    cases = {
        "sound": (100.0, 1.0),
        "no_shape": (None, None),
        "no_adults": (0.0, 1.0),
        "partly_counted": (100.0, 0.5),
        "more_votes_than_adults": (59.0, 1.0),
    }
    rows = [(name, *case) for name, case in cases.items()]
    vtds_df = spark.createDataFrame(
        rows, "cntyvtd string, adults double, coverage double"
    ).selectExpr(
        *("*", "'0001' AS statefp", "2012 AS election_year", "0.4D AS hispanic_share"),
        *("60L AS total_votes", "25L AS dem_votes", "35L AS rep_votes"),
    )
    for row in group_voting.infer_group_votes(vtds_df).collect():
        estimates = (
            row.hispanic_turnout_low,
            row.other_turnout,
            row.hispanic_support_high,
        )
        assert row.basis == row.cntyvtd
        assert all((value is not None) == (row.basis == "sound") for value in estimates)


def test_inference_recovers_latent_rates(spark):
    rng, n = np.random.default_rng(1), 2000
    means = dict(
        hispanic_turnout=0.35,
        other_turnout=0.6,
        hispanic_support=0.75,
        other_support=0.3,
    )
    true_rates = pd.DataFrame(
        {name: rng.normal(mean, 0.06, n) for name, mean in means.items()}
    )
    share = np.append(rng.beta(1, 1.5, n - 2), [0, 1])
    hispanic_votes = 5000 * share * true_rates.hispanic_turnout
    other_votes = 5000 * (1 - share) * true_rates.other_turnout
    dem_votes = (
        hispanic_votes * true_rates.hispanic_support
        + other_votes * true_rates.other_support
    )
    votes = pd.DataFrame(
        {"total_votes": hispanic_votes + other_votes, "dem_votes": dem_votes}
    ).astype(int)
    vtds = votes.eval("rep_votes = total_votes - dem_votes").assign(
        statefp="0001",
        election_year=2012,
        cntyvtd=range(n),
        adults=5000.0,
        hispanic_share=share,
    )
    vtds = spark.createDataFrame(vtds.assign(coverage=1.0))

    inferred = group_voting.infer_group_votes(vtds).sort("cntyvtd").toPandas()

    for name, mean in means.items():
        assert inferred[name].isna().sum() == 1
        assert (
            0.85
            < true_rates[name]
            .between(inferred[f"{name}_low"], inferred[f"{name}_high"])
            .mean()
            < 0.95
        )
        assert (inferred[name] - true_rates[name]).abs().mean() < 0.9 * (
            mean - true_rates[name]
        ).abs().mean()


def test_impute_uncontested_races(spark, tables, out):
    race_totals = defaultdict(Counter)
    top_race_votes = get_top_race_votes(tables)
    expected = []
    weights = {}
    for row in want.get_returns_for_offices(tables, want.HOUSE_OFFICE_PATTERN):
        race_totals[row.statefp, row.election_year, row.office][row.party] += (
            row.votes or 0
        )
    for (*race, key), votes in want.tallies(tables, want.HOUSE_OFFICE_PATTERN).items():
        if top_votes := top_race_votes.get((*race[:2], key)):
            contested = all(race_totals[*race][party] > 0 for party in "DR")
            house_share = dem_share(votes) if contested else None
            expected.append((*race, key, contested, dem_share(top_votes), house_share))
            weights[*race, key] = major(votes)
    result = predictions.impute_uncontested_races(spark, tables.path, out)
    assert_rows_equal(result.drop("predicted_share"), expected)

    rows = result.collect()
    assert all(0 <= row.predicted_share <= 1 for row in rows)
    labeled = [
        (*row[5:], weights[row[:4]]) for row in rows if row.house_share is not None
    ]
    baseline, actual, predicted, votes = np.transpose(labeled)
    assert rmse(predicted - actual, votes) <= rmse(baseline - actual, votes)
    holdout_metrics = JobOutput(spark, out).table("held_out_error").read().first()
    assert 0 < holdout_metrics.n_rows < len(labeled)
    assert holdout_metrics.predicted_share_rmse <= 1.05 * holdout_metrics.top_share_rmse


def test_vote_share_forecast(spark, tables, out):
    top_race_votes = get_top_race_votes(tables)
    target_votes = defaultdict(
        Counter,
        {(s, key): v for (s, year, key), v in top_race_votes.items() if year == 2014},
    )
    expected = [
        (state, key, dem_share(votes), dem_share(target_votes[state, key]))
        for (state, year, key), votes in top_race_votes.items()
        if year == 2012
    ]
    result = predictions.vote_share_forecast(spark, tables.path, out)
    assert_rows_equal(result.drop("predicted_share"), expected)

    state_groups = group_rows(result.dropna().collect(), "statefp").values()
    weights = [[major(target_votes[row[:2]]) for row in rows] for rows in state_groups]
    metrics = JobOutput(spark, out).table("error").read().first()
    for column in ("predicted_share", "prior_share"):
        errors = [
            np.array([row[column] - row.actual_share for row in rows])
            for rows in state_groups
        ]
        centred = np.hstack(
            [e - np.average(e, weights=w) for e, w in zip(errors, weights)]
        )
        assert metrics[f"{column}_rmse"] == pytest.approx(
            rmse(centred, np.hstack(weights))
        )
    assert metrics.predicted_share_rmse <= 1.05 * metrics.prior_share_rmse


def test_forecast_has_no_target_leakage(spark, world, tmp_path):
    rng = random.Random(2)
    perturbed_returns = [
        vars(row)
        | ({"votes": rng.randint(0, 500)} if row.election_year == 2014 else {})
        for row in world.rows("election_returns")
    ]
    original_forecast, perturbed_forecast = (
        predictions.vote_share_forecast(spark, tables.path)
        .drop("actual_share")
        .collect()
        for tables in (
            world,
            InputTables.write(tmp_path, {"election_returns": perturbed_returns}),
        )
    )
    assert sorted(original_forecast) == sorted(perturbed_forecast)
