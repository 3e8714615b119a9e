"""Tests for percentages, field names, row filters and attribute joins."""

import pytest

from districtlens.functions.shares import percentage, whole_percent, winner
from districtlens.operators.clustering import fit_centres, nearest_centre
from districtlens.operators.fields import short_names, stack_vintages
from districtlens.operators.joins import (
    UnknownLayerError,
    join_attributes,
    join_tables,
    query_layers,
)
from districtlens.operators.selection import (
    drop_unmatched,
    filter_name_within,
    select_district,
)
from tests.support.tables import as_tuples, assert_rows_equal


def test_whole_percentages_are_rounded_once(spark):
    # (numerator, denominator, percentage rounded half up, legacy percentage as previously published)
    cases = [
        (243, 389, 62, 62),
        (23, 40, 58, 58),
        (14, 112, 13, 12),
        (35, 200, 18, 17),
        (65, 200, 33, 32),
        (153, 408, 38, 37),
        (166, 400, 42, 41),
        (217, 280, 78, 78),
        (106, 326, 33, 33),
        (3, 3, 100, 100),
        (210, 336, 63, 63),
        (3, 2, 150, 150),
        (0, 0, 0, 0),
        (None, 5, 0, 0),
        (5, None, 0, 0),
    ]
    df = spark.createDataFrame([case[:2] for case in cases], "a int, b int")
    assert_rows_equal(
        df.select("*", whole_percent("a", "b"), whole_percent("a", "b", "legacy")),
        cases,
    )
    zero_total_df = df.filter("b = 0").select(
        whole_percent("a", "b", missing=None), percentage("a", "b")
    )
    assert_rows_equal(zero_total_df, [(None, None)])


def test_winner(spark):
    cases = [
        (3, 2, 1, "R"),
        (1, 1, 2, "L"),
        (4, 4, 1, "tie"),
        (0, 0, 0, None),
        (None, 1, 0, "D"),
    ]
    df = spark.createDataFrame([case[:3] for case in cases], "r int, d int, l int")
    assert_rows_equal(df.select("*", winner({"R": "r", "D": "d", "L": "l"})), cases)


def test_short_names_stay_unique_within_ten_characters():
    names = list(short_names(f"population.{number}" for number in range(102)).values())
    assert names[:2] + names[9:11] == [
        "population",
        "populati_1",
        "populati_9",
        "populati10",
    ]
    assert names[100] == "populat100"
    assert short_names(["fid", "FID"]) == {"fid": "fid", "FID": "FID_1"}


def test_stack_vintages_fills_missing_columns_with_null(spark):
    dfs_by_year = {
        2010: spark.createDataFrame([("007",)], "code10 string"),
        2012: spark.createDataFrame([(5, "008")], "extra int, code string"),
    }
    stacked = stack_vintages(dfs_by_year, lambda _, name: name.removesuffix("10"))
    assert_rows_equal(stacked, [("007", None, 2010), ("008", 5, 2012)])


def test_selection_filters(spark):
    names = ["QUORVANE", "VANE", "", "QUORVANES", "vane", None, "027", " 27", "270"]
    df = spark.createDataFrame([(name,) for name in names], "name string")
    assert_rows_equal(
        filter_name_within(df, "name", "QUORVANE"), [("QUORVANE",), ("VANE",), ("",)]
    )
    assert_rows_equal(select_district(df, "NAME", "27"), [("027",), (" 27",)])
    assert_rows_equal(drop_unmatched(df, "name"), [(name,) for name in names if name])


def test_duplicate_join_keys_fan_out_table_rows_but_not_features(spark):
    left = spark.createDataFrame([("07",), ("7",), (None,)], "key string")
    right = spark.createDataFrame(
        [("07", 2), ("07", 1), (None, 3)], "key string, line int"
    )
    unmatched = [("7", None), (None, None)]
    assert_rows_equal(
        join_tables(left, right, "key"), [("07", 1), ("07", 2), *unmatched]
    )
    assert_rows_equal(
        join_attributes(left, right, ["key"], ["key"], ["line"]),
        [("07", 1), *unmatched],
    )
    uppercase_left = left.toDF("KEY")
    assert_rows_equal(
        join_attributes(uppercase_left, right, ["KEY"], ["key"]),
        [("07", 1), *unmatched],
    )


def test_query_layers_is_case_insensitive_and_preserves_temp_views(spark):
    spark.range(99).createOrReplaceTempView("numbers")
    statement = "SELECT ID, '{a}' FROM NUMBERS ORDER BY id DESC;"
    result = query_layers(spark, statement, {"Numbers": spark.range(2)})

    assert as_tuples(result) == [(1, "{a}"), (0, "{a}")]
    assert [view.viewName for view in spark.sql("SHOW VIEWS").collect()] == ["numbers"]
    assert spark.table("numbers").count() == 99
    spark.catalog.dropTempView("numbers")


def test_unknown_layer_error_includes_layer_name(spark):
    with pytest.raises(UnknownLayerError, match="`roads`; bound are rivers"):
        query_layers(spark, "SELECT * FROM roads", {"rivers": spark.range(2)})


@pytest.mark.parametrize(
    "values", [[], [0.5, 0.5], [0.1, 0.1000001, 0.1000002, 0.9] * 2]
)
def test_k_means_caps_cluster_count_at_distinct_row_count(spark, values):
    df = spark.createDataFrame(
        [(value, 1 - value) for value in values], "a double, b double"
    )
    clusters = df.select(
        nearest_centre(df.columns, fit_centres(df, df.columns, 4))
    ).distinct()
    assert_rows_equal(clusters, [(number + 1,) for number in range(len(set(values)))])
