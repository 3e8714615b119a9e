"""Test Poisson resampling for source mixing against the theoretical distribution."""

from itertools import accumulate, count
from math import exp, lgamma, log

import numpy as np
import pytest
from pyspark.sql.functions import col, length

from districtlens.llm.mixing import mix_sources, poisson_quantile, source_rates
from tests.llm.corpus import documents, make_edge_case_documents
from tests.support.tables import assert_rows_equal


@pytest.fixture
def skewed(spark):
    source_expr = (
        "CASE WHEN id < 16000 THEN 'web' WHEN id < 20000 THEN 'books' END AS source"
    )
    return spark.range(21_000).selectExpr("id AS doc_id", "'text' AS text", source_expr)


def test_poisson_quantile_matches_inverse_cdf(spark):
    def inverse_cdf(rate, draw):
        pmf = (exp(k * log(rate) - rate - lgamma(k + 1)) for k in count())
        return rate and next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > draw)

    draws = [1e-9, 0.1, 0.37, 0.5, 0.9, 0.999999]
    cases = [
        (rate, draw) for rate in (0.0, 1e-6, 0.3, 1.0, 7.5, 2000.0) for draw in draws
    ]
    quantiles_df = spark.createDataFrame(cases, "rate double, draw double")
    quantiles_df = quantiles_df.withColumn(
        "k", poisson_quantile(col("rate"), col("draw"))
    )
    assert_rows_equal(
        quantiles_df, [(*case, int(inverse_cdf(*case))) for case in cases]
    )


def test_source_proportions_match_weights(skewed, either_size):
    rates_df = source_rates(skewed, {"web": 1, "books": 3, "absent": 5}, epochs=2)
    mixed_pdf = mix_sources(skewed, rates_df).toPandas()
    source_counts = mixed_pdf.source.value_counts(dropna=False).to_dict()
    assert source_counts == pytest.approx({"web": 10_500, "books": 31_500}, rel=0.03)
    copy_counts = np.bincount(mixed_pdf.doc_id, minlength=20_000)[16_000:]
    assert copy_counts.var() == pytest.approx(copy_counts.mean(), rel=0.1)
    assert not mixed_pdf.duplicated(["doc_id", "copy_no"]).any()


def test_default_weights_reduce_source_skew(skewed):
    rates_df = source_rates(skewed, size=length("text")).drop("size")
    assert_rows_equal(
        rates_df, [("web", 4 / 7, 0.75), ("books", 2 / 7, 1.5), (None, 1 / 7, 3.0)]
    )


def test_shuffle_is_global_deterministic_and_uses_no_python_udfs(skewed, capsys):
    rates_df = source_rates(skewed)
    mixed_pdf = mix_sources(skewed, rates_df).toPandas()
    assert mixed_pdf.position.is_monotonic_increasing
    assert abs(np.corrcoef(mixed_pdf.doc_id, mixed_pdf.index)[0, 1]) < 0.03
    assert mixed_pdf.equals(mix_sources(skewed.repartition(7), rates_df).toPandas())
    assert not mixed_pdf.equals(mix_sources(skewed, rates_df, seed=1).toPandas())
    mix_sources(skewed, rates_df).explain()
    assert "Python" not in capsys.readouterr().out


def test_preserves_input_columns_for_edge_case_rows(spark, either_size):
    docs_df = make_edge_case_documents(spark)
    mixed_df = mix_sources(docs_df, source_rates(docs_df, epochs=40))
    assert mixed_df.columns == [*docs_df.columns, "copy_no", "rate", "position"]
    assert set(mixed_df.drop("copy_no", "rate", "position").collect()) == set(
        docs_df.collect()
    )
    rates_df = source_rates(docs_df, size=col("n_chars")).where("source = ''")
    assert_rows_equal(rates_df, [("", 0, 0.0, 1.0)])


def test_empty_input_and_empty_or_negative_weights(spark):
    docs_df = documents(spark, ["a"])
    assert mix_sources(docs_df.limit(0), source_rates(docs_df.limit(0))).isEmpty()
    assert mix_sources(docs_df, source_rates(docs_df, {})).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        source_rates(docs_df, {"source0": -1})
