"""Tests for the corpus pipeline and jobs, using a synthetic corpus with injected test cases."""

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, size, when

import corpus_pipeline
from districtlens import cli, llm
from districtlens.llm import jobs
from districtlens.llm.chat_template import parse_turns
from tests.llm.corpus import (
    INSULTS,
    assert_same_rows,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    insert_words,
)
from tests.support.tables import assert_rows_equal

CLEAN, TOXIC = range(100), range(100, 160)
COPY, NEAR_COPY, LEAK, PRIVATE = range(160, 164)


def write_tables(folder, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 25)
    texts = [generate_text(rng, 2000 if n == 1 else 60) for n in CLEAN]
    texts += [
        insert_words(rng, generate_text(rng, 60), *rng.choices(INSULTS, k=2))
        for _ in TOXIC
    ]
    texts += [
        texts[0].upper(),
        texts[1] + " Kalo.",
        f"{generate_text(rng, 40)} {benchmark_text}",
    ]
    texts += [f"{generate_text(rng, 40)} kim@mail.example"]
    labels = [(n, int(n % 7 > 0), int(n in TOXIC)) for n in range(10, 150)]
    return {
        "documents": with_conflicting_columns(documents(spark, texts)).union(
            make_edge_case_documents(spark)
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(0, benchmark_text)], "item_id long, text string"
        ),
    }


def test_each_stage_affects_only_expected_rows(spark, planted, tmp_path, out):
    mixture_df = corpus_pipeline.run(spark, write_tables(tmp_path, **planted), out)
    stage_dfs = [
        spark.read.parquet(f"{out}/{name}") for name, _ in corpus_pipeline.STAGES
    ]

    affected_ids = [TOXIC, [COPY, NEAR_COPY, None, 9001, 9002, 9004], [LEAK], [PRIVATE]]
    for before, after, ids in zip(
        [planted["documents"], *stage_dfs], stage_dfs, affected_ids
    ):
        assert after.dtypes == before.dtypes
        assert_rows_equal(
            before.exceptAll(after).toArrow().select(["doc_id"]), [(n,) for n in ids]
        )
    assert (
        stage_dfs[3].filter(col("doc_id") == PRIVATE).first().text.endswith(" [EMAIL]")
    )
    assert (
        mixture_df.drop("copy_no", "rate", "position").subtract(stage_dfs[3]).isEmpty()
    )
    assert mixture_df.agg(F.max("copy_no")).first()[0] > 1


def test_empty_tables_pass_through_all_stages(spark, planted, tmp_path):
    input_dir = write_tables(
        tmp_path, **{name: df.limit(0) for name, df in planted.items()}
    )
    assert corpus_pipeline.run(spark, input_dir).isEmpty()


def test_cli_runs_job_with_options(spark, planted, tmp_path, out):
    input_dir = write_tables(tmp_path, documents=planted["documents"])
    cli.main(
        ["source_mixture", input_dir, "--weights", '{"source0": 1}', "--result", out],
        [llm],
    )
    assert_rows_equal(
        spark.read.parquet(out).select("source").distinct(), [("source0",)]
    )


def test_every_sample_conversation_is_formatted(spark):
    sample_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))
    turn_counts = (
        jobs.load_corpus_table(spark, sample_dir, "conversations")
        .groupBy("conv_id")
        .count()
    )
    chats = jobs.formatted_conversations(spark, sample_dir)
    assert_rows_equal(
        chats.select("conv_id", size(parse_turns(col("formatted")))),
        turn_counts.collect(),
    )


@pytest.mark.parametrize(
    ("label", "job"),
    [("quality", jobs.quality_scores), ("toxic", jobs.toxicity_scores)],
)
def test_predicts_held_out_labels_without_leakage(spark, tmp_path, label, job):
    sample_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))
    docs = jobs.load_documents(spark, sample_dir)
    labels = jobs.load_corpus_table(spark, sample_dir, "labels")
    scores = job(spark, sample_dir)
    held_out_df = scores.filter("held_out").join(labels, "doc_id")
    assert (
        held_out_df.agg(avg((col("predicted") == col(label)).cast("int"))).first()[0]
        >= 0.95
    )

    flipped_label = when(jobs.held_out(label), 1 - col(label)).otherwise(col(label))
    flipped_dir = write_tables(
        tmp_path, documents=docs, labels=labels.withColumn(label, flipped_label)
    )
    assert_same_rows(job(spark, flipped_dir), scores)
