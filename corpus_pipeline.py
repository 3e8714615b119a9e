"""Build a training mixture from raw documents: python corpus_pipeline.py DATA_DIR OUT_DIR.

Each stage consumes the full output of the previous one. That output is written to Parquet and read
back, so losing an executor never recomputes an earlier stage. Input may have extra columns and
nulls in any column; see each operator's docstring for how they are handled. Empty input produces
empty output.
"""

import argparse
import uuid
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from districtlens.execution import get_checkpoint_dir
from districtlens.llm.decontamination import drop_contaminated
from districtlens.llm.jobs import load_corpus_table, load_documents, load_toxicity_model
from districtlens.llm.mixing import mix_sources, source_rates
from districtlens.llm.pii import redact_pii
from districtlens.llm.simhash import drop_near_duplicates
from districtlens.llm.toxicity import drop_toxic
from districtlens.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the labels in `sf_dir`. Empty texts are kept."""
    return drop_toxic(docs, load_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update n_chars. No documents are dropped."""
    return redact_pii(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size."""
    return mix_sources(docs, source_rates(docs, size=col("n_chars")))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage writes to a new subdirectory of `out_dir` named after the stage. By default,
    `out_dir` is created under `spark.checkpoint.dir`.
    """
    out_dir = out_dir or join(get_checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(join(out_dir, name))
        docs = spark.read.parquet(join(out_dir, name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="a new folder for the table of each stage")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    arguments = parser.parse_args()
    run(build_session(arguments.local), arguments.data_dir, arguments.out_dir)
