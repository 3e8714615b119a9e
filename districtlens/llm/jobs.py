"""Jobs that run each operator over the full tables in a data directory.

Input tables: documents (doc_id, text, lang, source, n_chars), labels (doc_id, quality, toxic),
benchmark (item_id, text), embeddings (vec_id, embedding) and conversations (conv_id, turn, role,
text).
"""

from collections.abc import Mapping
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, struct, transform

from districtlens.execution import materialize, repartition_for_compute
from districtlens.llm import neighbours, pii, quality, secret_scan, simhash, toxicity
from districtlens.llm.chat_layouts import normalize_turns, collect_turns
from districtlens.llm.chat_template import format_chats
from districtlens.llm.decontamination import find_leaks
from districtlens.llm.mixing import mix_sources, source_rates
from districtlens.llm.spans import span_report
from districtlens.llm.token_counts import Vocabulary, count_tokens
from districtlens.sources.storage import list_input_files

# For each label: the number of folds, and the fold that is held out of training.
FOLDS = {"quality": (3, 1), "toxic": (5, 0)}

# Parquet sizes worth repartitioning. Smaller tables are fast; larger ones have several row groups.
_REPARTITION_BYTE_RANGE = range(4 * 2**20, 256 * 2**20)


def load_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(join(data_dir, f"{table_name}.parquet"))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents, repartitioning a small table with few files to avoid idle cores."""
    docs = load_corpus_table(spark, data_dir, "documents")
    files = list_input_files(docs)
    n_cores = spark.sparkContext.defaultParallelism
    if 0 < 2 * len(files) <= n_cores:
        (total_bytes,) = (
            spark.read.load(files, "binaryFile")
            .coalesce(1)
            .agg(F.sum("length"))
            .first()
        )
        if total_bytes in _REPARTITION_BYTE_RANGE:
            return materialize(repartition_for_compute(docs, "doc_id", tasks=n_cores))
    return docs


def held_out(label: str) -> Column:
    """Return whether a document is in the holdout fold for `label`, based on a checksum of its id."""
    n_folds, holdout_fold = FOLDS[label]
    return (crc32(col("doc_id").cast("string")) % n_folds == holdout_fold).alias(
        "held_out"
    )


def load_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Load (doc_id, label) for the documents that are not held out."""
    labels = load_corpus_table(spark, data_dir, "labels").filter(~held_out(label))
    return labels.select("doc_id", col(label).alias("label"))


def load_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the training labels in the data directory."""
    labels = load_training_labels(spark, data_dir, "toxic")
    return toxicity.fit_toxicity(
        load_corpus_table(spark, data_dir, "documents"), labels
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate each document's passwords, keys and other high-entropy strings."""
    docs = load_documents(spark, data_dir)
    spans = secret_scan.secret_spans(
        col("text"), secret_scan.calibrate_thresholds(docs)
    )
    return span_report(docs, spans, secret_scan.BASE_KINDS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a pairwise ranker fitted on the training labels."""
    docs = load_documents(spark, data_dir)
    labels = load_training_labels(spark, data_dir, "quality")
    ranker = quality.fit_ranker(docs, quality.preferences_from_labels(labels))
    utilities = materialize(
        docs.select("doc_id", ranker.utility(col("text")).alias("utility"))
    )
    predictions = quality.add_quality_predictions(
        utilities, quality.find_threshold_quantile(utilities, labels)
    )
    return predictions.select("doc_id", held_out("quality"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item, verbatim or with substituted values."""
    benchmark = load_corpus_table(spark, data_dir, "benchmark")
    return find_leaks(load_documents(spark, data_dir), benchmark)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity based on its most toxic sentences."""
    docs = load_documents(spark, data_dir)
    scored = toxicity.score_toxicity(docs, load_toxicity_model(spark, data_dir))
    return scored.select("doc_id", held_out("toxic"), "score", "predicted")


def sentence_token_counts(
    spark: SparkSession,
    data_dir: str,
    rule: str = "middle",
    tokenizers: str | None = None,
) -> DataFrame:
    """Count each document's tokens and attribute them to its sentences."""
    vocabulary = Vocabulary.load(folder=tokenizers)
    token_counts = count_tokens(load_documents(spark, data_dir), vocabulary, rule=rule)
    sentences = transform("sections", lambda section: section.dropFields("name"))
    return token_counts.select("doc_id", "n_tokens", sentences.alias("sentences"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat template to each conversation and compute its loss mask."""
    parts = collect_turns(load_corpus_table(spark, data_dir, "conversations"))
    chats = format_chats(normalize_turns(parts.withColumn("record", struct("turns"))))
    return chats.select("conv_id", "part", "formatted", "loss_mask")


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the `k` nearest neighbours of each embedding whose id is divisible by `query_every`."""
    vectors = load_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % query_every == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, k).neighbours


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate each document's PII: addresses, phone numbers, cards and accounts."""
    docs = load_documents(spark, data_dir)
    return span_report(docs, pii.pii_spans(col("text")), pii.BASE_KINDS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(load_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle the documents so each source's share of characters matches its weight.

    By default, a source's weight is the square root of its character count.
    """
    docs = load_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, source_rates(docs, weights, size=col("n_chars")), seed)
