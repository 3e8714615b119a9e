"""Document-level toxicity scoring with a sentence-level support vector machine (SVM).

Labels may apply to single sentences or to long texts. Every sentence in a clean text is clean,
while a toxic text has at least one toxic sentence. Training therefore uses multiple-instance
learning (Andrews et al. 2002), alternating between selecting each text's highest-scoring sentences
on the executors and refitting the SVM to them.
"""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from math import log
from random import Random

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    when,
    xxhash64,
)

from districtlens.execution import materialize, repartition_for_compute
from districtlens.llm.frames import sample_per_class
from districtlens.llm.linear import fit_linear, logistic_loss
from districtlens.llm.sentence_svm import (
    MAX_WORD_LENGTH,
    SentenceSVM,
    SentenceScorer,
    fit_svm,
    build_lexicon_svm,
)
from districtlens.llm.text import Kernel, WordSplitter, map_texts

_TRAINING_PASSES = 2
_SENTENCES_PER_TEXT = 3
_SKETCH_SIZE = 8
# Log-likelihood ratio at which a word is equally likely to be toxic or overrepresented by chance.
_SIGNIFICANCE_THRESHOLD = 10.0
# Total calibration weight of the obfuscated toxic words, relative to that of the toxic texts.
_OBFUSCATED_SHARE = 0.1
# A letter that is very rare in real words and is not stripped by any word normalization.
_NOISE_CHAR = "ǂ"


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence-level SVM and the logistic calibration that maps its scores to probabilities."""

    machine: SentenceSVM | None
    slope: float
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the toxicity probability. A text with no words scores like a clean sentence."""
        svm, raw_score = self.machine, lit(0.0)
        if svm:
            raw_score = map_texts(lambda: SentenceScorer(svm).evidence, "double", text)
        return 1 / (1 + exp(-(self.slope * raw_score + self.intercept)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the columns score (0 to 1) and predicted (1 if score >= 0.5, otherwise 0).

    Scores depend only on the text, so duplicate rows and rows with null ids are scored normally.
    """
    scored = docs.withColumn("score", model.score(col("text")))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the documents that score below 0.5, unchanged."""
    return docs.filter(model.score(col("text")) < 0.5)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_class: int = 2000,
    n_landmarks: int = 288,
) -> ToxicityModel:
    """Train a model from `labels` (doc_id, label: 1 toxic, 0 clean) and the texts in `docs`.

    Samples at most `texts_per_class` texts per label. Two thirds of the landmarks are the words
    most predictive of toxicity; the rest are clean words that cause false positives. If the labels
    carry no signal, the model predicts approximately the toxic class prior for every text, which
    is below 0.5 unless toxic labels are the majority.
    """
    sampled_labels, class_sizes = sample_per_class(labels, texts_per_class)
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    texts, sample_sizes = _drop_near_duplicates(texts)
    lexicon = (
        _find_toxic_words(texts, sample_sizes, 2 * n_landmarks // 3)
        if all(sample_sizes)
        else {}
    )
    if not lexicon:
        return ToxicityModel(
            None, 0.0, log((class_sizes[1] + 0.5) / (class_sizes[0] + 1))
        )

    svm, negatives = build_lexicon_svm(lexicon), set()
    for iteration in range(_TRAINING_PASSES):
        positives, hard_negatives = _select_training_sentences(
            texts, svm, trust_margins=iteration > 0
        )
        negatives.update(hard_negatives)
        scorer = SentenceScorer(svm)
        obfuscated = _obfuscate_words(word for word, _ in scorer.worst_words(positives))
        loss_by_word = Counter()
        for word, score in scorer.worst_words(hard_negatives):
            loss_by_word[word] += max(score, 0) ** 2
        false_positives = dict(
            loss_by_word.most_common(n_landmarks // 3 // _TRAINING_PASSES)
        )
        landmarks = sorted({*svm.landmarks, *false_positives})
        svm = fit_svm(positives + obfuscated, sorted(negatives), landmarks)
    class_weights = [class_sizes[label] / sample_sizes[label] for label in (0, 1)]
    return _calibrate_model(svm, texts, class_weights, obfuscated)


def _drop_near_duplicates(texts: DataFrame) -> tuple[DataFrame, list[int]]:
    """Remove near-duplicates from the sample and return it with its row count per label.

    Otherwise, many duplicates of one toxic text would make all of its words appear toxic.
    """
    sketch = map_texts(_make_minhash_kernel, "array<long>", col("text")).alias("sketch")
    example_id = xxhash64("doc_id", "label").alias("example")
    texts = materialize(
        repartition_for_compute(texts).select(example_id, "label", "text", sketch)
    )
    seen_hashes = (set(), set())
    duplicate_ids = []
    sample_sizes = [0, 0]
    for row in sorted(texts.drop("text").collect()):
        if 2 * len(seen_hashes[row.label].intersection(row.sketch)) > max(
            len(row.sketch), _SKETCH_SIZE
        ):
            duplicate_ids.append(row.example)
        else:
            sample_sizes[row.label] += 1
        seen_hashes[row.label].update(row.sketch)
    return texts.filter(~col("example").isin(duplicate_ids)), sample_sizes


def _make_minhash_kernel() -> Kernel:
    splitter = WordSplitter()

    def compute_sketches(texts: list[str]) -> list[np.ndarray]:
        words = splitter(texts)
        starts = np.flatnonzero(words.text[:-4] == words.text[4:])
        shingles = splitter.hash_ranges(words.hashes, starts, starts + 5).view(np.int64)
        text_offsets = np.searchsorted(words.text[starts], np.arange(1, len(texts)))
        return [
            np.unique(text_shingles)[:_SKETCH_SIZE]
            for text_shingles in np.split(shingles, text_offsets)
        ]

    return compute_sketches


def _find_toxic_words(
    texts: DataFrame, sample_sizes: list[int], max_words: int
) -> dict[str, float]:
    """Return the words most overrepresented in toxic texts, each with a confidence from 0 to 1."""
    pattern = lit(rf"[\p{{L}}\p{{M}}\p{{Nd}}]{{2,{MAX_WORD_LENGTH}}}")
    words = array_distinct(regexp_extract_all(lower("text"), pattern, 0))
    word_stats = texts.select("label", explode(words).alias("word")).groupBy("word")
    word_stats = word_stats.agg(count("*").alias("n"), avg("label").alias("share"))
    toxic_rate = col("share")
    base_rate = sample_sizes[1] / sum(sample_sizes)
    log_likelihood_ratio = col("n") * (
        toxic_rate * F.log(toxic_rate / base_rate)
        + when(
            toxic_rate < 1, (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - base_rate))
        ).otherwise(0)
    )
    overrepresented = word_stats.filter(toxic_rate > base_rate).select(
        "word", log_likelihood_ratio.alias("surprise")
    )
    top_words = (
        overrepresented.orderBy(desc("surprise"), "word").limit(max_words).collect()
    )
    return {
        word: llr**2 / (llr**2 + _SIGNIFICANCE_THRESHOLD**2) for word, llr in top_words
    }


def _select_training_sentences(
    texts: DataFrame, svm: SentenceSVM, trust_margins: bool
) -> tuple[list[str], list[str]]:
    """Return the top-scoring sentences of toxic texts (positives) and clean texts (hard negatives)."""

    def make_kernel() -> Kernel:
        scorer = SentenceScorer(svm)
        return lambda batch: scorer.worst_sentences(batch, _SENTENCES_PER_TEXT)

    top_sentences = map_texts(
        make_kernel, "array<struct<sentence: string, margin: double>>", col("text")
    )
    candidates = texts.select(
        "label", posexplode(top_sentences).alias("place", "worst")
    )
    is_confident = lit(trust_margins) & (col("worst.margin") > 0)
    candidates = candidates.filter(expr("label = 0 OR place = 0") | is_confident)
    rows = sorted(candidates.select("worst.sentence", "label").collect())
    return tuple(
        [row.sentence for row in rows if row.label == label] for label in (1, 0)
    )


def _obfuscate_words(words: Iterable[str]) -> list[str]:
    """Insert a noise character into each word of 4+ characters; these must still score as toxic."""
    rng = Random(0)
    insertions = (
        (word, rng.randrange(1, len(word))) for word in words if len(word) >= 4
    )
    return [
        f"{word[:position]}{_NOISE_CHAR}{word[position:]}"
        for word, position in insertions
    ]


def _calibrate_model(
    svm: SentenceSVM,
    texts: DataFrame,
    class_weights: list[float],
    obfuscated: list[str],
) -> ToxicityModel:
    """Calibrate with Platt scaling (Platt 1999). `class_weights` are inverse sampling rates."""
    score_col = map_texts(lambda: SentenceScorer(svm).evidence, "double", col("text"))
    labels, raw_scores = np.array(sorted(texts.select("label", score_col).collect())).T
    sample_weights = np.array(class_weights)[labels.astype(int)] / min(class_weights)
    if obfuscated:
        obfuscated_weight = (
            _OBFUSCATED_SHARE * sample_weights[labels == 1].sum() / len(obfuscated)
        )
        raw_scores = np.append(raw_scores, SentenceScorer(svm).evidence(obfuscated))
        labels = np.append(labels, np.ones(len(obfuscated)))
        sample_weights = np.append(
            sample_weights, np.full(len(obfuscated), obfuscated_weight)
        )
    signed_features = (
        np.column_stack([raw_scores, np.ones(len(labels))]) * (2 * labels - 1)[:, None]
    )
    slope, intercept = fit_linear(
        signed_features, logistic_loss, np.array([0.1, 0.01]), sample_weights
    )
    return ToxicityModel(svm, float(slope), float(intercept))
