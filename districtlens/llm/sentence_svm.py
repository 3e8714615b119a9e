"""A sentence-level support vector machine with a subsequence kernel and Nystroem landmarks.

The kernel of two sentences is the sum of the subsequence kernel over all pairs of their distinct
words, and each landmark is a one-word sentence. As a result, a sentence's margin is a sum over its
words, repeating a harmless word cannot make it toxic, and a task evaluates the kernel only once
per word.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from districtlens.llm.linear import fit_linear, squared_hinge_loss
from districtlens.llm.respellings import generate_respellings
from districtlens.llm.string_kernel import LandmarkKernel
from districtlens.llm.text import LINE_BREAK, SPACE, STOP, WordBatch, WordSplitter

# Longer words and sentences are scored in chunks.
MAX_WORD_LENGTH = 32
MAX_SENTENCE_WORDS = 24

# Only this many top-scoring sentences are pooled per text, so that weak signals do not accumulate
# in long texts. SHARPNESS controls how closely their log-sum-exp approximates the largest margin.
POOLED_SENTENCES = 4
SHARPNESS = 5.0

# The intercept: the margin of a sentence that resembles no landmark. It is fixed so that words
# unseen in training, such as those of another language, cannot make a text look toxic.
CLEAN_MARGIN = -1.0

_CACHE_SLOTS = 1 << 21
_LEXICON_RIDGE = 0.1
_SENTENCE_BATCH_SIZE = 256


@dataclass(frozen=True)
class SentenceSVM:
    """margin(sentence) = CLEAN_MARGIN + sum of coefficient * kernel(sentence, landmark)."""

    landmarks: list[str]
    coefficients: np.ndarray


def build_lexicon_svm(lexicon: Mapping[str, float]) -> SentenceSVM:
    """Build an initial model that maps each word's lexicon score to a margin from -1 to 1."""
    words = WordSplitter(MAX_WORD_LENGTH)(list(lexicon))
    gram = LandmarkKernel(words).matrix(words, np.arange(len(words)))
    targets = 2 * np.array(list(lexicon.values()))[words.text]
    coefficients = np.linalg.solve(gram + _LEXICON_RIDGE * np.eye(len(words)), targets)
    return SentenceSVM(list(lexicon), coefficients)


def fit_svm(
    toxic: list[str], clean: list[str], landmarks: list[str], cost: float = 1.0
) -> SentenceSVM:
    """Fit an SVM to labelled sentences in the span of the landmarks (Williams and Seeger 2001)."""
    splitter = WordSplitter(MAX_WORD_LENGTH)
    kernel = LandmarkKernel(splitter(landmarks))
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.matrix(splitter(landmarks), np.arange(kernel.size))
    )
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )

    sentences = toxic + clean
    features = np.empty((len(sentences), whitening.shape[1]))
    for start in range(0, len(sentences), _SENTENCE_BATCH_SIZE):
        batch = slice(start, start + _SENTENCE_BATCH_SIZE)
        words = splitter(sentences[batch])
        _, unique_indices, inverse = np.unique(
            words.hashes, return_index=True, return_inverse=True
        )
        bag_of_words = np.zeros((len(words.text_starts) - 1, len(unique_indices)))
        bag_of_words[words.text, inverse] = 1
        features[batch] = (
            bag_of_words @ kernel.matrix(words, unique_indices) @ whitening
        )

    signs = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    features *= signs[:, None]
    weights = fit_linear(
        features,
        lambda scores: squared_hinge_loss(scores + signs * CLEAN_MARGIN),
        1.0,
        cost,
    )
    return SentenceSVM(landmarks, whitening @ weights)


class SentenceScorer:
    """Scores batches of texts with a SentenceSVM, keeping word scores in a fixed-size cache."""

    def __init__(self, model: SentenceSVM):
        self._machine = model
        self._split = WordSplitter(MAX_WORD_LENGTH)
        self._kernel = LandmarkKernel(self._split(model.landmarks))
        self._cached_words = np.zeros(_CACHE_SLOTS, np.uint64)
        self._cached_scores = np.zeros(_CACHE_SLOTS)

    def evidence(self, texts: list[str]) -> np.ndarray:
        """Return the scaled log-sum-exp of each text's top sentence margins and CLEAN_MARGIN."""
        words, starts, margins = self._sentences(texts)
        top_indices = _top_margin_indices(margins, words.text[starts], POOLED_SENTENCES)
        pooled = np.full(len(texts), SHARPNESS * CLEAN_MARGIN)
        np.logaddexp.at(
            pooled, words.text[starts[top_indices]], SHARPNESS * margins[top_indices]
        )
        return pooled / SHARPNESS

    def worst_sentences(
        self, texts: list[str], top_k: int
    ) -> list[list[tuple[str, float]]]:
        """Return each text's `top_k` (sentence, margin) pairs, largest margin first."""
        words, starts, margins = self._sentences(texts)
        ends = np.append(starts[1:], len(words))
        text_ids = words.text[starts]
        results = [[] for _ in texts]
        for i in _top_margin_indices(margins, text_ids, top_k):
            results[text_ids[i]].append(
                (" ".join(words.spelled(starts[i], ends[i])), margins[i])
            )
        return results

    def worst_words(self, sentences: list[str]) -> list[tuple[str, float]]:
        """Return each sentence's top-scoring word, lowercased, and its margin contribution."""
        words = self._split(sentences)
        scores = self._word_scores(words)
        top_indices = _top_margin_indices(scores, words.text, 1)
        return [(words.spelled(i, i + 1)[0].lower(), scores[i]) for i in top_indices]

    def _sentences(self, texts: list[str]) -> tuple[WordBatch, np.ndarray, np.ndarray]:
        """Return the words, the index of each sentence's first word, and the sentence margins."""
        words = self._split(texts)
        gaps = words.gaps()
        scores = self._word_scores(words)
        source_indices, spellings = generate_respellings(words, gaps)
        if spellings:
            respelled = self._split(spellings)
            np.maximum.at(
                scores, source_indices[respelled.text], self._word_scores(respelled)
            )

        is_sentence_end = ((gaps & LINE_BREAK) > 0) | (
            (gaps & (STOP | SPACE)) == STOP | SPACE
        )
        word_indices = np.arange(len(words))
        sentence_offsets = word_indices - np.maximum.accumulate(
            word_indices * np.roll(is_sentence_end, 1)
        )
        is_sentence_start = sentence_offsets % MAX_SENTENCE_WORDS == 0
        sentence_ids = np.cumsum(is_sentence_start) - 1
        _, unique_indices = np.unique(
            sentence_ids << 32 | (words.hashes >> 32).view(np.int64), return_index=True
        )
        return (
            words,
            np.flatnonzero(is_sentence_start),
            np.bincount(sentence_ids[unique_indices], scores[unique_indices])
            + CLEAN_MARGIN,
        )

    def _word_scores(self, words: WordBatch) -> np.ndarray:
        slots = words.hashes.view(np.int64) & (_CACHE_SLOTS - 1)
        scores = self._cached_scores[slots]
        misses = np.flatnonzero(self._cached_words[slots] != words.hashes)
        _, unique_indices, inverse = np.unique(
            words.hashes[misses], return_index=True, return_inverse=True
        )
        blocks = self._kernel.blocks(words, misses[unique_indices])
        # Unlike matmul, einsum gives a word a bit-identical score regardless of its block.
        new_scores = [
            np.einsum("ij,j->i", block, self._machine.coefficients) for block in blocks
        ]
        scores[misses] = np.concatenate(new_scores)[inverse]
        self._cached_words[slots[misses]] = words.hashes[misses]
        self._cached_scores[slots[misses]] = scores[misses]
        return scores


def _top_margin_indices(
    margins: np.ndarray, text_ids: np.ndarray, top_k: int
) -> np.ndarray:
    """Return the indices of each text's `top_k` largest margins, largest first.

    `text_ids` must be sorted.
    """
    rank = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
    return np.lexsort((-margins, text_ids))[rank < top_k]
