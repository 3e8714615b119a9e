"""Gap-weighted subsequence kernel (Lodhi et al. 2002) between words and a fixed set of landmarks.

Each word is padded with boundary markers and represented by its subsequences of SUBSEQUENCE_LENGTH
characters. A subsequence that skips g characters, up to MAX_SKIPPED, has weight DECAY ** g, so an
inserted character weakens a match without eliminating it. The kernel is the squared cosine
similarity of two such feature vectors.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np

from districtlens.kernels.arrays import counts_to_offsets, expand_ranges
from districtlens.llm.text import WordBatch, mix64

SUBSEQUENCE_LENGTH = 4
MAX_SKIPPED = 2
DECAY = 0.9

_BLOCK_WORDS = 256
# The word index, subsequence hash and skip count are packed into a single sort key.
_HASH_BITS, _SKIP_BITS = 20, 3


class LandmarkKernel:
    """Compares words with all landmarks at once, using an inverted index of their subsequences."""

    def __init__(self, landmarks: WordBatch):
        self.size = len(landmarks)
        landmark_idx, subsequence, weight = _subsequence_features(
            landmarks, np.arange(self.size)
        )
        order = np.argsort(subsequence, kind="stable")
        self._landmark = landmark_idx[order]
        self._weight = weight[order]
        self._first = counts_to_offsets(
            np.bincount(subsequence, minlength=2**_HASH_BITS)
        ).astype(np.int32)

    def blocks(self, words: WordBatch, indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between the words at `indices` and the landmarks in row blocks."""
        for block in np.array_split(indices, len(indices) // _BLOCK_WORDS + 1):
            word_idx, subsequence, weight = _subsequence_features(words, block)
            posting_starts = self._first[subsequence]
            feature_idx, posting_idx = expand_ranges(
                posting_starts, self._first[subsequence + 1] - posting_starts
            )
            flat_idx = (word_idx * self.size)[feature_idx] + self._landmark[posting_idx]
            products = weight[feature_idx] * self._weight[posting_idx]
            cosines = np.bincount(flat_idx, products, len(block) * self.size)
            yield np.square(cosines).reshape(len(block), self.size)

    def matrix(self, words: WordBatch, indices: np.ndarray) -> np.ndarray:
        """Return the full kernel matrix between the words at `indices` and the landmarks."""
        return np.concatenate(list(self.blocks(words, indices)))


def _subsequence_features(
    words: WordBatch, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized sparse vectors in COO form: (word index, subsequence hash, weight)."""
    lengths = words.ends[indices] - words.starts[indices] + 2
    word_idx, char_idx = expand_ranges(words.starts[indices] - 1, lengths)
    remaining = words.ends[indices][word_idx] - char_idx
    chars = words.folded[char_idx].astype(np.uint64)
    chars[(remaining == 0) | (remaining == lengths[word_idx] - 1)] = ord(" ")
    # A subsequence's hash is the XOR of the hashes of its (character, position) pairs.
    position_hashes = [
        mix64(mix64(chars * SUBSEQUENCE_LENGTH + k)) for k in range(SUBSEQUENCE_LENGTH)
    ]
    position_hashes = [
        (hashes >> (64 - _HASH_BITS) << _SKIP_BITS).view(np.int64)
        for hashes in position_hashes
    ]
    base_key = position_hashes[0] | word_idx << (_HASH_BITS + _SKIP_BITS)

    keys = []
    for offsets in combinations(
        range(1, SUBSEQUENCE_LENGTH + MAX_SKIPPED), SUBSEQUENCE_LENGTH - 1
    ):
        key = base_key | (offsets[-1] + 1 - SUBSEQUENCE_LENGTH)
        for offset, hashes in zip(offsets, position_hashes[1:]):
            key[:-offset] ^= hashes[offset:]
        keys.append(key[remaining >= offsets[-1]])
    keys = np.sort(np.concatenate(keys))

    entries = keys >> _SKIP_BITS
    skip_counts = keys & (2**_SKIP_BITS - 1)
    is_first = np.diff(entries, prepend=-1) > 0
    weight = np.bincount(
        np.cumsum(is_first) - 1, (DECAY ** np.arange(MAX_SKIPPED + 1))[skip_counts]
    )
    word_idx = entries[is_first] >> _HASH_BITS
    subsequence = entries[is_first] & (2**_HASH_BITS - 1)
    return (
        word_idx,
        subsequence,
        weight / np.sqrt(np.bincount(word_idx, weight**2))[word_idx],
    )
