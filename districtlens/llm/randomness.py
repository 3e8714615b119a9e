"""Tests of whether strings were drawn uniformly from their alphabet (Knuth, volume 2, 3.3.2)."""

from math import erfc, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

# Key encodings, smallest alphabet first. Each maps to the character classes in its alphabet.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper hex": (digits, "ABCDEF"),
    "lower case": (ascii_lowercase,),
    "upper case": (ascii_uppercase,),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper base36": (digits, ascii_uppercase),
    "letters": (ascii_uppercase, ascii_lowercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": ("+/" + digits, ascii_uppercase, ascii_lowercase),
    "base64url": ("-_" + digits, ascii_uppercase, ascii_lowercase),
}
ALPHABETS = {name: "".join(classes).encode() for name, classes in ENCODINGS.items()}


def infer_encoding(string: bytes) -> str | None:
    """Return the encoding with the smallest alphabet that covers the string, or None."""
    matches = (
        name
        for name, alphabet in ALPHABETS.items()
        if not string.translate(None, alphabet)
    )
    return next(matches, None)


def to_symbol_matrix(strings: list[bytes], encoding: str) -> np.ndarray:
    """Convert equal-length strings to a matrix of alphabet indices, one row per string."""
    alphabet = ALPHABETS[encoding]
    indices = b"".join(strings).translate(
        bytes.maketrans(alphabet, bytes(range(len(alphabet))))
    )
    return np.frombuffer(indices, np.uint8).reshape(len(strings), -1)


def combined_p_values(symbols: np.ndarray, encoding: str) -> np.ndarray:
    """Combine all tests into one p-value per row by Fisher's method. Small means non-random."""
    class_sizes = np.array([len(members) for members in ENCODINGS[encoding]])
    alphabet_size = class_sizes.sum()
    p_values = [
        uniformity_test(symbols, np.ones(alphabet_size, int)),
        runs_test(symbols >= alphabet_size / 2),
        serial_correlation_test(symbols),
    ]
    if len(class_sizes) > 1:
        # Per-character counts are sparse in short strings; per-class counts remain informative.
        p_values.append(uniformity_test(symbols, class_sizes))
    statistic = -2 * np.log(np.maximum(p_values, 1e-300)).sum(axis=0)
    return _chi_squared_tail(statistic, 2 * len(p_values))


def uniformity_test(symbols: np.ndarray, bin_sizes: np.ndarray) -> np.ndarray:
    """Run Pearson's chi-squared test per row, over bins of `bin_sizes` consecutive symbols."""
    (n_rows, length), n_bins = symbols.shape, len(bin_sizes)
    bins = np.repeat(np.arange(n_bins), bin_sizes)[symbols]
    bins += n_bins * np.arange(n_rows)[:, None]
    observed = np.bincount(bins.ravel(), minlength=n_rows * n_bins).reshape(
        n_rows, n_bins
    )
    expected = length * bin_sizes / bin_sizes.sum()
    return _chi_squared_tail(
        ((observed - expected) ** 2 / expected).sum(axis=1), n_bins - 1
    )


def runs_test(is_upper_half: np.ndarray) -> np.ndarray:
    """Test each row for too few or too many runs in the upper and lower half of the alphabet."""
    n_pairs = is_upper_half.shape[1] - 1
    n_changes = (is_upper_half[:, 1:] != is_upper_half[:, :-1]).sum(axis=1)
    return 2 * _normal_tail(np.abs(2 * n_changes - n_pairs) / sqrt(n_pairs))


def serial_correlation_test(symbols: np.ndarray) -> np.ndarray:
    """Test each row for lag-1 autocorrelation. A constant string counts as fully correlated."""
    length = symbols.shape[1]
    centred = symbols - symbols.mean(axis=1, keepdims=True)
    sum_squares = (centred**2).sum(axis=1)
    sum_products = (centred * np.roll(centred, 1, axis=1)).sum(axis=1)
    correlation = np.divide(
        sum_products, sum_squares, out=np.ones(len(symbols)), where=sum_squares > 0
    )
    std_dev = sqrt(length * (length - 3) / (length + 1)) / (length - 1)
    return 2 * _normal_tail(np.abs(correlation + 1 / (length - 1)) / std_dev)


def _normal_tail(z: np.ndarray) -> np.ndarray:
    return np.fromiter(map(erfc, (z / sqrt(2)).tolist()), float, len(z)) / 2


def _chi_squared_tail(statistic: np.ndarray, dof: int) -> np.ndarray:
    """Approximate the upper tail probability with the Wilson-Hilferty (1931) transformation."""
    variance = 2 / (9 * dof)
    return _normal_tail((np.cbrt(statistic / dof) - 1 + variance) / sqrt(variance))
