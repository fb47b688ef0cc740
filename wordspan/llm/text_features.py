"""Feature extraction for the document classifier: text shape statistics and hashed words."""

import math
import string
from operator import eq

import numpy as np
import xxhash

SHAPE_FEATURES = (
    "upper_case_share",
    "symbol_share",
    "digit_share",
    "wordless_token_share",
    "stutter_share",
    "repeated_line_share",
    "repeated_word_share",
)

NUM_WORD_BUCKETS = 1 << 22

_PUNCTUATION = string.punctuation.encode()
_PUNCTUATION_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
_SYMBOLS = set(string.punctuation) - set(".,;:?'\"()-")
_CHAR_CLASSES = [
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.digits,
    _SYMBOLS,
]
_BYTE_CLASSES = np.array(
    [[chr(byte) in char_class for byte in range(256)] for char_class in _CHAR_CLASSES],
    np.int64,
)

# Smoothing terms added to the denominators so that very short texts do not produce extreme feature values.
_SMOOTHING_BYTES = 30
_SMOOTHING_TOKENS = 5


def describe(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the full text's ``SHAPE_FEATURES``, each in [0, 1], and the sorted, distinct hash buckets of its words."""
    upper, lower, digits, symbols = (
        _BYTE_CLASSES @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    ).tolist()
    lowercased = text.decode(errors="replace").lower().encode()
    tokens = lowercased.split()
    words = lowercased.translate(_PUNCTUATION_TO_SPACE).split()
    distinct_words = set(words)
    lines = [line for line in lowercased.splitlines() if line.strip()]
    byte_count = len(text) + _SMOOTHING_BYTES
    token_count = len(tokens) + _SMOOTHING_TOKENS
    shape_features = [
        upper / (upper + lower + _SMOOTHING_BYTES),
        symbols / byte_count,
        digits / byte_count,
        max(len(tokens) - len(words), 0) / token_count,
        sum(map(eq, tokens, tokens[1:])) / token_count,
        (len(lines) - len(set(lines))) / (len(lines) + _SMOOTHING_TOKENS),
        # On a log scale, the type-token ratio is nearly independent of text length (Heaps' law).
        1
        - math.log(
            len(distinct_words) + _SMOOTHING_TOKENS, len(words) + _SMOOTHING_TOKENS
        ),
    ]
    buckets = np.sort(
        np.fromiter(map(xxhash.xxh32_intdigest, distinct_words), np.int64)
        % NUM_WORD_BUCKETS
    )
    return np.array(shape_features), buckets[np.diff(buckets, prepend=-1) > 0].astype(
        np.int32
    )
