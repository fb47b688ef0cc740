"""One-permutation MinHash with optimal densification (Shrivastava, ICML 2017), computed per text."""

import numpy as np
import xxhash

_HASH_RANGE = 1 << 64


def hash_shingles(text: bytes, shingle_size: int, seed: int = 0) -> np.ndarray:
    """Return the sorted, deduplicated 64-bit hashes of a text's shingles of ``shingle_size`` words.

    The text is ASCII-lowercased and split on ASCII whitespace. A non-empty text with fewer than ``shingle_size``
    words produces a single shingle.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    shingle_size = min(shingle_size, len(words))
    shingles = np.full(len(words) - shingle_size + 1, seed % _HASH_RANGE, np.uint64)
    for offset in range(shingle_size):
        shingles = mix64(shingles + word_hashes[offset : offset + len(shingles)])
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


class MinHasher:
    """Computes MinHash signatures of ``bands * rows`` values from a single hash per shingle.

    The hash range is split into equal-width bins, and each bin keeps its minimum hash. An empty bin copies the
    first non-empty bin in its own random probe sequence. The probe sequences are the same for all texts.
    """

    def __init__(self, bands: int, rows: int, seed: int = 0):
        num_bins = bands * rows
        rng = np.random.default_rng(seed % _HASH_RANGE)
        self._bin_starts = np.array(
            [bin_index * _HASH_RANGE // num_bins for bin_index in range(num_bins)],
            np.uint64,
        )
        self._probe_ranks = rng.permuted(
            np.tile(np.arange(num_bins, dtype=np.int32), (num_bins, 1)), axis=1
        )
        self._multipliers = rng.integers(
            0, _HASH_RANGE, (bands, rows), np.uint64
        ) | np.uint64(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a non-empty shingle set.

        Two signatures match at each position with probability equal to the Jaccard similarity of their sets.
        """
        min_indices = np.searchsorted(shingles, self._bin_starts)
        is_empty = min_indices == np.append(min_indices[1:], len(shingles))
        non_empty_bins = np.flatnonzero(~is_empty)
        min_indices[is_empty] = min_indices[
            non_empty_bins[
                self._probe_ranks[is_empty][:, non_empty_bins].argmin(axis=1)
            ]
        ]
        return shingles[min_indices]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per signature band, or an empty array if there are no shingles."""
        if not len(shingles):
            return shingles
        return (
            self.signature(shingles).reshape(self._multipliers.shape)
            * self._multipliers
        ).sum(axis=1)
