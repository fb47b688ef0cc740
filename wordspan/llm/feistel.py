"""A keyed, invertible permutation of ``range(size)`` that each task can evaluate independently."""

from collections.abc import Callable

import numpy as np
import xxhash

from wordspan.llm.minhash import mix64

_NUM_ROUNDS = 8


class FeistelPermutation:
    """A balanced Feistel network with cycle-walking (Black and Rogaway, "Ciphers with arbitrary finite domains").

    The network's domain is ``size`` rounded up to a power of four. Out-of-range outputs are permuted again until
    they are in range, which takes fewer than four iterations on average.
    """

    def __init__(self, size: int, key: int):
        self._size = size
        self._half_bits = np.uint64((max(size - 1, 1).bit_length() + 1) // 2)
        self._mask = np.uint64((1 << int(self._half_bits)) - 1)
        self._keys = [
            np.uint64(xxhash.xxh3_64_intdigest(f"{key}/{i}".encode()))
            for i in range(_NUM_ROUNDS)
        ]

    def forward(self, values: np.ndarray) -> np.ndarray:
        """Apply the permutation to each value."""
        return self._walk(values, lambda x: self._network(x, self._keys))

    def backward(self, values: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each value."""
        return self._walk(values, lambda x: self._network(x, self._keys[::-1]))

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(f"Only values from 0 to {self._size - 1} can be permuted.")
        values = permute(values)
        while (out_of_range := values >= self._size).any():
            values[out_of_range] = permute(values[out_of_range])
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: list[np.uint64]) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right + round_key) & self._mask)
        return right << self._half_bits | left
