"""A keyed permutation of `range(size)` for any size, computed independently for each index."""

import hashlib
from dataclasses import dataclass

import numpy as np

from casemart.llm.batches import mix64


@dataclass(frozen=True)
class FeistelPermutation:
    """A balanced Feistel network with cycle-walking (Black and Rogaway, 2002).

    The network permutes a domain whose size is a power of four. It is reapplied to any output of
    `size` or more, on average fewer than four times, which gives a permutation of `range(size)`.
    It is suitable for shuffling but is not cryptographically secure.
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._subkeys())

    def backward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._subkeys()[::-1])

    def _subkeys(self) -> np.ndarray:
        return np.frombuffer(hashlib.sha512(self.key.encode()).digest(), "<u8")

    def _walk(self, indices: np.ndarray, subkeys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only the numbers from 0 to {self.size - 1} are permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for subkey in subkeys:
                left, right = right, left ^ (mix64(right ^ subkey) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
