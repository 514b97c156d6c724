"""b-bit MinHash signatures. See Li and König, "b-Bit Minwise Hashing" (2010).

Only the lowest b bits of each MinHash value are kept, packed into 64-bit words, so comparing two signatures takes a
few XORs and popcounts. Different values then collide with probability 1 / 2^b, which the estimator corrects for.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from tillmart.llm.batches import GOLDEN_GAMMA, RaggedArray, mix64


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for matching texts whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    The number of bands and the cutoff on estimated similarity are each chosen to miss a pair exactly at that
    threshold with probability at most ``miss_rate``. The false negative rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bits: int = 4
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or not 0 < self.min_percent <= 100:
            raise ValueError("bits must be 1, 2, 4 or 8, and min_percent from 1 to 100")

    @property
    def bands(self) -> int:
        """Number of LSH bands needed to meet ``miss_rate``."""
        band_miss_prob = 1 - (self.min_percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    @property
    def size(self) -> int:
        """Number of MinHash values per signature."""
        return self.bands * self.band_rows

    def _corrected(self, num_matches):
        collision_prob = 2.0**-self.bits
        return (num_matches / self.size - collision_prob) / (1 - collision_prob)

    @property
    def min_estimate(self) -> float:
        """Lower confidence bound on the estimated similarity of a true match, from the binomial distribution."""
        match_prob = 1 - (1 - 2.0**-self.bits) * (1 - self.min_percent / 100)
        if match_prob == 1:
            return 1.0
        log_pmf = (
            math.log(math.comb(self.size, n))
            + n * math.log(match_prob)
            + (self.size - n) * math.log(1 - match_prob)
            for n in range(self.size + 1)
        )
        return self._corrected(
            sum(cdf <= self.miss_rate for cdf in accumulate(map(math.exp, log_pmf)))
        )

    def minima(self, shingles: RaggedArray) -> np.ndarray:
        """Compute one row of MinHash values per text, rehashed so that their low bits are uniform.

        Empty shingle sets get arbitrary values.
        """
        non_empty = shingles.sizes > 0
        starts = shingles.offsets[:-1][non_empty]
        values = (shingles.values >> 32).astype(np.uint32)
        keys = mix64(
            np.arange(1, self.size + 1, dtype=np.uint64) * GOLDEN_GAMMA
            + np.uint64(self.seed)
        )
        min_hashes = np.zeros((self.size, len(non_empty)), np.uint64)
        permuted = np.empty_like(values)
        for row, (multiplier, offset) in zip(
            min_hashes, keys.view(np.uint32).reshape(-1, 2), strict=True
        ):
            np.multiply(values, multiplier | 1, out=permuted)
            permuted += offset
            row[non_empty] = np.minimum.reduceat(permuted, starts)
        return mix64(min_hashes.T + keys)

    def buckets(self, minima: np.ndarray) -> np.ndarray:
        """Hash each band of full-width MinHash values to an LSH bucket."""
        return minima.reshape(len(minima), self.bands, self.band_rows).sum(axis=2)

    def pack(self, minima: np.ndarray) -> np.ndarray:
        """Build signatures by packing the low bits of each row's MinHash values into 64-bit words."""
        per_word = 64 // self.bits
        low_bits = np.pad(
            minima & (2**self.bits - 1), [(0, 0), (0, -self.size % per_word)]
        )
        return (
            low_bits.reshape(len(low_bits), -1, per_word)
            << np.arange(0, 64, self.bits, dtype=np.uint64)
        ).sum(axis=2)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from signatures along the last axis, correcting for random collisions."""
        mismatches = left ^ right
        for exponent in range(self.bits.bit_length() - 1):
            mismatches |= mismatches >> 2**exponent
        mismatches &= np.uint64((2**64 - 1) // (2**self.bits - 1))
        return self._corrected(
            self.size - np.bitwise_count(mismatches).sum(axis=-1, dtype=np.int64)
        )
