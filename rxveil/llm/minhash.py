"""Word shingles and their circulant MinHash signatures.

See Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (2022).
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

# Size of the shingle hash space, which is also the domain of both permutations.
HASH_SPACE_SIZE = 1 << 20
SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold and LSH parameters for near-duplicate detection.

    A pair with Jaccard similarity s shares no band with probability ``(1 - s**rows)**bands``. With
    the defaults, this false negative rate is 3e-6 at the threshold and 2e-9 at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    rows: int = 6
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, so rounding cannot exclude pairs exactly at it."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def shingles(self, words: list[bytes]) -> set[bytes]:
        """Return distinct n-grams of ``shingle_words`` words. Shorter input forms one shingle."""
        size = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[start:] for start in range(size)))))

    def is_reached(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Check whether Jaccard similarity meets the threshold, using exact integer arithmetic."""
        numerator, denominator = self.exact_threshold.as_integer_ratio()
        return intersection_sizes * denominator >= union_sizes * numerator


def lower_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into words, lowercasing only A-Z."""
    return text.lower().split()


class CirculantMinHash:
    """Compute a full MinHash signature from two permutations.

    The first permutation removes any structure in the set. Signature element k is the set's minimum
    under the second permutation, circularly shifted by k. A shingle's values for all k therefore
    form a contiguous slice of that permutation.
    """

    def __init__(self, config: SimilarityConfig):
        rng = np.random.RandomState(config.seed)
        self.shape = (config.bands, config.rows)
        n_hashes = config.bands * config.rows
        self.initial, circulant = (
            rng.permutation(HASH_SPACE_SIZE).astype(np.int32) for _ in range(2)
        )
        wrapped = np.concatenate([circulant, circulant[: n_hashes - 1]])
        self.shifts = sliding_window_view(wrapped, n_hashes)
        self.factors = rng.randint(0, 2**64, self.shape, np.uint64) | np.uint64(1)

    def signature(self, shingles: set[bytes]) -> np.ndarray:
        """Return the MinHash signature of a non-empty shingle set."""
        hashes = np.fromiter(map(xxh3_64_intdigest, shingles), np.uint64, len(shingles))
        indices = self.initial[hashes % np.uint64(HASH_SPACE_SIZE)]
        batches = np.split(
            indices, range(SHINGLE_BATCH_SIZE, len(indices), SHINGLE_BATCH_SIZE)
        )
        return np.minimum.reduce([self.shifts[batch].min(axis=0) for batch in batches])

    def band_keys(self, shingles: set[bytes]) -> np.ndarray:
        """Hash each band to a 64-bit key with its own multipliers. An empty set has no keys."""
        if not shingles:
            return np.empty(0, np.int64)
        bands = self.signature(shingles).reshape(self.shape).astype(
            np.uint64
        ) + np.uint64(1)
        return (bands * self.factors).sum(axis=1).view(np.int64)
