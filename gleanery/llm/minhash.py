"""Shingling, MinHash signatures and a sequential Bayesian similarity test.

Two signatures match at each position with probability equal to the Jaccard similarity of their
sets. The test compares signatures in batches and prunes a pair as soon as the posterior probability
that it meets the threshold is negligible (Satuluri and Parthasarathy, 2012).
"""

import math
from fractions import Fraction
from itertools import accumulate

import numpy as np
import xxhash

from gleanery.errors import DefinitionError

SIGNATURE_TYPE = np.dtype("<u2")

_SHINGLE_BATCH_SIZE = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Similarity:
    """Similarity criteria and MinHash operations for near-duplicate detection.

    Each text is represented by its distinct shingles of `shingle_words` words, as 64-bit hashes.
    Words are split on ASCII whitespace and ASCII letters are lowercased. A text with fewer words
    produces one shingle, and a text with no words produces none. Two texts are near duplicates if
    the Jaccard similarity of their shingle sets is at least `threshold`.

    `miss_probability` bounds the false negative probability per pair. It is split equally between
    candidate generation (LSH banding) and Bayesian pruning.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        *,
        miss_probability: float = 1e-5,
        n_hashes: int = 256,
        batch_hashes: int = 32,
        seed: int = 0,
    ):
        if shingle_words < 1 or not 0 < threshold < 1 or not 0 < miss_probability < 1:
            raise DefinitionError(
                "a shingle needs words, and a probability lies between 0 and 1"
            )
        self.shingle_words = shingle_words
        self.n_hashes = n_hashes
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.bands, self.band_rows = _choose_lsh_bands(
            threshold, miss_probability / 2, n_hashes
        )
        batch_ends = [*range(batch_hashes, n_hashes, batch_hashes), n_hashes]
        # A pair at the threshold is pruned at most 1 / (1 - threshold) times as often as the
        # posterior suggests, and each batch is another opportunity to prune it.
        posterior_cutoff = miss_probability / 2 * (1 - threshold) / len(batch_ends)
        self.least_matches = {
            end: _min_matches(end, threshold, posterior_cutoff) for end in batch_ends
        }
        multipliers = np.random.default_rng(seed).integers(
            2**32, size=n_hashes, dtype=np.uint32
        )
        self._factors = multipliers | 1

    def shingles(self, text: str) -> np.ndarray:
        """Return the distinct shingle hashes of a text in ascending order."""
        words = text.encode().lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return word_hashes.view(np.int64)
        shingle_size = min(self.shingle_words, len(words))
        hashes = np.zeros(len(words) - shingle_size + 1, np.uint64)
        for offset in range(shingle_size):
            hashes = (
                hashes ^ hashes >> np.uint64(32)
            ) * _HASH_MULTIPLIER + word_hashes[offset : offset + len(hashes)]
        hashes = np.sort(hashes.view(np.int64))
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature, keeping 16 bits of each hash function's minimum."""
        values = shingles.astype(np.uint32) | 1
        min_hashes = np.full(self.n_hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            hashes = values[start : start + _SHINGLE_BATCH_SIZE, None] * self._factors
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return (min_hashes >> 1).astype(SIGNATURE_TYPE).tobytes()

    def surviving(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of unpruned pairs; `left` and `right` index rows of `signatures`."""
        pair_indices = np.arange(len(left))
        match_counts = np.zeros(len(left), np.int64)
        start = 0
        for end, min_matches in self.least_matches.items():
            batch = signatures[:, start:end]
            match_counts += np.count_nonzero(
                batch[left[pair_indices]] == batch[right[pair_indices]], axis=1
            )
            is_candidate = match_counts >= min_matches
            pair_indices = pair_indices[is_candidate]
            match_counts = match_counts[is_candidate]
            start = end
        return pair_indices

    def is_linked(self, intersection_size, left_size, right_size):
        """Check exact Jaccard similarity against the threshold for scalars, arrays or Columns."""
        union_size = left_size + right_size - intersection_size
        return (
            intersection_size * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )


def _choose_lsh_bands(
    threshold: float, miss_probability: float, n_hashes: int
) -> tuple[int, int]:
    """Return (bands, rows per band), maximizing rows within `n_hashes` and `miss_probability`."""
    for rows_per_band in range(n_hashes, 0, -1):
        for n_bands in range(1, n_hashes // rows_per_band + 1):
            if (1 - threshold**rows_per_band) ** n_bands <= miss_probability:
                return n_bands, rows_per_band
    raise DefinitionError(
        f"{n_hashes} hashes are too few for this threshold and miss probability"
    )


def _min_matches(n_compared: int, threshold: float, posterior_cutoff: float) -> int:
    """Return the minimum match count at which P(similarity >= threshold) >= `posterior_cutoff`.

    Under a uniform prior, the posterior after m matches equals the binomial CDF at m for
    `n_compared` + 1 trials with success probability `threshold`.
    """
    n_trials = n_compared + 1
    log_p = math.log(threshold)
    log_q = math.log1p(-threshold)
    binomial_pmf = (
        math.exp(math.log(math.comb(n_trials, k)) + k * log_p + (n_trials - k) * log_q)
        for k in range(n_compared)
    )
    return sum(posterior < posterior_cutoff for posterior in accumulate(binomial_pmf))
