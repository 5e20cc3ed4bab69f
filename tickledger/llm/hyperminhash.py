"""HyperMinHash sketches (Yu and Weber, 2020) of the word shingles of a batch of texts.

Each shingle hash maps to one of 256 buckets. A bucket stores its minimum hash like a floating-point number: six bits
for the leading zero count, and the ten bits after the first set bit. A register of 0 marks an empty bucket.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import comb

import numpy as np
import xxhash

from tickledger.errors import ConfigurationError
from tickledger.llm.batches import run_starts, mix_uint64

BUCKETS = 256

_VALUE_BITS = 56
_MANTISSA_BITS = 10


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of lowercased `width`-word shingles. Shorter texts form one shingle."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    num_shingles = max(len(word_hashes) - width, 0) + 1
    hashes = word_hashes[:num_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        hashes = mix_uint64(hashes) + word_hashes[offset : offset + num_shingles]
    hashes = np.sort(mix_uint64(mix_uint64(hashes)))
    return hashes[run_starts(hashes)]


def compute_sketches(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return one row of registers for each array from `shingle_hashes`."""
    hashes = np.concatenate(shingle_sets)
    bucket, value = (
        part.astype(np.int64) for part in np.divmod(hashes, np.uint64(1 << _VALUE_BITS))
    )
    slots = (
        np.repeat(np.arange(len(shingle_sets)) * BUCKETS, list(map(len, shingle_sets)))
        + bucket
    )
    min_idx = run_starts(slots)
    fraction, exponent = np.frexp(value[min_idx] >> 3 | 1)
    zeros = _VALUE_BITS - 3 - exponent
    registers = np.zeros(len(shingle_sets) * BUCKETS, np.uint16)
    registers[slots[min_idx]] = (zeros + 1) << _MANTISSA_BITS | np.ldexp(
        2 * fraction - 1, _MANTISSA_BITS
    ).astype(int)
    return registers.reshape(-1, BUCKETS)


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets.

    A bucket's minimum is approximately exponentially distributed. This sums, over the leading zero counts, the joint
    density of two minima at the same point times the width of one mantissa step there.
    """
    left_rate = left_sizes / BUCKETS
    right_rate = right_sizes / BUCKETS
    scales = 0.5 ** np.arange(1, 33)
    tail_prob = np.exp(-np.multiply.outer(left_rate + right_rate, scales))
    overlap = (
        (tail_prob * (1 - tail_prob))
        @ scales
        * left_rate
        * right_rate
        / (left_rate + right_rate)
    )
    return BUCKETS * overlap / (1 << _MANTISSA_BITS)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate row-wise Jaccard similarity: the fraction of non-empty buckets that match, corrected for collisions."""
    num_occupied = np.count_nonzero(left | right, axis=1)
    num_matches = np.count_nonzero(left == right, axis=1) - (BUCKETS - num_occupied)
    return (num_matches - expected_collisions(left_sizes, right_sizes)).clip(
        min=0
    ) / num_occupied


@dataclass(frozen=True)
class Banding:
    """LSH candidate filters, each with a bounded false negative rate for pairs at or above a target similarity.

    A pair must match in at least `min_bands` bands of `rows` registers and have an estimate of at least `min_estimate`.
    """

    rows: int
    min_bands: int
    min_estimate: float

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_rate: float, min_bands: int = 4
    ) -> Banding:
        """Choose the largest band size and estimate threshold whose false negative rates stay within `miss_rate`."""
        band_sizes = [
            rows
            for rows in range(1, BUCKETS // min_bands + 1)
            if _binomial_prob_below(min_bands, BUCKETS // rows, similarity**rows)
            <= miss_rate
        ]
        if not band_sizes:
            raise ConfigurationError(
                f"{BUCKETS} registers cannot find similarity {similarity} at a miss rate of {miss_rate}"
            )
        min_matches = max(
            count
            for count in range(BUCKETS + 1)
            if _binomial_prob_below(count, BUCKETS, similarity) <= miss_rate
        )
        return cls(max(band_sizes), min_bands, (min_matches - 1) / BUCKETS)

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Return one hash for each band of each sketch."""
        num_bands = BUCKETS // self.rows
        bands = _densify(registers)[:, : num_bands * self.rows].reshape(
            len(registers), num_bands, self.rows
        )
        keys = mix_uint64(np.arange(1, num_bands + 1, dtype=np.uint64))
        for offset in range(self.rows):
            keys = mix_uint64(keys + bands[:, :, offset])
        return keys.view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Tag registers with their bucket index and fill the empty buckets.

    Each empty bucket copies the first non-empty one in its own fixed probe order. Without this, all short texts
    would match in their empty bands (Shrivastava, 2017).
    """
    dense = registers.astype(np.uint64) << np.uint64(8) | np.arange(
        BUCKETS, dtype=np.uint64
    )
    hashes = mix_uint64(
        mix_uint64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64))
    ).reshape(BUCKETS, BUCKETS)
    probe_keys = (hashes >> np.uint64(40)).astype(np.uint32) << 8 | np.arange(
        BUCKETS, dtype=np.uint32
    )[:, None]
    for row, occupied in zip(dense, registers != 0):
        if occupied.any() and not occupied.all():
            row[~occupied] = row[probe_keys[occupied].min(axis=0)[~occupied] & 0xFF]
    return dense


def _binomial_prob_below(count: int, trials: int, probability: float) -> float:
    return sum(
        comb(trials, k) * probability**k * (1 - probability) ** (trials - k)
        for k in range(count)
    )
