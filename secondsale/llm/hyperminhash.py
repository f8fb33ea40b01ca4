"""Word shingling and HyperMinHash sketches (Yu and Weber, 2017).

The top bits of a shingle's hash select a bucket. Each register stores its bucket's minimum hash as only
the leading zero count and the mantissa bits after the first set bit, using 16 bits instead of 64.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from secondsale.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    hash_slices,
    mix64,
    ragged_indices,
    is_run_start,
)
from secondsale.llm.batches import to_bytes_and_offsets

BUCKET_BITS = 8
MANTISSA_BITS = 10
N_BUCKETS = 1 << BUCKET_BITS
REGISTER = np.dtype("<u2")
EMPTY = 0

# For a pair exactly at the threshold: the probability of sharing no LSH band, and the tolerance of the
# similarity estimate in standard errors.
MAX_FALSE_NEGATIVE_RATE = 1e-5
MAX_STANDARD_ERRORS = 5.5


def hash_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with the per-text offsets.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``n_words`` words produces a single shingle of all its words, and a text with no words produces none.
    """
    data, offsets = to_bytes_and_offsets(pc.ascii_lower(texts))
    data = np.insert(data, offsets, ord(" "))
    in_word = (data != ord(" ")) & (data - 9 > 4)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    word_hashes = np.append(
        hash_slices(data, boundaries[::2], boundaries[1::2]),
        np.zeros(n_words, np.uint64),
    )
    word_offsets = np.searchsorted(boundaries[::2], offsets + np.arange(len(offsets)))

    word_counts = np.diff(word_offsets)
    n_shingles = np.maximum(word_counts - n_words + 1, word_counts > 0)
    text_idx, shingle_idx = ragged_indices(n_shingles)
    first_word_idx = word_offsets[text_idx] + shingle_idx
    n_available = word_counts[text_idx]
    hashes = np.zeros(len(text_idx), np.uint64)
    for i in range(n_words):
        hashes = mix64(hashes + word_hashes[first_word_idx + i] * (n_available > i))

    shingle_offsets = lengths_to_offsets(n_shingles)
    for start, end in zip(shingle_offsets, shingle_offsets[1:]):
        hashes[start:end].sort()
    distinct_idx = np.flatnonzero(is_run_start(text_idx, hashes))
    return hashes[distinct_idx], np.searchsorted(distinct_idx, shingle_offsets)


def compute_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of sketch registers for each sorted set of hashes."""
    text_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    bucket_idx = hashes >> (64 - BUCKET_BITS)
    min_hash_idx = np.flatnonzero(is_run_start(text_idx, bucket_idx))
    # The 53 bits after the bucket bits fit exactly in a double, which frexp splits into mantissa and exponent.
    fraction, exponent = np.frexp(
        (hashes[min_hash_idx] << BUCKET_BITS >> 11 | 1).astype(np.float64)
    )
    leading_zeros = 53 - exponent
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    registers = np.full((len(offsets) - 1, N_BUCKETS), EMPTY, REGISTER)
    registers[text_idx[min_hash_idx], bucket_idx[min_hash_idx]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def registers_per_band(threshold: float) -> int:
    """Return the largest band width that satisfies ``MAX_FALSE_NEGATIVE_RATE``, to minimise false positives."""
    widths = range(1, N_BUCKETS + 1)
    return max(
        (
            w
            for w in widths
            if (1 - threshold**w) ** (N_BUCKETS // w) <= MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute one hash per LSH band of ``width`` registers. The sketched sets must be non-empty."""
    n_bands = N_BUCKETS // width
    bands = _densify(registers)[:, : n_bands * width].reshape(-1, n_bands, width)
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for register_idx in range(width):
        keys = mix64(keys + bands[:, :, register_idx])
    return keys.view(np.int64)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a non-empty set's estimated Jaccard similarity to each other set, and the bucket count per estimate."""
    n_matches = np.count_nonzero(
        (other_registers == registers) & (registers != EMPTY), axis=1
    )
    n_occupied = np.count_nonzero(other_registers | registers, axis=1)
    return (n_matches - expected_collisions(size, other_sizes)) / n_occupied, n_occupied


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed. Two minima collide if they fall in the
    same mantissa step of the same interval between powers of two.
    """
    rate = size / N_BUCKETS
    other_rates = other_sizes / N_BUCKETS
    interval_edges = 0.5 ** np.arange(32)
    joint_survival = np.exp(-np.outer(rate + other_rates, interval_edges))
    step_sizes = interval_edges[1:] / (1 << MANTISSA_BITS)
    return (
        N_BUCKETS
        * rate
        * other_rates
        / (rate + other_rates)
        * (np.diff(joint_survival) @ step_sizes)
    )


def may_reach_threshold(
    estimates: np.ndarray, n_buckets: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the estimates that are above the threshold or close enough to need verification."""
    return (
        estimates
        >= threshold
        - MAX_STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / n_buckets)
        - 1 / n_buckets
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its fixed random probe order (Shrivastava, 2017).

    Otherwise all short texts would collide on their empty bands. Values are tagged with their source bucket index.
    """
    densified = registers.astype(np.uint64) << BUCKET_BITS | np.arange(
        N_BUCKETS, dtype=np.uint64
    )
    text_idx, bucket_idx = np.nonzero(registers == EMPTY)
    for probes in _densification_probe_orders():
        if not len(text_idx):
            break
        found = registers[text_idx, probes[bucket_idx]] != EMPTY
        densified[text_idx[found], bucket_idx[found]] = densified[
            text_idx[found], probes[bucket_idx[found]]
        ]
        text_idx = text_idx[~found]
        bucket_idx = bucket_idx[~found]
    return densified


@cache
def _densification_probe_orders() -> np.ndarray:
    random_keys = mix64(np.arange(1, N_BUCKETS**2 + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    return np.argsort(random_keys.reshape(N_BUCKETS, N_BUCKETS), axis=0)
