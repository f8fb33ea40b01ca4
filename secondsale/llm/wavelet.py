"""Succinct data structure for a shard's token sequence. See "The Wavelet Matrix", SPIRE 2012."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from secondsale.llm.arrays import lengths_to_offsets

# The rank directory stores one count per block of this size, taking an eighth of the plane's space.
BLOCK_BYTES = 64
BLOCK_BITS = 8 * BLOCK_BYTES


class BitPlane:
    """A packed bit vector with vectorised rank and select queries."""

    def __init__(self, packed: np.ndarray, n_bits: int) -> None:
        self._words = packed.view("<u8").reshape(-1, BLOCK_BYTES // 8)
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._words).sum(axis=1)
        )
        self.n_zeros = n_bits - int(self._ones_before[-1])

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words.ravel()[positions >> 6] >> (positions & 63).astype(np.uint64)
            & 1
        ).astype(np.int64)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offset = np.divmod(positions, BLOCK_BITS)
        prefix_bits = np.clip(bit_offset[:, None] - np.arange(0, BLOCK_BITS, 64), 0, 64)
        popcounts = np.bitwise_count(
            self._words[block] << (64 - prefix_bits).astype(np.uint64)
        )
        return self._ones_before[block] + popcounts.sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        words = self._words[block] if bit else ~self._words[block]
        popcounts = np.bitwise_count(words).astype(np.int64)
        skipped_words = (
            np.cumsum(popcounts, axis=1) <= (ranks - block_ranks[block])[:, None]
        )
        word_idx = skipped_words.sum(axis=1)
        remaining = ranks - block_ranks[block] - (popcounts * skipped_words).sum(axis=1)
        bits = np.unpackbits(
            words[np.arange(len(words)), word_idx, None].view(np.uint8),
            axis=1,
            bitorder="little",
        )
        return (
            BLOCK_BITS * block
            + 64 * word_idx
            + (np.cumsum(bits, axis=1, dtype=np.int8) <= remaining[:, None]).sum(axis=1)
        )

    def descend(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, where entries with a zero in this plane come first."""
        n_ones = self.rank(positions)
        return np.where(bits, self.n_zeros + n_ones, positions - n_ones)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of token ids stored as one bit plane per code bit, most significant first.

    A token's code is its index in ``alphabet``, which lists the distinct ids by descending frequency.
    This needs fewer planes and leaves the upper ones mostly zero, so they compress well.
    """

    length: int
    alphabet: np.ndarray
    packed: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        counts = np.bincount(ids)
        ids_by_frequency = np.argsort(-counts, kind="stable")
        alphabet = ids_by_frequency[: np.count_nonzero(counts)]
        codes = np.argsort(ids_by_frequency).astype(np.min_scalar_type(len(counts)))[
            ids
        ]
        packed = np.zeros(
            (max(1, (len(alphabet) - 1).bit_length()), _plane_bytes(len(ids))), np.uint8
        )
        for plane, shift in zip(packed, reversed(range(len(packed)))):
            bits = codes & (1 << shift) != 0
            plane[: (len(ids) + 7) // 8] = np.packbits(bits, bitorder="little")
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(len(ids), alphabet, packed)

    @classmethod
    def from_bytes(
        cls, length: int, alphabet: np.ndarray, planes: bytes
    ) -> "WaveletMatrix":
        return cls(
            length,
            alphabet,
            np.frombuffer(planes, np.uint8).reshape(-1, _plane_bytes(length)),
        )

    def decode(self) -> np.ndarray:
        """Decode all token ids by inverting each plane's permutation in a single pass."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(self.packed[::-1]):
            bits = np.unpackbits(plane, count=self.length, bitorder="little").view(bool)
            zero_positions = np.flatnonzero(~bits)
            parent_codes = np.empty_like(codes)
            parent_codes[zero_positions] = codes[: len(zero_positions)]
            parent_codes[np.flatnonzero(bits)] = codes[len(zero_positions) :] | (
                1 << shift
            )
            codes = parent_codes
        return self.alphabet.astype("<u4")[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position, using one rank query per plane and position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.bits_at(positions)
            codes = 2 * codes + bits
            positions = plane.descend(bits, positions)
        return self.alphabet[codes]

    def count(self, token: int) -> int:
        return len(self._bottom_range(token))

    def select(self, token: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of a token's occurrences with the given ranks, each in ``[0, count(token))``."""
        positions = self._bottom_range(token).start + ranks
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def _bottom_range(self, token: int) -> range:
        """Return the contiguous range that a token's occurrences occupy below the last plane."""
        if token not in self.alphabet:
            return range(0)
        bounds = np.array([0, self.length])
        for plane, bit in self._path(token):
            bounds = plane.descend(bit, bounds)
        return range(*bounds)

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        code = int(np.argmax(self.alphabet == token))
        depth = len(self.packed)
        return [
            (plane, code >> depth - 1 - level & 1)
            for level, plane in enumerate(self._planes)
        ]

    @cached_property
    def _planes(self) -> list[BitPlane]:
        return [BitPlane(plane, self.length) for plane in self.packed]


def _plane_bytes(length: int) -> int:
    """Return the plane size in bytes, padded to whole blocks so that a rank query at ``length`` is in bounds."""
    return (length // BLOCK_BITS + 1) * BLOCK_BYTES
