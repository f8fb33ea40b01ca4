"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised across all unresolved groups.

Multikey quicksort orders the suffixes by their first ``SHALLOW_BYTES``. That resolves most of them,
but would be slow on the long common prefixes of duplicates. Groups that are still tied are sorted with
a blind trie instead, which tracks only the depths and bytes at which suffixes diverge and skips the rest.
"""

import numpy as np

from secondsale.llm.arrays import uint64_windows, read_masked_uint64, is_run_start

SHALLOW_BYTES = 16


def deep_shallow_sort(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    buckets: np.ndarray,
    shallow_bytes: int = SHALLOW_BYTES,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by bucket, and then by their bytes up to ``ends``.

    Suffixes in the same bucket must have equal length. The sort is stable. Returns the suffix array, as
    indices into ``starts``, and a mask marking the positions whose suffix equals its predecessor.
    """
    suffixes = _SuffixArray(data, starts, ends, buckets)
    suffixes.multikey_quicksort(shallow_bytes)
    suffixes.blind_trie_sort(shallow_bytes)
    return suffixes.order, ~suffixes.leads_group[:-1]


class _SuffixArray:
    """A partially sorted suffix array. A group is a contiguous range of suffixes that are still tied."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        buckets: np.ndarray,
    ) -> None:
        self._data = data
        self._limbs = uint64_windows(data)
        self._starts = starts
        self._ends = ends
        self.order = np.argsort(buckets, kind="stable")
        self.leads_group = np.append(is_run_start(buckets[self.order]), True)

    def multikey_quicksort(self, shallow_bytes: int) -> None:
        """Three-way partition each group on a pivot's next eight bytes. Only the equal partition advances in depth."""
        tied = np.flatnonzero(~(self.leads_group[:-1] & self.leads_group[1:]))
        depth = np.zeros(len(tied), np.int64)
        while len(tied):
            group, pivot = self._groups(tied)
            starts = self._starts[self.order[tied]]
            ends = self._ends[self.order[tied]]
            key = read_masked_uint64(self._limbs, starts + depth, ends).byteswap()
            partition = (key >= key[pivot]).view(np.int8) + (key > key[pivot])
            depth += 8 * (partition[self._split(tied, 3 * group + partition)] == 1)
            active = np.flatnonzero(
                self._has_company(tied)
                & (depth < np.minimum(shallow_bytes, ends - starts))
            )
            tied, depth = tied[active], depth[active]

    def blind_trie_sort(self, prefix_bytes: int) -> None:
        """Sort tied groups by building each trie one root-to-leaf path at a time, keeping suffixes in leaf order.

        Each suffix is compared with the path's leaf once to find the node at which it branches off.
        Suffixes that branch at the same node and byte form a subtrie; those that never branch equal the leaf.
        """
        tied = np.flatnonzero(~(self.leads_group[:-1] & self.leads_group[1:]))
        depth = np.full(len(tied), prefix_bytes)
        while len(tied):
            group, leaf = self._groups(tied)
            starts = self._starts[self.order[tied]]
            length = self._ends[self.order[tied]] - starts
            lcp = self._common_prefix(starts, starts[leaf], depth, length)
            branch_offset = np.minimum(lcp, length - 1)
            branch_byte = self._data[starts + branch_offset].astype(np.int64)
            # In-order traversal visits the smaller branches while descending, and the larger ones while backtracking.
            branch_rank = (
                np.sign(branch_byte - self._data[starts[leaf] + branch_offset])
                * (length - lcp)
                + length
            )
            permutation = self._split(
                tied, (group * (2 * length.max() + 1) + branch_rank) << 8 | branch_byte
            )
            depth = lcp[permutation] + 1
            active = np.flatnonzero(self._has_company(tied) & (depth < length))
            tied, depth = tied[active], depth[active]

    def _groups(self, tied: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each tied position's group number and the index of that group's middle element."""
        is_group_start = self.leads_group[tied]
        group = np.cumsum(is_group_start) - 1
        offsets = np.append(np.flatnonzero(is_group_start), len(tied))
        return group, ((offsets[:-1] + offsets[1:]) >> 1)[group]

    def _split(self, tied: np.ndarray, partition_keys: np.ndarray) -> np.ndarray:
        """Split the tied suffixes into one group per partition key and return the permutation applied."""
        permutation = np.argsort(partition_keys, kind="stable")
        self.order[tied] = self.order[tied[permutation]]
        self.leads_group[tied] = is_run_start(partition_keys[permutation])
        return permutation

    def _has_company(self, tied: np.ndarray) -> np.ndarray:
        return ~(self.leads_group[tied] & self.leads_group[tied + 1])

    def _common_prefix(
        self,
        left: np.ndarray,
        right: np.ndarray,
        min_lcp: np.ndarray,
        max_lcp: np.ndarray,
    ) -> np.ndarray:
        lcp = max_lcp.copy()
        pair = np.flatnonzero((left != right) & (min_lcp < max_lcp))
        pos = (left + min_lcp)[pair]
        distance = (right - left)[pair]
        end = (left + max_lcp)[pair]
        while len(pair):
            diff = self._limbs[pos] ^ self._limbs[pos + distance]
            mismatched = np.flatnonzero(diff)
            equal_bits = np.bitwise_count(~diff[mismatched] & (diff[mismatched] - 1))
            lcp[pair[mismatched]] = (
                pos[mismatched] - left[pair[mismatched]] + equal_bits // 8
            )
            pos += 8
            active = np.flatnonzero((diff == 0) & (pos < end))
            pair = pair[active]
            pos = pos[active]
            distance = distance[active]
            end = end[active]
        return np.minimum(lcp, max_lcp)
