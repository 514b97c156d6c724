"""SimHash fingerprints of sliding windows, and an index that finds all fingerprints within a Hamming radius."""

import numpy as np

from tillmart.llm.batches import sizes_to_offsets, ranges

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


def cumulative_bit_counts(features: np.ndarray, max_window_size: int) -> np.ndarray:
    """Return exclusive prefix sums for each of the 64 feature bits, in counters just wide enough for one window.

    The counters are summed as packed 64-bit words. They overflow into each other, but this cancels out on subtraction.
    """
    counter_dtype = np.min_scalar_type(max_window_size)
    bits = (
        np.unpackbits(np.ascontiguousarray(features).view(np.uint8))
        .astype(counter_dtype, copy=False)
        .reshape(-1, 64)
    )
    prefix_sums = np.zeros((len(features) + 1, 64), counter_dtype)
    np.cumsum(bits.view(np.uint64), axis=0, out=prefix_sums[1:].view(np.uint64))
    return prefix_sums


def window_fingerprints(prefix_sums: np.ndarray, window_size: int) -> np.ndarray:
    """Return the SimHash (bitwise majority) of every sliding window of ``window_size`` features."""
    words = prefix_sums.view(np.uint64)
    bit_counts = (words[window_size:] - words[:-window_size]).view(prefix_sums.dtype)
    return np.packbits(bit_counts > window_size // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing. See Norouzi, Punjani and Fleet, "Fast Search in Hamming Space" (2012).

    Fingerprints that differ in at most ``radius`` bits differ in at most a quarter of that in one of their four
    16-bit blocks. Each is indexed under all block values within that distance of its own, so there are no false
    negatives. For a radius below three, ``radius + 1`` blocks are enough.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _NUM_BLOCKS
        ).astype(np.uint16)
        for block in self._blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            sizes = np.bincount(keys, minlength=_BLOCK_VALUES)
            entries = np.argsort(keys, kind="stable") // len(flip_masks)
            self._tables.append((sizes > 0, sizes, sizes_to_offsets(sizes), entries))

    def _blocks(self, fingerprints: np.ndarray) -> np.ndarray:
        return (
            fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T[: self._radius + 1]
        )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of every pair within the radius. Pairs may be duplicated."""
        matches = []
        for block, (is_occupied, sizes, starts, entries) in zip(
            self._blocks(queries), self._tables, strict=True
        ):
            hits = np.flatnonzero(is_occupied.take(block))
            keys = block[hits].astype(np.intp)
            query_idx = np.repeat(hits, sizes[keys])
            entry_idx = entries[ranges(starts[keys], sizes[keys])]
            within_radius = np.flatnonzero(
                np.bitwise_count(queries[query_idx] ^ self._fingerprints[entry_idx])
                <= self._radius
            )
            matches.append(
                np.stack([query_idx[within_radius], entry_idx[within_radius]])
            )
        return tuple(np.concatenate(matches, axis=1))
