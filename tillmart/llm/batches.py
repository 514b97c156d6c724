"""Vectorized NumPy helpers for hashing words and shingles without allocating a Python object for each."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Variable-length rows stored contiguously: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text`` to bound memory usage."""
    for batch in filter(len, batches):
        slice_ids = (
            pc.binary_length(batch["text"])
            .fill_null(0)
            .to_numpy()
            .cumsum(dtype=np.int64)
            // target_bytes
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        ):
            yield batch.slice(start, end - start)


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_words(
    texts: pa.Array, separators: bytes = b""
) -> tuple[RaggedArray, np.ndarray]:
    """Return the 64-bit hash and byte length of every word in each text, after ASCII lowercasing.

    Words are delimited by ASCII whitespace and any additional ``separators``.
    """
    data, offsets = utf8_bytes(texts)
    delimiters = b"\t\n\v\f\r" + separators
    normalized = data.tobytes().translate(
        bytes.maketrans(delimiters, b" " * len(delimiters)).lower()
    ) + bytes(8)
    in_word = np.concatenate(
        [[False], np.frombuffer(normalized, np.uint8, len(data)) != ord(" "), [False]]
    )
    is_boundary = in_word[:-1] != in_word[1:]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    lengths = np.flatnonzero(is_boundary & in_word[:-1]) - starts

    uint64_view = np.ndarray(len(data) + 1, "<u8", normalized, strides=1)
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_word_idx = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, tail_block_counts)
    tail_offsets = 8 * ranges(1, tail_block_counts)
    tails = (
        uint64_view[starts[word_idx] + tail_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - tail_offsets, 8)]
    )
    np.add.at(
        hashes,
        word_idx,
        mix64(mix64(tails) + tail_offsets.astype(np.uint64) * GOLDEN_GAMMA),
    )
    return RaggedArray(mix64(hashes), np.searchsorted(starts, offsets)), lengths


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` consecutive words."""
    num_ngrams = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:num_ngrams]
    for shift in range(1, width):
        hashes = hashes * GOLDEN_GAMMA + word_hashes[shift : shift + num_ngrams]
    return mix64(hashes)


def hash_shingles(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Hash each text's shingles of ``width`` words. A shorter text yields one shingle, or none if it has no words."""
    sizes = word_hashes.sizes
    starts = word_hashes.offsets[:-1] + (width - 1) * np.arange(len(sizes))
    padded = np.zeros(len(word_hashes.values) + (width - 1) * len(sizes), np.uint64)
    padded[ranges(starts, sizes)] = word_hashes.values
    shingle_counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    return RaggedArray(
        hash_ngrams(padded, width)[ranges(starts, shingle_counts)],
        sizes_to_offsets(shingle_counts),
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix of 64-bit values to an ``array<bigint>`` column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, np.ascontiguousarray(matrix).view(np.int64).ravel()
    )


def list_array_to_matrix(list_array: pa.Array) -> np.ndarray:
    """Invert :func:`matrix_to_list_array`. Requires at least one row."""
    return list_array.flatten().to_numpy().view(np.uint64).reshape(len(list_array), -1)
