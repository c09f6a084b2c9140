"""Vectorised word hashing and a sorted hash index. All arithmetic wraps at 64 bits."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetgen.llm.batches import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    ragged_indices,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned 64-bit values. Distinct inputs never collide."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values ^= values >> np.uint64(27)
    values *= _SECOND
    return values ^ (values >> np.uint64(31))


def append_trailing_space(texts: pa.Array) -> pa.Array:
    """Append a space to each text so that words cannot span text boundaries."""
    return pc.binary_join_element_wise(
        texts, *(pa.scalar(s, texts.type) for s in ("", " "))
    )


def sliding_uint64_view(values: np.ndarray) -> np.ndarray:
    """Return the 64-bit window starting at each element, zero-padded past the end of the array."""
    padded = np.concatenate([values, np.zeros(8, values.dtype)])
    return np.ndarray(len(values), "<u8", padded, strides=(values.itemsize,))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one hash per word and the offsets that delimit each text's words.

    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    data, offsets = get_bytes_and_offsets(append_trailing_space(texts))
    is_space = (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)
    is_upper = data - np.uint8(ord("A")) < 26
    chunks = sliding_uint64_view(data + is_upper.view(np.uint8) * np.uint8(32))
    boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    def hash_chunk(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        unused_bits = (np.maximum(8 - remaining, 0) << 3).view(np.uint64)
        return mix64(
            (chunks[start] << unused_bits) + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunk(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    word_idx, chunk_idx = ragged_indices((lengths[long_words] - 1) >> 3)
    word_idx = long_words[word_idx]
    offset = 8 * (chunk_idx + 1)
    np.add.at(
        hashes,
        word_idx,
        hash_chunk(starts[word_idx] + offset, lengths[word_idx] - offset),
    )
    return hashes, np.searchsorted(starts, offsets)


class SortedHashIndex:
    """An index over sorted, distinct hashes, bucketed by leading bits to avoid binary search."""

    def __init__(self, hashes: np.ndarray):
        self.size = len(hashes)
        bits = self.size.bit_length() + 1
        self._shift = np.uint64(64 - bits)
        self._hashes = np.append(hashes, ~np.uint64(0))
        buckets = (hashes >> self._shift).view(np.int64)
        self._directory = lengths_to_offsets(
            np.bincount(buckets, minlength=1 << bits)
        ).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash, or ``size`` if it is not found."""
        indices = self._directory[(hashes >> self._shift).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self._hashes[indices] < hashes)
        while len(pending):
            indices[pending] += 1
            pending = pending[self._hashes[indices[pending]] < hashes[pending]]
        return np.where(self._hashes[indices] == hashes, indices, self.size)
