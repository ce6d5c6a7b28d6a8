"""NumPy and Arrow helpers for processing text within a task: chunking, word splitting and n-gram hashing."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 * 2**20
# Hashing makes many passes over the data, so it runs in batches small enough to stay in the CPU cache.
_CACHED_VALUES = 12_000

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix_hash(first * _GOLDEN + second)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` hashes by repeatedly doubling the window length."""
    windows = np.empty(max(len(hashes) - width + 1, 0), np.uint64)
    for start in range(0, len(windows), _CACHED_VALUES):
        batch = hashes[start : start + _CACHED_VALUES + width - 1]
        current_width = 1
        while current_width < width:
            step = min(current_width, width - current_width)
            batch = combine_hashes(batch[:-step], batch[step:])
            current_width = current_width + step
        windows[start : start + _CACHED_VALUES] = batch
    return windows


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Return the sum of each segment. Empty segments sum to zero."""
    sums = np.zeros(len(bounds) - 1, dtype or values.dtype)
    non_empty = bounds[1:] > bounds[:-1]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def chunk_slices(sizes: np.ndarray, target_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling about ``target_size``. Oversized rows are never split."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // target_size)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)])
        if end > start
    )


def list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack each segment of ``values`` into one binary value. A matrix is segmented by rows."""
    offsets = pa.array(bounds * values[:1].nbytes, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.ravel())]
    )


def list_values(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the bounds of each list. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_bounds(lengths)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``, as indices into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        parts = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        non_empty = byte_lengths(parts.values) > 0
        encoded = parts.values.filter(non_empty).dictionary_encode()
        offsets = parts.offsets.to_numpy()
        bounds = offsets - np.searchsorted(np.flatnonzero(~non_empty), offsets)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def vocabulary_hashes(self, seed: int = 0) -> np.ndarray:
        """Hash each distinct word by summing the hashes of its (position, byte) pairs."""
        lengths = byte_lengths(self.vocabulary)
        bounds = lengths_to_bounds(lengths)
        data = np.frombuffer(self.vocabulary.buffers()[2] or b"", np.uint8, bounds[-1])
        sums = np.empty(len(lengths), np.uint64)
        for chunk in chunk_slices(lengths, _CACHED_VALUES):
            start = bounds[chunk.start]
            end = bounds[chunk.stop]
            seeded_positions = np.arange(start, end) + np.repeat(
                ((seed + 1) << 32) - bounds[chunk], lengths[chunk]
            )
            byte_hashes = mix_hash(
                (seeded_positions.view(np.uint64) << 8 | data[start:end]) * _GOLDEN
            )
            sums[chunk] = np.add.reduceat(byte_hashes, bounds[chunk] - start)
        return mix_hash(sums)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word in the texts. Different seeds give independent hashes."""
        return self.vocabulary_hashes(seed)[self.codes]
