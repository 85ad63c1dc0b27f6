"""Helpers for processing text as flat NumPy buffers on executors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
SPACE = ord(" ")

# Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

ArrowColumn = pa.Array | pa.ChunkedArray


def byte_view(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and n + 1 value offsets of a string or binary column, which must not contain nulls."""
    array = column.cast(pa.large_binary())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack consecutive array slices into a binary column, which Spark transfers without per-element overhead."""
    byte_offsets = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, data]
    ).cast(pa.binary())


def unpack_binary(column: ArrowColumn, dtype: type) -> np.ndarray:
    """Unpack a column created by ``pack_binary`` into a flat array."""
    return byte_view(column)[0].view(dtype)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of n consecutive segments to n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the n + 1 offsets delimiting runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function so each output bit depends on all input bits."""
    mixed = (hashes ^ (hashes >> 32)) * GOLDEN_RATIO_64
    return mixed ^ (mixed >> 29)


def block_slices(texts: ArrowColumn, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split a text column into row slices of about ``block_bytes`` bytes to limit memory use per task."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            find_run_offsets(byte_view(texts)[1][:-1] // block_bytes).tolist()
        )
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks with about ``block_bytes`` bytes of ``text`` each."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in block_slices(batch["text"], block_bytes)
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch rows so that no group spans multiple batches. The input must be sorted by ``key``."""
    buffered = []
    for batch in filter(len, batches):
        last_group_start = find_run_offsets(batch[key].to_numpy())[-2]
        if last_group_start:
            yield pa.Table.from_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words on ASCII whitespace.

    ``data`` stores each word followed by a single space. Word i starts at byte offset ``starts[i]``, and text t
    contains words ``bounds[t]`` (inclusive) to ``bounds[t + 1]`` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: ArrowColumn) -> "Words":
        return cls.of_bytes(*byte_view(texts))

    @classmethod
    def of_bytes(cls, data: np.ndarray, offsets: np.ndarray) -> "Words":
        padded = np.insert(data, offsets[1:], SPACE)
        in_word = (padded != SPACE) & ((padded < ord("\t")) | (padded > ord("\r")))
        ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
        padded[ends], in_word[ends] = SPACE, True
        normalized = padded[in_word]
        starts = np.concatenate([[0], np.flatnonzero(normalized == SPACE) + 1])
        return cls(
            normalized, starts, np.searchsorted(ends, offsets + np.arange(len(offsets)))
        )

    @property
    def counts(self) -> np.ndarray:
        """Number of words in each text."""
        return np.diff(self.bounds)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the distinct words (with trailing spaces)."""
        encoded = pack_binary(self.data, self.starts).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def phrases(
        self, range_starts: np.ndarray, range_ends: np.ndarray
    ) -> Iterator[bytes]:
        """Yield the space-separated phrase for each range of word indices."""
        byte_starts = self.starts[range_starts]
        return byte_slices(
            self.data, byte_starts, np.maximum(self.starts[range_ends] - 1, byte_starts)
        )


def byte_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    content = data.tobytes()
    return (content[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
