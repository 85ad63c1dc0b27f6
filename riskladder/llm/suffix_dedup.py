"""Exact substring deduplication with suffix arrays and longest-previous-factor (LPF) arrays.

The LPF of a suffix is its longest prefix that also starts at an earlier position. It is the longest common prefix
(LCP) with the nearest suffix, before or after it in suffix order, that has a smaller position (Crochemore and Ilie
2008). A duplicate starts wherever the LPF reaches the minimum length.

The suffix array of a whole corpus would not fit on one machine, but it is not needed. Suffixes whose first
``length`` bytes match have the same minimizer (the k-gram with the smallest hash) at the same offset in that window.
The suffix array therefore splits into independent partitions, one per minimizer and offset, and only those whose
minimizer occurs more than once are built. The ``repeats`` module distributes them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from riskladder.errors import require
from riskladder.llm.batches import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    byte_slices,
    byte_view,
    pack_binary,
    find_run_offsets,
    mix_hashes,
)
from riskladder.llm.probing import Probes
from riskladder.llm.repeats import (
    CONTEXTS_PER_STEP,
    Contexts,
    RepeatSearch,
    spans_to_mask,
    remove_repeats,
)

MAX_LENGTH = 4096
_WINDOWS_PER_STEP = 1 << 15
_INDEX_BITS = 16


def remove_repeated_bytes(
    documents: DataFrame,
    length: int = 200,
    keep_first: bool = True,
    max_contexts: int = 50_000,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs at an earlier position.

    Positions are ordered by ``doc_id`` (nulls last), then by offset. If ``keep_first`` is false, the first occurrence
    is also removed. Matches may overlap or fall within one document, never cross document boundaries, and are computed
    on the original input. Rows with the same id and text get the same result: they are duplicates, but neither counts
    as the earlier occurrence.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte offsets, and the ``kept`` bytes, which may
    be invalid UTF-8 if a span splits a character. ``max_contexts`` limits task memory without affecting the result.
    """
    require(1 <= length <= MAX_LENGTH, f"length must be from 1 to {MAX_LENGTH}")
    search = SuffixSearch(length, keep_first, max_contexts)
    return remove_repeats(documents, search).withColumnRenamed("n_units", "n_bytes")


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Returns the sort order and the LCP length of each adjacent pair, capped at ``depth``.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"V{depth}").ravel(), kind="stable")
    prefixes = prefixes[order]
    mismatches = prefixes[1:] != prefixes[:-1]
    lcp = mismatches.argmax(axis=1)
    return order, np.where(mismatches[np.arange(len(lcp)), lcp], lcp, depth)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return, for each suffix in sorted order, its maximum LCP length with any suffix at a smaller position.

    ``lcp`` is the LCP array returned by ``suffix_array``. Factors shorter than ``min_length`` are reported as 0.
    """
    left_lcp = _lcp_with_previous_smaller(positions, lcp, min_length)
    right_lcp = _lcp_with_previous_smaller(positions[::-1], lcp[::-1], min_length)[::-1]
    return np.maximum(left_lcp, right_lcp)


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each suffix's LCP with the nearest preceding suffix at a smaller position, using pointer jumping."""
    previous = np.arange(len(positions)) - 1
    min_lcp = np.concatenate([[0], lcp])
    active = np.flatnonzero(min_lcp >= min_length)
    while len(active := active[positions[previous[active]] >= positions[active]]):
        skipped = previous[active]
        min_lcp[active], previous[active] = (
            np.minimum(min_lcp[active], min_lcp[skipped]),
            previous[skipped],
        )
        active = active[min_lcp[active] >= min_length]
    return np.where(min_lcp >= min_length, min_lcp, 0)


@dataclass(frozen=True)
class SuffixSearch(RepeatSearch):
    length: int
    keep_first: bool
    max_contexts: int
    precedence = ("rank", "variant", "start")

    @property
    def anchor_bytes(self) -> int:
        """Minimizer size in bytes: the largest power of two up to a quarter of the window length, and at least 1."""
        return 1 << max(self.length.bit_length() - 3, 0)

    @property
    def n_offsets(self) -> int:
        return self.length - self.anchor_bytes + 1

    @property
    def bytes_per_probe(self) -> float:
        return self.n_offsets / 4

    def probes(self, texts: pa.Array) -> Probes:
        data, offsets = byte_view(texts)
        text_idx, anchor, key, _, _ = self._runs(data, offsets)
        return Probes(
            text_idx, anchor - offsets[text_idx], key, np.ones(len(key), bool)
        )

    def contexts(
        self, texts: pa.Array, text_idx: np.ndarray, position: np.ndarray
    ) -> Iterator[Contexts]:
        data, offsets = byte_view(texts)
        runs = self._runs(data, offsets)
        hits = np.searchsorted(runs[1], offsets[text_idx] + position)
        for start in range(0, len(hits), CONTEXTS_PER_STEP):
            hit_texts, anchor, key, first, last = (
                column[hits[start : start + CONTEXTS_PER_STEP]] for column in runs
            )
            content = pa.array(
                byte_slices(data, first, last + self.length), pa.binary()
            )
            yield Contexts(
                hit_texts,
                first - offsets[hit_texts],
                last - first + self.length,
                anchor - first,
                key,
                content,
            )

    def repeated(self, contexts: pa.Table, ranks: np.ndarray) -> np.ndarray:
        data, offsets = byte_view(contexts["content"])
        max_offset = contexts["lead"].to_numpy()
        min_offset = max_offset - contexts["size"].to_numpy() + self.length
        is_duplicate = np.zeros((len(contexts), self.n_offsets), bool)
        for offset in range(self.n_offsets):
            rows = np.flatnonzero((min_offset <= offset) & (offset <= max_offset))
            if len(rows) > 1:
                order, lcp = suffix_array(
                    data, offsets[rows] + max_offset[rows] - offset, self.length
                )
                rows = rows[order]
                # To flag first occurrences too, repeat the search with the corpus order reversed.
                for positions in [ranks[rows]] if self.keep_first else [rows, -rows]:
                    is_duplicate[
                        rows[longest_previous_factors(positions, lcp, self.length) > 0],
                        offset,
                    ] = True
        return is_duplicate

    def part_sql(self, offset: str, size: str) -> str:
        return f"substring(content, {offset} + 1, {size})"

    def without(
        self, texts: pa.Array, text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple:
        data, offsets = byte_view(texts)
        n_bytes = np.diff(offsets)
        n_retained = n_bytes - np.bincount(text_idx, end - start, len(texts)).astype(
            np.int64
        )
        retained_bytes = data[
            ~spans_to_mask(
                len(data), offsets[text_idx] + start, offsets[text_idx] + end
            )
        ]
        return n_bytes, pack_binary(retained_bytes, lengths_to_offsets(n_retained))

    def _runs(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Find runs of consecutive windows that share a minimizer.

        Returns each run's text index, minimizer position and hash, and first and last window start.
        """
        n_windows = len(data) - self.length + 1
        batches = [
            self._minimizers(data, start)
            for start in range(0, n_windows, _WINDOWS_PER_STEP)
        ]
        empty = np.empty(0, np.int64)
        first, anchor, key = map(
            np.concatenate, zip((empty, empty, empty.view(np.uint64)), *batches)
        )
        run_starts = find_run_offsets(anchor)[:-1]
        first, anchor, key = first[run_starts], anchor[run_starts], key[run_starts]
        text_idx = np.searchsorted(offsets, anchor, side="right") - 1
        last = np.minimum(
            np.append(first, n_windows)[1:] - 1, offsets[text_idx + 1] - self.length
        )
        first = np.maximum(first, offsets[text_idx])
        return tuple(
            column[first <= last]
            for column in (text_idx, anchor, mix_hashes(key), first, last)
        )

    def _minimizers(
        self, data: np.ndarray, start: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the minimizers for one batch of windows, taking the leftmost on ties.

        Returns the window starts where the minimizer changes, and each new minimizer's position and hash.
        """
        hashes = (
            data[start : start + _WINDOWS_PER_STEP + self.length - 1] * GOLDEN_RATIO_64
        )
        width = 1
        while width < self.anchor_bytes:
            hashes = (
                hashes[:-width] * np.uint64(pow(int(GOLDEN_RATIO_64), width, 2**64))
                + hashes[width:]
            )
            width *= 2
        window_min = (hashes >> _INDEX_BITS << _INDEX_BITS) | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while shift := min(width, self.n_offsets - width):
            window_min = np.minimum(window_min[:-shift], window_min[shift:])
            width += shift
        first = find_run_offsets(window_min)[:-1]
        anchor = (window_min[first] % (1 << _INDEX_BITS)).astype(np.int64)
        return first + start, anchor + start, hashes[anchor]
