"""Cross-document deduplication of word sequences using fixed-block anchors.

Every document is split into non-overlapping blocks of about half a window, and only these are indexed. Every window
contains a complete block, so probing the index with the rolling block hash at every word misses no repeat.

The hits for a block are then extended together, word by word, in both directions. Hits that still match form an
equivalence class, which avoids pairwise comparison. Extension stops at the window length, where the next block's hit
continues the match, and overlapping extensions merge into maximal repeats. ``repeats`` distributes the work.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from riskladder.errors import require
from riskladder.llm.batches import (
    GOLDEN_RATIO_64,
    Words,
    lengths_to_offsets,
    pack_binary,
    ranges,
    mix_hashes,
)
from riskladder.llm.probing import Probes
from riskladder.llm.repeats import (
    CONTEXTS_PER_STEP,
    Contexts,
    RepeatSearch,
    spans_to_mask,
    has_earlier_occurrence,
    refined,
    remove_repeats,
)


def remove_repeated_words(
    documents: DataFrame, length: int = 13, max_contexts: int = 50_000
) -> DataFrame:
    """Remove every sequence of ``length`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation; matching uses the original input. Repeats
    within one document are kept, as are those between rows with the same id. Null ids sort last.

    Returns ``doc_id``, ``n_words``, the maximal removed ``spans`` as word offsets, and ``text``: the remaining words
    joined by single spaces. ``max_contexts`` limits memory per task and does not affect the result.
    """
    require(length >= 1, "a window needs at least one word")
    deduplicated = remove_repeats(documents, BlockSearch(length, max_contexts))
    return deduplicated.selectExpr(
        "doc_id", "n_units AS n_words", "spans", "string(kept) AS text"
    )


@dataclass(frozen=True)
class BlockSearch(RepeatSearch):
    length: int
    max_contexts: int
    keep_first = True
    precedence = ("rank",)
    bytes_per_probe = 6

    @property
    def block_words(self) -> int:
        return (self.length + 1) // 2

    @property
    def n_offsets(self) -> int:
        return self.length - self.block_words + 1

    def probes(self, texts: pa.Array) -> Probes:
        words = Words.of(texts)
        n_probes = np.where(
            words.counts >= self.length, words.counts - self.block_words + 1, 0
        )
        text_idx = np.repeat(np.arange(len(texts)), n_probes)
        position = ranges(np.zeros(len(texts), np.int64), n_probes)
        keys = self._rolling_hashes(words)[words.bounds[text_idx] + position]
        return Probes(text_idx, position, keys, position % self.block_words == 0)

    def contexts(
        self, texts: pa.Array, text: np.ndarray, position: np.ndarray
    ) -> Iterator[Contexts]:
        words = Words.of(texts)
        keys = self._rolling_hashes(words)
        for offset in range(0, len(text), CONTEXTS_PER_STEP):
            text_idx = text[offset : offset + CONTEXTS_PER_STEP]
            anchor = position[offset : offset + CONTEXTS_PER_STEP]
            start = np.maximum(anchor - self.n_offsets + 1, 0)
            end = np.minimum(anchor + self.length, words.counts[text_idx])
            base = words.bounds[text_idx]
            content = pa.array(words.phrases(base + start, base + end), pa.binary())
            yield Contexts(
                text_idx,
                start,
                end - start,
                anchor - start,
                keys[base + anchor],
                content,
            )

    def repeated(self, contexts: pa.Table, ranks: np.ndarray) -> np.ndarray:
        words = Words.of(contexts["content"])
        token_ids, vocabulary = words.numbered()
        block_starts = words.bounds[:-1] + contexts["lead"].to_numpy()
        unique_sentinels = len(vocabulary) + np.arange(len(contexts))

        def extend_match(classes: np.ndarray, offset: int) -> np.ndarray:
            positions = block_starts + offset
            in_bounds = (positions >= words.bounds[:-1]) & (
                positions < words.bounds[1:]
            )
            return refined(
                classes,
                np.where(
                    in_bounds, token_ids.take(positions, mode="clip"), unique_sentinels
                ),
            )

        block_classes = reduce(
            extend_match, range(self.block_words), np.zeros(len(contexts), np.int64)
        )
        left_classes = accumulate(
            range(-1, -self.n_offsets, -1), extend_match, initial=block_classes
        )
        right_classes = list(
            accumulate(
                range(self.block_words, self.length),
                extend_match,
                initial=block_classes,
            )
        )
        window_classes = map(refined, left_classes, reversed(right_classes))
        return np.column_stack(
            [has_earlier_occurrence(classes, ranks) for classes in window_classes]
        )

    def part_sql(self, skip: str, size: str) -> str:
        words = f"slice(split(decode(content, 'ISO-8859-1'), ' '), {skip} + 1, {size})"
        return f"encode(array_join({words}, ' '), 'ISO-8859-1')"

    def without(
        self, texts: pa.Array, text: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple:
        words = Words.of(texts)
        starts = words.starts[words.bounds[text] + start]
        ends = words.starts[words.bounds[text] + end]
        sizes = np.diff(words.starts[words.bounds]) - np.bincount(
            text, ends - starts, len(texts)
        ).astype(np.int64)
        kept_bytes = words.data[~spans_to_mask(len(words.data), starts, ends)]
        trailing_spaces = np.cumsum(sizes)[sizes > 0] - 1
        return words.counts, pack_binary(
            np.delete(kept_bytes, trailing_spaces),
            lengths_to_offsets(np.maximum(sizes - 1, 0)),
        )

    def _rolling_hashes(self, words: Words) -> np.ndarray:
        """Return the hash of the block starting at each word."""
        token_ids, vocabulary = words.numbered()
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64
        )[token_ids]
        block_hashes = np.zeros(
            max(len(word_hashes) - self.block_words + 1, 0), np.uint64
        )
        for offset in range(self.block_words):
            block_hashes *= GOLDEN_RATIO_64
            block_hashes += word_hashes[offset : offset + len(block_hashes)]
        return mix_hashes(block_hashes)
