"""Shared Spark plan for exact substring deduplication.

A search operates on *windows* of a fixed number of units (bytes or words). It selects *anchors* so that identical
windows contain the same anchor at the same offset. Then:

1. Anchors are probed by hash, which filters out nearly all non-repeated text.
2. Each remaining anchor is extracted with its *context*: all the windows it represents. Identical contexts within a
   block are resolved map-side, and only the first is shuffled.
3. Contexts are partitioned by anchor, and the search compares their actual content.
4. The repeated windows are joined back to their documents as spans.

A hot anchor, with too many contexts for one task, is split into several longer anchors, down to single windows if
necessary. Hashes only determine which candidates are compared, so the result is exact.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import partial
from math import isqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskladder.functions.arrow import to_ragged_lists
from riskladder.functions.frames import aggregate, union_all
from riskladder.llm.batches import find_run_offsets, iter_text_blocks, rebatch_by_key
from riskladder.llm.corpus import ROW_KEY_COLUMNS, select_keyed_texts
from riskladder.llm.probing import Probes, find_hits
from riskladder.llm.staging import scratch, materialize
from riskladder.session import ship_package, get_shuffle_partitions

CONTEXTS_PER_STEP = 100_000

# A block position is encoded as text index * TEXT_STRIDE + position within the text.
TEXT_STRIDE = 1 << 32

_CONTEXT_SCHEMA = (
    "rank long, variant long, start int, size int, lead int, key long, content binary"
)
_SPAN_SCHEMA = "rank long, variant long, start int, size int"


class Contexts(NamedTuple):
    """Slices of a block of texts: ``size`` units from ``start``, with the anchor at offset ``lead``."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    lead: np.ndarray
    key: np.ndarray
    content: pa.Array


class RepeatSearch(ABC):
    """Strategy interface for selecting anchors and comparing windows."""

    length: int
    """Window length in units."""
    keep_first: bool
    """Whether to keep the first occurrence of a window and treat only later ones as repeats."""
    precedence: Sequence[str]
    """Context columns that define the order of occurrences."""
    max_contexts: int
    """Maximum number of contexts per anchor that a task compares."""

    @property
    @abstractmethod
    def n_offsets(self) -> int:
        """Number of possible anchor offsets within a window."""

    @property
    @abstractmethod
    def bytes_per_probe(self) -> float:
        """Low estimate of the bytes between consecutive probes, used to size the index."""

    @abstractmethod
    def probes(self, texts: pa.Array) -> Probes:
        """Return the anchors of a block of texts."""

    @abstractmethod
    def contexts(
        self, texts: pa.Array, text: np.ndarray, position: np.ndarray
    ) -> Iterator[Contexts]:
        """Yield the contexts of the given anchors, at most ``CONTEXTS_PER_STEP`` at a time."""

    @abstractmethod
    def repeated(self, contexts: pa.Table, ranks: np.ndarray) -> np.ndarray:
        """Return a mask of repeated windows, with one row per context and one column per anchor offset."""

    @abstractmethod
    def part_sql(self, skip: str, size: str) -> str:
        """Return a SQL expression for ``size`` units of ``content`` after the first ``skip``."""

    @abstractmethod
    def without(
        self, texts: pa.Array, text: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple:
        """Return each text's unit count and its bytes with the given sorted, disjoint spans removed."""


def remove_repeats(documents: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return each document's ``doc_id``, ``n_units``, maximal removed ``spans`` and ``kept`` bytes."""
    ship_package(documents.sparkSession)
    texts = select_keyed_texts(documents)
    with scratch(find_hits(texts, search.probes, search.bytes_per_probe)) as hits:
        with_hits = texts.drop("doc_id").join(hits.hint("merge"), ROW_KEY_COLUMNS)
        with scratch(
            with_hits.mapInArrow(partial(_extract_contexts, search), _CONTEXT_SCHEMA)
        ) as contexts:
            local_spans = contexts.where("key IS NULL").select(
                *ROW_KEY_COLUMNS, "start", "size"
            )
            all_spans = union_all(
                [
                    local_spans,
                    *_find_repeated_spans(contexts.where("key IS NOT NULL"), search),
                ]
            )
            spans = materialize(
                aggregate(
                    all_spans,
                    ROW_KEY_COLUMNS,
                    f"collect_set(start * {TEXT_STRIDE} + size) AS spans",
                )
            )
    id_type = documents.select("doc_id").schema[0].dataType.simpleString()
    schema = f"doc_id {id_type}, n_units long, spans array<struct<start: long, end: long>>, kept binary"
    return texts.join(spans.hint("merge"), ROW_KEY_COLUMNS, "left").mapInArrow(
        partial(_remove_spans, search), schema
    )


def spans_to_mask(n_units: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Convert sorted, non-overlapping spans to a boolean mask of length ``n_units``."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [n_units]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def refined(classes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Assign a new class id to each distinct (class, value) pair. Values must be non-negative 32-bit integers."""
    return pd.factorize((classes.astype(np.int64) << 32) | values)[0]


def has_earlier_occurrence(classes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return whether each element's equivalence class has a member with a smaller rank."""
    min_ranks = np.full(len(classes), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, classes, ranks)
    return ranks > min_ranks[classes]


def _find_repeated_spans(
    contexts: DataFrame, search: RepeatSearch
) -> Iterator[DataFrame]:
    """Yield the spans of repeated windows, progressively widening hot anchors to reduce skew."""
    n_partitions = get_shuffle_partitions(contexts.sparkSession)
    for n_offsets in (isqrt(search.n_offsets), 1):
        hot_keys = materialize(
            contexts.groupBy("key")
            .count()
            .where(f"count > {search.max_contexts}")
            .select("key")
        )
        no_hot_keys = hot_keys.isEmpty()
        unskewed = (
            contexts if no_hot_keys else contexts.join(hot_keys, "key", "left_anti")
        )
        yield unskewed.repartition(n_partitions, "key").sortWithinPartitions(
            "key"
        ).mapInArrow(partial(_match_contexts, search), _SPAN_SCHEMA)
        if no_hot_keys:
            return
        contexts = _widen_anchors(
            contexts.join(hot_keys, "key", "left_semi"), search, n_offsets
        )

    # Each context is now a single window, so grouping by content finds the duplicates and only ordering remains.
    sort_key = f"struct({', '.join(search.precedence)})"
    duplicates = materialize(
        aggregate(
            contexts, ["content"], f"min({sort_key}) AS first", "count(*) AS n"
        ).where("n > 1")
    )
    repeats = contexts.join(duplicates, "content").where(
        f"{sort_key} > first" if search.keep_first else "true"
    )
    yield repeats.select(*ROW_KEY_COLUMNS, "start", "size")


def _widen_anchors(
    contexts: DataFrame, search: RepeatSearch, n_offsets: int
) -> DataFrame:
    """Split contexts into chunks of up to ``n_offsets`` windows, each keyed on the content its windows share."""
    min_offset = f"(lead - size + {search.length})"
    chunks = contexts.selectExpr(
        "*",
        f"explode(sequence({min_offset} - {min_offset} % {n_offsets}, lead, {n_offsets})) AS piece",
    ).selectExpr(
        "*",
        f"least(lead, piece + {n_offsets - 1}) AS high",
        f"greatest({min_offset}, piece) AS low",
    )
    size = f"{search.length} + high - low"
    return chunks.selectExpr(
        *ROW_KEY_COLUMNS,
        "start + lead - high AS start",
        f"{size} AS size",
        "high AS lead",
        f"xxhash64(piece, {search.part_sql('lead - piece', str(search.length - n_offsets + 1))}) AS key",
        f"{search.part_sql('lead - high', size)} AS content",
    )


def _extract_contexts(
    search: RepeatSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the contexts to compare, plus null-key rows for spans already known to repeat within the block."""
    for block in iter_text_blocks(batches):
        hits = np.sort(
            _to_block_positions(
                block["positions"], block["positions"].flatten().to_numpy()
            )
        )
        row_keys = block.select(ROW_KEY_COLUMNS)
        for contexts in search.contexts(block["text"], *np.divmod(hits, TEXT_STRIDE)):
            rows = _build_span_batch(
                row_keys, contexts.text, contexts.start, contexts.size
            )
            rows = rows.append_column("lead", pa.array(contexts.lead, pa.int32()))
            rows = rows.append_column("key", pa.array(contexts.key.view(np.int64)))
            rows = rows.append_column("content", contexts.content)
            classes = refined(
                contexts.content.dictionary_encode().indices.to_numpy(), contexts.lead
            )
            has_earlier = has_earlier_occurrence(
                classes, _rank_rows(rows, search.precedence)
            )
            yield rows.filter(~has_earlier)

            is_repeat = (
                has_earlier if search.keep_first else np.bincount(classes)[classes] > 1
            )
            starts = contexts.text[is_repeat] * TEXT_STRIDE + contexts.start[is_repeat]
            text_idx, start, end = _merge_spans(
                starts, starts + contexts.size[is_repeat]
            )
            spans = _build_span_batch(row_keys, text_idx, start, end - start)
            null_columns = [
                pa.nulls(len(spans), column.type)
                for column in rows.columns[spans.num_columns :]
            ]
            yield pa.record_batch(spans.columns + null_columns, schema=rows.schema)


def _match_contexts(
    search: RepeatSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for contexts in rebatch_by_key(batches, "key"):
        is_repeat = search.repeated(contexts, _rank_rows(contexts, search.precedence))
        row_idx, edges = np.nonzero(
            np.diff(is_repeat, axis=1, prepend=False, append=False)
        )
        row_idx = row_idx[::2]
        min_offset = edges[::2]
        max_offset = edges[1::2] - 1
        anchors = (contexts["start"].to_numpy() + contexts["lead"].to_numpy())[row_idx]
        yield _build_span_batch(
            contexts,
            row_idx,
            anchors - max_offset,
            search.length + max_offset - min_offset,
        )


def _remove_spans(
    search: RepeatSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        starts, sizes = np.divmod(block["spans"].flatten().to_numpy(), TEXT_STRIDE)
        starts = _to_block_positions(block["spans"], starts)
        text_idx, start, end = _merge_spans(starts, starts + sizes)
        n_units, kept_bytes = search.without(block["text"], text_idx, start, end)
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        span_lists = to_ragged_lists(spans, np.bincount(text_idx, minlength=len(block)))
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_units": n_units,
                "spans": span_lists,
                "kept": kept_bytes,
            }
        )


def _to_block_positions(lists: pa.Array, positions: np.ndarray) -> np.ndarray:
    """Convert flattened per-text positions to block positions."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths) * TEXT_STRIDE + positions


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans of block positions. Returns each span's text index, start and end."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    return *np.divmod(starts[gaps[:-1]], TEXT_STRIDE), ends[gaps[1:]] % TEXT_STRIDE


def _rank_rows(rows: pa.Table | pa.RecordBatch, order_by: Sequence[str]) -> np.ndarray:
    """Return each row's zero-based rank by the given columns; ties get the same rank."""
    columns = [rows[name].to_numpy() for name in order_by]
    order = np.lexsort(columns[::-1])
    run_offsets = find_run_offsets(*(column[order] for column in columns))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.repeat(run_offsets[:-1], np.diff(run_offsets))
    return ranks


def _build_span_batch(
    source: pa.Table | pa.RecordBatch,
    row_idx: np.ndarray,
    start: np.ndarray,
    size: np.ndarray,
) -> pa.RecordBatch:
    row_keys = {name: source[name].to_numpy()[row_idx] for name in ROW_KEY_COLUMNS}
    return pa.record_batch(
        {**row_keys, "start": start.astype(np.int32), "size": size.astype(np.int32)}
    )
