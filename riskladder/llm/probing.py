"""A distributed hash index for finding candidate positions of duplicate substrings in a corpus.

A probe is a position in a text plus the hash of the content there; some probes are also index entries. A probe is
a hit if its hash occurs at least twice, at least once as an entry. There is roughly one probe per word, so probes
are packed into eight bytes each and shuffled to buckets whose count scales with the corpus size.

False positives are possible, but false negatives are not. To avoid skew, probes whose hash is a hot key within a
block of texts are marked as hits immediately, and only one entry is sent for that hash. This keeps a passage shared
by a third of the corpus from overloading its bucket.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from riskladder.functions.frames import aggregate
from riskladder.llm.batches import (
    pack_binary,
    find_run_offsets,
    iter_text_blocks,
    unpack_binary,
)
from riskladder.llm.corpus import ROW_KEY_COLUMNS
from riskladder.session import get_shuffle_partitions

PROBES_PER_BUCKET = 1_500_000
HOT_KEY_THRESHOLD = 8

_PACKED_PROBES_SCHEMA = "bucket int, ranks binary, variants binary, counts binary, positions binary, marks binary"
_HITS_SCHEMA = "rank long, variant long, position int"


class Probes(NamedTuple):
    """The probes of a block of texts, ordered by text."""

    text: np.ndarray
    position: np.ndarray
    key: np.ndarray
    is_entry: np.ndarray


def find_hits(
    texts: DataFrame, probes_of: Callable[[pa.Array], Probes], bytes_per_probe: float
) -> DataFrame:
    """Return the ``ROW_KEY_COLUMNS`` and hit ``positions`` of each text that has hits."""
    n_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    n_buckets = max(
        get_shuffle_partitions(texts.sparkSession),
        ceil(n_bytes / bytes_per_probe / PROBES_PER_BUCKET),
    )
    # Sort so that a retried task builds the same blocks and emits the same output as the lost attempt.
    sorted_texts = texts.select(*ROW_KEY_COLUMNS, "text").sortWithinPartitions(
        *ROW_KEY_COLUMNS
    )
    packed = sorted_texts.mapInArrow(
        partial(_partition_probes, probes_of, n_buckets), _PACKED_PROBES_SCHEMA
    )
    hits = (
        packed.repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(_match_probes, _HITS_SCHEMA)
    )
    return aggregate(hits, ROW_KEY_COLUMNS, "collect_set(position) AS positions")


def _partition_probes(
    probes_of: Callable[[pa.Array], Probes],
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        probes = probes_of(block["text"])
        sorted_keys = np.sort(probes.key)
        hot_keys = sorted_keys[HOT_KEY_THRESHOLD:][
            sorted_keys[HOT_KEY_THRESHOLD:] == sorted_keys[:-HOT_KEY_THRESHOLD]
        ]
        is_hot = pd.Series(probes.key).isin(np.unique(hot_keys)).to_numpy()
        hot_indices = np.flatnonzero(is_hot)
        needs_lookup = ~is_hot
        needs_lookup[
            hot_indices[np.unique(probes.key[hot_indices], return_index=True)[1]]
        ] = True
        lookup_indices = np.flatnonzero(needs_lookup)

        tagged_hashes = (probes.key.astype(np.uint32) << 1) | (probes.is_entry | is_hot)
        buckets = ((probes.key[lookup_indices] >> 32) % n_buckets).astype(
            np.min_scalar_type(n_buckets)
        )
        yield _pack_probes(block, probes, tagged_hashes, lookup_indices, buckets)
        # Hot-key probes are known hits, so route them through negative buckets, salted per text.
        salts = (block["variant"].to_numpy() ^ block["rank"].to_numpy()) + np.arange(
            len(block)
        )
        yield _pack_probes(
            block,
            probes,
            tagged_hashes,
            hot_indices,
            -1 - salts[probes.text[hot_indices]] % n_buckets,
        )


def _pack_probes(
    block: pa.RecordBatch,
    probes: Probes,
    tagged_hashes: np.ndarray,
    indices: np.ndarray,
    buckets: np.ndarray,
) -> pa.RecordBatch:
    order = np.argsort(buckets, kind="stable")
    indices, buckets = indices[order], buckets[order]
    text_indices = probes.text[indices]
    bucket_offsets = find_run_offsets(buckets)
    text_offsets = find_run_offsets(buckets, text_indices)
    source_rows = text_indices[text_offsets[:-1]]
    source_offsets = np.searchsorted(text_offsets, bucket_offsets)
    return pa.record_batch(
        {
            "bucket": buckets[bucket_offsets[:-1]].astype(np.int32),
            "ranks": pack_binary(block["rank"].to_numpy()[source_rows], source_offsets),
            "variants": pack_binary(
                block["variant"].to_numpy()[source_rows], source_offsets
            ),
            "counts": pack_binary(
                np.diff(text_offsets).astype(np.int32), source_offsets
            ),
            "positions": pack_binary(
                probes.position[indices].astype(np.int32), bucket_offsets
            ),
            "marks": pack_binary(tagged_hashes[indices], bucket_offsets),
        }
    )


def _match_probes(parcels: pa.Table) -> pa.Table:
    tagged_hashes = unpack_binary(parcels["marks"], np.uint32)
    if parcels["bucket"][0].as_py() < 0:
        hits = np.arange(len(tagged_hashes))
    else:
        # The low bit flags an entry, so entries sort after other probes with the same hash.
        sorted_hashes = np.sort(tagged_hashes)
        matched_entries = sorted_hashes[1:][
            sorted_hashes[1:] == (sorted_hashes[:-1] | 1)
        ]
        hits = np.flatnonzero(pd.Series(tagged_hashes | 1).isin(matched_entries))
    source_rows = np.searchsorted(
        np.cumsum(unpack_binary(parcels["counts"], np.int32)), hits, side="right"
    )
    return pa.table(
        {
            "rank": unpack_binary(parcels["ranks"], np.int64)[source_rows],
            "variant": unpack_binary(parcels["variants"], np.int64)[source_rows],
            "position": unpack_binary(parcels["positions"], np.int32)[hits],
        }
    )
