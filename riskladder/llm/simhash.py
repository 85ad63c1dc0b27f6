"""Near-duplicate detection by SimHash fingerprints and multi-index hashing.

Two fingerprints that differ in at most d bits differ in at most d // m bits of one of their m segments (Norouzi,
Punjani and Fleet 2012). So there is one hash table per segment; every distinct fingerprint probes the values in a
small Hamming ball around each of its segments, and the candidates are verified on all 64 bits.

Exact duplicates share a fingerprint and are searched once. Hot buckets are split into tiles of bounded size, and
verified matches are reduced to a spanning forest in the task that finds them, so no pairs are ever shuffled.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskladder.errors import require
from riskladder.functions.frames import aggregate, union_all
from riskladder.llm.batches import Words, block_slices, ranges, find_run_offsets
from riskladder.llm.components import with_component_ids
from riskladder.llm.corpus import nest_row, text_or_empty, unnest_row
from riskladder.llm.staging import materialize
from riskladder.session import ship_package

BITS = 64
SHINGLE_SEED = 42
_SHINGLES_PER_STEP = 60_000
_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class SimHashSettings:
    shingle_words: int = 3
    max_distance: int = 3
    n_segments: int = 2
    tile_size: int = 256

    def __post_init__(self) -> None:
        require(
            self.shingle_words > 0 and self.tile_size > 0,
            "shingles and tiles can't be empty",
        )
        require(
            self.max_distance >= 0 and 2 <= self.n_segments <= BITS,
            "need a distance and 2 to 64 segments",
        )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash: the bits set in more than half of the XXH64 hashes of a text's word shingles.

    ASCII letters are lowercased. A text shorter than a shingle counts as one shingle; a text with no words gets zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        chunks = [
            _compute_fingerprints(texts[rows], shingle_words)
            for rows in block_slices(texts, _BLOCK_BYTES)
        ]
        return pa.array(np.concatenate(chunks) if chunks else [], pa.int64())

    return simhash(text)


def find_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest non-null id in the connected component. Texts with no words match like any others.
    """
    ship_package(documents.sparkSession)
    fingerprints = materialize(
        documents.select(
            "doc_id",
            fingerprint(text_or_empty(), settings.shingle_words).alias("fingerprint"),
        )
    )
    return _with_components(fingerprints, settings).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ``doc_id`` with nulls last."""
    ship_package(documents.sparkSession)
    sort_key = F.expr(
        "struct(row.doc_id IS NULL AS unnamed, row.doc_id, monotonically_increasing_id() AS serial)"
    )
    fingerprint_col = fingerprint(text_or_empty("row.text"), settings.shingle_words)
    rows = materialize(
        nest_row(documents).withColumns(
            {"doc_id": sort_key, "fingerprint": fingerprint_col}
        )
    )
    clustered = _with_components(rows.drop("row"), settings)
    duplicate_ids = materialize(
        clustered.filter("doc_id != component_id").select("doc_id.serial")
    )
    return unnest_row(
        rows.select("row", "doc_id.serial").join(duplicate_ids, "serial", "left_anti")
    )


def find_hamming_neighbours(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return all edges between distinct fingerprints, as rows of a ``node`` and a bounded list of ``neighbours``."""
    bounds = [
        BITS * segment // settings.n_segments
        for segment in range(settings.n_segments + 1)
    ]
    radius = settings.max_distance // settings.n_segments
    entries = union_all(
        _probe_hamming_ball(fingerprints, low, high, 0)
        for low, high in pairwise(bounds)
    )
    probes = union_all(
        _probe_hamming_ball(fingerprints, low, high, radius)
        for low, high in pairwise(bounds)
    )

    tile_counts = aggregate(
        entries, ["cell"], f"ceil(count(*) / {settings.tile_size}) AS n_tiles"
    )
    tiled = entries.join(
        materialize(tile_counts.filter("n_tiles > 1")), "cell", "left"
    ).selectExpr(
        "cell",
        "fingerprint",
        "pmod(xxhash64(fingerprint), coalesce(n_tiles, 1)) AS tile",
    )
    index = materialize(
        aggregate(tiled, ["cell", "tile"], "collect_list(fingerprint) AS members")
    )
    is_edge = f"(flips != 0 OR other < fingerprint) AND bit_count(other ^ fingerprint) <= {settings.max_distance}"
    return probes.join(index, "cell").selectExpr(
        "fingerprint AS node", f"filter(members, other -> {is_edge}) AS neighbours"
    )


def _probe_hamming_ball(
    fingerprints: DataFrame, low: int, high: int, radius: int
) -> DataFrame:
    """Return the buckets within ``radius`` of one segment. Edges are undirected, so larger values are skipped."""
    masks = [
        sum(1 << bit for bit in bits)
        for n in range(radius + 1)
        for bits in combinations(range(high - low), n)
    ]
    return (
        fingerprints.selectExpr(
            "fingerprint",
            f"shiftrightunsigned(fingerprint, {low}) & {(1 << (high - low)) - 1}L AS segment",
            f"explode(array({', '.join(f'{mask}L' for mask in masks)})) AS flips",
        )
        .filter("segment ^ flips <= segment")
        .selectExpr(
            "fingerprint", "flips", f"(segment ^ flips) * {BITS} + {low} AS cell"
        )
    )


def _with_components(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    distinct = materialize(
        aggregate(fingerprints, ["fingerprint"], "min(doc_id) AS first_id")
    )
    components = with_component_ids(
        distinct.selectExpr("*", "fingerprint AS node"),
        find_hamming_neighbours(distinct, settings),
    )
    return fingerprints.join(
        components.select("fingerprint", "component_id"), "fingerprint"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(pc.ascii_lower(texts))
    n_shingles = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    text_idx = np.repeat(np.arange(len(texts)), n_shingles)
    start = ranges(words.bounds[:-1], n_shingles)
    end = np.minimum(start + shingle_words, words.bounds[1:][text_idx])
    bit_counts = np.zeros((len(texts), BITS), np.int64)
    for offset in range(0, len(start), _SHINGLES_PER_STEP):
        chunk = slice(offset, offset + _SHINGLES_PER_STEP)
        hashes = np.fromiter(
            map(
                xxh64_intdigest,
                words.phrases(start[chunk], end[chunk]),
                repeat(SHINGLE_SEED),
            ),
            "<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
        run_starts = find_run_offsets(text_idx[chunk])[:-1]
        # Sum four 16-bit counters per 64-bit addition; chunks are small enough that no counter overflows.
        sums = np.add.reduceat(bits.astype(np.uint16).view(np.uint64), run_starts)
        bit_counts[text_idx[chunk][run_starts]] += sums.view(np.uint16)
    return np.packbits(2 * bit_counts > n_shingles[:, None], axis=1).view("<i8").ravel()
