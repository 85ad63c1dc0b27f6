"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Identical vectors are deduplicated first. The distinct vectors are hash-partitioned into shards of bounded size, and
each shard's index is built once and materialized. Every vector then queries every shard: a task takes two shards and
searches each with the other's vectors, so a pair has two chances to be found. The task increases its beam width until
a recall audit against brute force passes, and verifies all candidates in double precision. It emits link counts and
a spanning forest rather than pairs, and the forests are merged into connected components.

Because every shard is queried, the work per vector grows with the number of shards. Make shards as large as task
memory allows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskladder.domain import SEED
from riskladder.errors import require
from riskladder.functions.arrow import to_matrix, to_ragged_lists
from riskladder.functions.frames import aggregate
from riskladder.llm.batches import lengths_to_offsets
from riskladder.llm.components import union_components, with_component_ids
from riskladder.llm.hnsw import Graph
from riskladder.llm.staging import materialize
from riskladder.session import ship_package, get_shuffle_partitions

_HUBS_PER_STEP = 32
_TILE_SIZE = 1024

_IS_VALID_VECTOR = "exists(vector, x -> x != 0) AND NOT exists(vector, x -> x IS NULL OR isnan(x) OR abs(x) = double('Infinity'))"
_GRAPH_SCHEMA = "node long, copies long, vector array<double>, width int, shard int, place int, hub int, links array<int>"


@dataclass(frozen=True)
class EmbeddingSettings:
    """Settings for embedding deduplication.

    ``shard_values`` limits the number of values (vector components plus links) per shard. A recall audit samples up to
    ``audit_size`` real queries and adds ``audit_size`` synthetic ones, each just within ``min_cosine`` of a vector in
    the shard.
    """

    min_cosine: float = 0.95
    min_recall: float = 0.99
    audit_size: int = 200
    degree: int = 32
    beam: int = 32
    min_shards: int = 4
    shard_values: int = 1 << 22

    def __post_init__(self) -> None:
        require(
            0 < self.min_cosine < 1 and 0 < self.min_recall <= 1,
            "cosine and recall must lie between 0 and 1",
        )
        require(
            min(self.degree // 2, self.beam, self.audit_size, self.min_shards) >= 1,
            "counts must be positive",
        )


def find_similar_vectors(
    embeddings: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    ``n_links`` counts the other rows that match, and ``component_id`` is the smallest non-null id in the connected
    component. An ``embedding`` that is null, empty or zero, or contains a null or non-finite value, matches nothing.
    Vectors of different dimensions never match. Duplicate rows match each other and get identical results.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    vectors = embeddings.selectExpr(
        "vec_id", "cast(embedding AS array<double>) AS vector"
    )
    valid_vectors = vectors.filter(_IS_VALID_VECTOR)
    distinct_vectors = aggregate(
        valid_vectors, ["vector"], "min(vec_id) AS first_id", "count(*) AS copies"
    )
    nodes = materialize(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id())
    )
    matches = materialize(_search_all_shards(nodes, settings))

    link_counts = aggregate(matches, ["node"], "sum(n_links) AS n_others")
    components = with_component_ids(
        nodes, matches.selectExpr("node", "array(root) AS neighbours")
    )
    valid_results = valid_vectors.join(
        components.join(link_counts, "node", "left"), "vector"
    ).selectExpr(
        "vec_id", "copies - 1 + coalesce(n_others, 0) AS n_links", "component_id"
    )
    invalid_results = vectors.filter(
        f"NOT coalesce({_IS_VALID_VECTOR}, false)"
    ).selectExpr("vec_id", "0L", "vec_id")
    return valid_results.union(invalid_results).selectExpr(
        "*", "vec_id <=> component_id AS kept"
    )


def tune_beam_width(
    graph: Graph, queries: np.ndarray, settings: EmbeddingSettings
) -> int:
    """Return the first beam width, doubling from ``settings.beam``, that reaches ``min_recall`` against brute force."""
    rng = np.random.default_rng(SEED)
    targets = graph.vectors[rng.integers(len(graph.vectors), size=settings.audit_size)]
    noise = rng.standard_normal(targets.shape, np.float32)
    orthogonal = noise - targets * np.sum(noise * targets, axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(min=1e-30)
    angle = np.float32(0.99 * np.arccos(settings.min_cosine))
    sampled_queries = queries[rng.permutation(len(queries))[: settings.audit_size]]
    probes = np.vstack(
        [sampled_queries, np.cos(angle) * targets + np.sin(angle) * orthogonal]
    )

    ground_truth = probes @ graph.vectors.T >= settings.min_cosine
    probes = probes[ground_truth.any(axis=1)]
    ground_truth = ground_truth[ground_truth.any(axis=1)]
    beam = settings.beam
    while len(probes) and beam < len(graph.vectors):
        retrieved = np.zeros(ground_truth.shape, bool)
        retrieved[graph.hubs_in_reach(probes, settings.min_cosine, beam)] = True
        if (
            np.mean(
                (ground_truth & retrieved[:, graph.hubs]).sum(axis=1)
                / ground_truth.sum(axis=1)
            )
            >= settings.min_recall
        ):
            break
        beam *= 2
    return beam


def _search_all_shards(nodes: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """Search every pair of shards, returning each matched node's link count and local component root per pair."""
    n_values = nodes.selectExpr(
        f"coalesce(sum(size(vector) + {settings.degree}), 0)"
    ).first()[0]
    n_shards = max(settings.min_shards, ceil(n_values / settings.shard_values))
    n_tasks = max(get_shuffle_partitions(nodes.sparkSession), n_shards)

    def index_shard(shard: pa.Table) -> pa.Table:
        return _build_shard_index(shard, settings)

    def link_shards(shards: pa.Table) -> pa.Table:
        return _find_shard_links(shards, settings)

    hashed = nodes.selectExpr(
        "node", "copies", "vector", "size(vector) AS width", "xxhash64(vector) AS draw"
    )
    sharded = hashed.selectExpr(
        "*", f"int(pmod(draw, {n_shards})) AS shard"
    ).repartitionById(n_tasks, "shard")
    graphs = materialize(
        sharded.groupBy("width", "shard").applyInArrow(index_shard, _GRAPH_SCHEMA)
    )
    paired = graphs.selectExpr(
        "*", f"explode(sequence(0, {n_shards - 1})) AS partner"
    ).selectExpr(
        "*",
        "int(greatest(shard, partner) * (greatest(shard, partner) + 1L) div 2 + least(shard, partner)) AS pair",
    )
    by_pair = paired.repartitionById(n_tasks, "pair").groupBy("width", "pair")
    return by_pair.applyInArrow(link_shards, "node long, n_links long, root long")


def _build_shard_index(shard: pa.Table, settings: EmbeddingSettings) -> pa.Table:
    """Index a shard and return its rows in insertion order, each with its hub and its links from the base layer up."""
    shard = shard.sort_by("draw").drop_columns("draw")
    graph = Graph.build(
        _normalize_vectors(shard).astype(np.float32),
        settings.min_cosine,
        settings.degree,
        settings.beam,
    )
    source_nodes = np.concatenate(
        [np.arange(len(layer)) for layer in reversed(graph.layers)]
    )
    links = np.vstack(graph.layers[::-1])[np.argsort(source_nodes, kind="stable")]
    shard = shard.append_column(
        "place", pa.array(np.arange(len(shard), dtype=np.int32))
    )
    shard = shard.append_column("hub", pa.array(graph.hubs, pa.int32()))
    return shard.append_column(
        "links",
        to_ragged_lists(links.ravel(), np.bincount(source_nodes) * settings.degree),
    )


def _load_shard_graph(shard: pa.Table, unit_vectors: np.ndarray, degree: int) -> Graph:
    n_layers = pc.list_value_length(shard["links"]).to_numpy() // degree
    links = pc.list_flatten(shard["links"]).to_numpy().reshape(-1, degree)
    base_offsets = lengths_to_offsets(n_layers)[:-1]
    layers = [
        links[base_offsets[n_layers > level] + level]
        for level in reversed(range(n_layers[0]))
    ]
    return Graph(unit_vectors.astype(np.float32), layers, shard["hub"].to_numpy())


def _find_shard_links(shards: pa.Table, settings: EmbeddingSettings) -> pa.Table:
    shards = shards.sort_by([("shard", "ascending"), ("place", "ascending")])
    unit_vectors = _normalize_vectors(shards)
    row_counts = shards["copies"].to_numpy()
    is_self_join = shards["shard"][0] == shards["partner"][0]
    n_links = np.zeros(len(shards), np.int64)
    roots = np.arange(len(shards))
    for left, right in _candidate_tiles(shards, unit_vectors, is_self_join, settings):
        is_link = (
            unit_vectors[left] @ unit_vectors[right].T >= settings.min_cosine
        ) & (left[:, None] < right)
        n_links[left] += is_link @ row_counts[right]
        n_links[right] += row_counts[left] @ is_link
        rows, columns = np.nonzero(is_link & (roots[left][:, None] != roots[right]))
        union_components(roots, left[rows], right[columns])
    nodes = shards["node"].to_numpy()
    has_links = n_links > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "n_links": n_links[has_links],
            "root": nodes[roots[has_links]],
        }
    )


def _candidate_tiles(
    shards: pa.Table,
    unit_vectors: np.ndarray,
    is_self_join: bool,
    settings: EmbeddingSettings,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded tiles of row indices to compare.

    Each pair of rows whose hubs were matched by a search appears in one tile, with the lower index on the left.
    """
    boundary = pc.sum(pc.equal(shards["shard"], shards["shard"][0])).as_py()
    left = slice(0, boundary)
    right = slice(0 if is_self_join else boundary, len(shards))
    if right.start == right.stop:
        return
    hubs = shards["hub"].to_numpy() + np.where(
        np.arange(len(shards)) < boundary, 0, boundary
    )
    hub_pairs = []
    for query_rows, index_rows in (
        [(left, right)] if is_self_join else [(left, right), (right, left)]
    ):
        graph = _load_shard_graph(
            shards[index_rows], unit_vectors[index_rows], settings.degree
        )
        queries = unit_vectors[query_rows].astype(np.float32)
        query_idx, hub_idx = graph.hubs_in_reach(
            queries, settings.min_cosine, tune_beam_width(graph, queries, settings)
        )
        hub_pairs += [
            (hubs[query_rows][query_idx], hub_idx + index_rows.start),
            (hub_idx + index_rows.start, hubs[query_rows][query_idx]),
        ]
    left_hubs, right_hubs = map(np.concatenate, zip(*hub_pairs))
    is_candidate = (left_hubs < boundary) & (
        (left_hubs != right_hubs) | (np.bincount(hubs)[left_hubs] > 1)
    )
    left_hubs, right_hubs = left_hubs[is_candidate], right_hubs[is_candidate]
    distinct_hubs = np.unique(left_hubs)
    for start in range(0, len(distinct_hubs), _HUBS_PER_STEP):
        hub_batch = distinct_hubs[start : start + _HUBS_PER_STEP]
        sides = (
            np.flatnonzero(np.isin(hubs, side))
            for side in (hub_batch, right_hubs[np.isin(left_hubs, hub_batch)])
        )
        yield from product(
            *(
                np.split(rows, range(_TILE_SIZE, len(rows), _TILE_SIZE))
                for rows in sides
            )
        )


def _normalize_vectors(table: pa.Table) -> np.ndarray:
    """L2-normalize the vectors, first dividing each by its largest absolute value so that squaring can't overflow."""
    vectors = to_matrix(table["vector"])
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
