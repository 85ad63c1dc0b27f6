"""Row-partitioned training data that stays cached on the executors while models are fitted.

This is the only module that uses the RDD API. Fitting can take hundreds of passes over the same
numpy arrays, and RDDs avoid the cost of query analysis and planning on every pass.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Any, NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark import Row, StorageLevel, TaskContext

from riskladder.functions.arrow import to_matrix
from riskladder.models.training_set import VALIDATION_FOLD, TrainingSet
from riskladder.session import core_count, ship_package

# Arrays with one entry per row, plus any state added by the learner.
Shard = dict[str, Any]

# Shards are spread evenly over all cores provided each gets MIN_SHARD_ROWS rows; none exceeds MAX_SHARD_ROWS.
MIN_SHARD_ROWS, MAX_SHARD_ROWS = 4096, 262_144
MIN_SHARDS = 2

# Partial aggregates up to this total size are merged on the driver, which is faster than running another stage.
_COLLECTED_BYTES = 2**24

_CHUNKS_PER_SHARD = 8
_FAN_IN = 64
_UPDATES_PER_CHECKPOINT = 8
_ARRAY_DTYPES = {
    "id": np.int64,
    "label": np.int8,
    "fold": np.int16,
    "weight": np.float64,
}

# A serialised storage level would require decompressing the shards on every pass.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


class PartialAggregate(Protocol):
    """A shard's mergeable partial result for one aggregation key."""

    def merged(self, other: Self) -> Self: ...


class SumAggregate(NamedTuple):
    sums: np.ndarray

    def merged(self, other: Self) -> Self:
        return SumAggregate(self.sums + other.sums)


class Shards:
    """Training data split into shards of bounded size, one per partition. Each row belongs to exactly one shard.

    A shard holds the rows' ``bins``, or their raw ``features`` if ``max_bins`` is not set.
    """

    def __init__(self, training: TrainingSet, max_bins: int | None):
        ship_package(training.spark)
        self._cores = core_count(training.spark)
        parallelism = max(1, min(self._cores, training.n_rows // MIN_SHARD_ROWS))
        self.n_shards = max(
            MIN_SHARDS,
            parallelism * math.ceil(training.n_rows / (parallelism * MAX_SHARD_ROWS)),
        )
        self.shard_rows = math.ceil(training.n_rows / self.n_shards)

        edges = training.bin_edges(max_bins) if max_bins else None
        types = _ARRAY_DTYPES | (
            {"bins": np.uint8} if max_bins else {"features": np.float64}
        )
        schema = ", ".join(["shard int", *(f"{name} binary" for name in types)])
        pack_fn = _make_chunk_packer(
            types, edges, self.n_shards, math.ceil(self.shard_rows / _CHUNKS_PER_SHARD)
        )
        chunks = training.rows.selectExpr(
            "id", "label", "fold", "weight", "features"
        ).mapInArrow(pack_fn, schema)
        partitioned = chunks.repartitionById(self.n_shards, "shard")
        self._cached = [
            partitioned.rdd.mapPartitions(partial(_assemble_shard, types)).persist(
                _STORAGE_LEVEL
            )
        ]
        self._n_updates = 0

    def __enter__(self) -> "Shards":
        return self

    def __exit__(self, *_: object) -> None:
        self._release(keep=0)

    def aggregate(
        self,
        map_fn: Callable[[Shard], Iterable[tuple[int, PartialAggregate]]],
        finalize_fn: Callable[[int, PartialAggregate], Any],
        n_keys: int,
        max_bytes: float = math.inf,
    ) -> dict:
        """Apply ``map_fn`` to each shard, merge the partial aggregates by zero-based key, and apply ``finalize_fn``.

        Merging uses as many shuffles as needed to limit each task to a few dozen partial aggregates per key.
        As in ``treeAggregate``, a few small results (at most ``max_bytes`` per shard) are merged without a shuffle.
        """
        if self.n_shards <= _FAN_IN and self.n_shards * max_bytes <= _COLLECTED_BYTES:
            collected = (
                self._cached[-1]
                .flatMap(lambda shard: _merge_by_key(map_fn(shard)).items())
                .collect()
            )
            self._release(keep=1)
            return {
                key: finalize_fn(key, agg)
                for key, agg in _merge_by_key(collected).items()
            }
        partials = self._cached[-1].flatMap(
            lambda shard: ((shard["shard"] * n_keys + k, v) for k, v in map_fn(shard))
        )
        n_groups, fan_in = self.n_shards, _FAN_IN
        while n_groups > 1:
            n_groups = math.ceil(n_groups / fan_in)
            partials = partials.map(
                lambda kv: (kv[0] // n_keys // fan_in * n_keys + kv[0] % n_keys, kv[1])
            )
            n_partitions = min(n_groups * n_keys, max(self.n_shards, self._cores))
            partials = partials.reduceByKey(lambda acc, x: acc.merged(x), n_partitions)
        result_rdd = partials.map(lambda kv: (kv[0], finalize_fn(*kv)))
        results = dict(result_rdd.collect())
        result_rdd.cleanShuffleDependencies()
        self._release(keep=1)
        return results

    def update(self, update_fn: Callable[[Shard], Shard], share: float = 1) -> None:
        """Lazily apply ``update_fn`` to each shard; the result is materialised during the next pass.

        Periodic checkpoints keep recovery fast. A small change counts as a ``share`` of an update towards the next one.
        """
        updated_rdd = self._cached[-1].map(update_fn).persist(_STORAGE_LEVEL)
        self._n_updates += share
        if self._n_updates >= _UPDATES_PER_CHECKPOINT:
            updated_rdd.checkpoint()
            self._n_updates = 0
        self._cached.append(updated_rdd)

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()


def get_training_mask(shard: Shard, held_out: int | None) -> np.ndarray:
    """Return a boolean mask of the shard's training rows, excluding the validation and held-out folds."""
    return (shard["fold"] != VALIDATION_FOLD) & (
        shard["fold"] != (VALIDATION_FOLD if held_out is None else held_out)
    )


def _merge_by_key(
    partials: Iterable[tuple[int, PartialAggregate]],
) -> dict[int, PartialAggregate]:
    by_key: dict[int, PartialAggregate] = {}
    for key, agg in partials:
        by_key[key] = by_key[key].merged(agg) if key in by_key else agg
    return by_key


def _make_chunk_packer(
    types: dict[str, type],
    edges: list[np.ndarray] | None,
    n_shards: int,
    chunk_size: int,
) -> Callable:
    """Return a function that serialises each chunk of rows into one row and assigns chunks to shards round-robin."""

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard = np.random.default_rng(TaskContext.get().partitionId()).integers(
            n_shards
        )
        chunks = (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        )
        for i, chunk in enumerate(chunks, start=first_shard):
            matrix = to_matrix(chunk["features"])
            arrays = [chunk[name].to_numpy() for name in _ARRAY_DTYPES]
            arrays.append(
                np.column_stack(list(map(np.searchsorted, edges, matrix.T)))
                if edges
                else matrix
            )
            packed = {
                name: [values.astype(types[name]).tobytes()]
                for name, values in zip(types, arrays)
            }
            yield pa.record_batch(
                {"shard": pa.array([i % n_shards], pa.int32()), **packed}
            )

    return pack_chunks


def _assemble_shard(types: dict[str, type], packed: Iterator[Row]) -> Iterator[Shard]:
    rows = list(packed)
    if rows:
        *columns, matrix = (
            np.frombuffer(b"".join(row[name] for row in rows), dtype)
            for name, dtype in types.items()
        )
        yield {
            **dict(zip(types, [*columns, matrix.reshape(len(columns[0]), -1)])),
            "shard": rows[0].shard,
        }
