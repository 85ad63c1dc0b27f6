"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskladder.functions.frames import create_local_df
from riskladder.operators.windows import CHUNK_ROWS_SETTING
from riskladder.sources.tables import SCHEMAS

# Force small tables through the large-data code paths: chunked groups and shuffle joins.
LARGE_DATA_CONF = {
    CHUNK_ROWS_SETTING: "6",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write rows to a Parquet file using the table's declared schema. Missing fields are written as null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        ),
        path,
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            path_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{path_glob}'"
            )
    return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing a floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if _is_exact_scalar(field.type)
    ]
    for got, wanted in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert got == wanted or all(
            map(_is_close, got.values(), wanted.values())
        ), f"{got} != {wanted}"


def make_examples_df(
    spark: SparkSession, matrix: np.ndarray, labels: Sequence[int], ids=None
) -> DataFrame:
    ids = range(len(matrix)) if ids is None else map(int, ids)
    rows = zip(ids, map(int, labels), np.asarray(matrix, float).tolist())
    return create_local_df(
        spark, rows, "id bigint, label int, features array<double>"
    ).coalesce(2)


def make_blobs(
    n_rows: int, n_features: int = 6, seed: int = 0, spread: float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate five imbalanced, overlapping classes. The last feature carries no signal."""
    centres = (
        1.5
        * np.random.default_rng(1).standard_normal((5, n_features))
        * (np.arange(n_features) < n_features - 1)
    )
    rng = np.random.default_rng(seed)
    labels = rng.choice(5, n_rows, p=[0.4, 0.25, 0.15, 0.1, 0.1])
    return centres[labels] + spread * rng.standard_normal((n_rows, n_features)), labels


def column(frame: DataFrame, name: str, key: str = "id") -> np.ndarray:
    """Collect a column as a NumPy array, sorted by ``key``."""
    return np.array(
        frame.select(key, name).toArrow().sort_by(key).column(1).to_pylist()
    )


def brute_force_neighbours(
    matrix: np.ndarray, groups: np.ndarray, ids: np.ndarray, k: int
) -> dict[int, list[int]]:
    """Map each row id to the ids of its ``k`` nearest neighbours in the same group, omitting rows that have none."""
    neighbours = {}
    for point, group, row_id in zip(matrix, groups, ids.tolist()):
        candidates = np.flatnonzero((groups == group) & (ids != row_id))
        distances = np.sqrt(np.square(matrix[candidates] - point).sum(axis=1))
        if len(candidates):
            neighbours[row_id] = ids[candidates][
                np.lexsort((ids[candidates], distances))[:k]
            ].tolist()
    return neighbours


def read_documents(json_dir: Path) -> list[dict]:
    return [
        json.loads(line)
        for path in json_dir.rglob("part-*.json")
        for line in path.read_text().splitlines()
    ]


def macro_f1(y_true: Sequence[int], y_pred: Sequence[int]) -> float:
    y_true = np.asarray(y_true)
    y_pred = np.asarray(y_pred)
    classes = np.union1d(y_true, y_pred)[:, None]
    true_positives = ((y_true == classes) & (y_pred == classes)).sum(axis=1)
    return float(
        np.mean(
            2
            * true_positives
            / ((y_true == classes).sum(axis=1) + (y_pred == classes).sum(axis=1))
        )
    )


def _type_name(kind: pa.DataType) -> str:
    return f"list of {kind.value_type}" if pa.types.is_list(kind) else str(kind)


def _is_exact_scalar(kind: pa.DataType) -> bool:
    return not (pa.types.is_floating(kind) or pa.types.is_list(kind))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1.1e-9)
    return got == wanted
