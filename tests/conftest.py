import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from riskladder.models.fitting import fit_per_fold
from riskladder.models.training_set import TrainingSet
from riskladder.session import build_session, temporary_settings
from riskladder.sources.tables import SCHEMAS
from tests import awkward_tables
from tests.helpers import LARGE_DATA_CONF, make_examples_df, write_rows
from tests.model_data import (
    FEATURE_NAMES,
    FAST_MODEL_SETTINGS,
    TRAIN,
    VALIDATION,
    VALIDATION_IDS,
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    tmp_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in awkward_tables.build().items():
        write_rows(tmp_dir / f"{table_name}.parquet", table_name, rows)
    return str(tmp_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    tmp_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        write_rows(tmp_dir / f"{table_name}.parquet", table_name, [])
    return str(tmp_dir)


@pytest.fixture(scope="session")
def training(spark) -> TrainingSet:
    return TrainingSet.of(
        make_examples_df(spark, *TRAIN),
        FEATURE_NAMES,
        make_examples_df(spark, *VALIDATION, VALIDATION_IDS),
    )


@pytest.fixture(scope="session")
def trained(training) -> dict:
    return fit_per_fold(training, FAST_MODEL_SETTINGS, [None])[None]


@pytest.fixture
def folder(request) -> str:
    """Resolve the data directory fixture named by an indirect parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def small_pieces(spark):
    with temporary_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def explained_steps(spark, monkeypatch):
    """Print the query plan of every DataFrame that is checkpointed or written as Parquet."""
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or checkpoint(df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: writer._df.explain() or parquet(writer, path),
    )
