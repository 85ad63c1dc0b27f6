"""Synthetic rows are numbered before their features are looked up, and features are stored compressed."""

import numpy as np
import pytest
from riskladder.plans import sampling


@pytest.mark.parametrize(
    "job", [sampling.resample_smote_enn, sampling.resample_smote_tomek]
)
def test_resampling_does_not_checkpoint_uncompressed_features(
    spark, awkward_dir, monkeypatch, job
):
    df_class = type(spark.range(0))
    checkpointed_columns = []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_columns.extend(df.columns) or checkpoint(df),
    )
    assert not job(spark, awkward_dir).filter("kept AND is_synthetic").isEmpty()
    assert "features" not in checkpointed_columns
