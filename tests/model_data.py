"""A small classification dataset and fast training settings shared by the model tests."""

import numpy as np

from riskladder.config import (
    BoostedSettings,
    Config,
    ForestSettings,
    LogisticSettings,
    apply_overrides,
)
from tests.helpers import make_blobs

FEATURE_NAMES = [f"x{i}" for i in range(6)]
TRAIN = make_blobs(900, seed=1)
VALIDATION = make_blobs(300, seed=2)
TEST = make_blobs(400, seed=3)
VALIDATION_IDS = 10_000 + np.arange(300)

FAST_MODEL_SETTINGS = {
    "logistic": LogisticSettings(class_mode="multinomial", max_iterations=12),
    "boosted": BoostedSettings(max_depth=3, n_rounds=10, learning_rate=0.3),
    "forest": ForestSettings(n_trees=30, max_depth=6),
}
FAST_CONFIG = apply_overrides(
    Config(**FAST_MODEL_SETTINGS),
    {"banding": {"forest": {"n_trees": 20, "max_depth": 6}}},
)
