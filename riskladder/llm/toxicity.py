"""Toxicity scoring with a bag-of-subwords classifier. Each score depends only on the document's full text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskladder.llm.corpus import text_or_empty
from riskladder.llm.subwords import (
    ClassifierSettings,
    SubwordClassifier,
    fit_classifier,
)
from riskladder.session import ship_package

THRESHOLD = 0.7


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> SubwordClassifier:
    """Train a classifier on at most ``settings.max_examples`` documents whose ``labels.toxic`` is 0 or 1.

    If there are no such documents, the model scores every text as 0.5.
    """
    return fit_classifier(
        documents, labels.selectExpr("doc_id", "int(toxic) AS label"), 2, settings
    )


def with_toxicity(
    documents: DataFrame, model: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` column in [0, 1] and a ``predicted`` column that is 1 when ``score >= threshold``.

    Null and empty texts get the same score as a text with no informative features. Identical texts get equal scores.
    """
    ship_package(documents.sparkSession)
    scored_df = documents.withColumn(
        "score", model.classify(text_or_empty())["probabilities"][1]
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving the input schema."""
    ship_package(documents.sparkSession)
    return documents.filter(
        model.classify(text_or_empty())["probabilities"][1] < threshold
    )
