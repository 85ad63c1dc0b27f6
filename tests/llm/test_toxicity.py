import random

import pyarrow as pa
import pytest

from riskladder.functions.frames import create_local_df
from riskladder.llm.subwords import ClassifierSettings
from riskladder.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, with_toxicity
from tests.llm.helpers import make_partitioned_df, sort_rows, odd_corpus, prose

# Made-up insults.
INSULTS = ["zorgwhelp", "quaxnyddy", "blyrxwort"]


def insulting(rng, n_words, insults=INSULTS):
    words = prose(rng, n_words).split() + rng.choices(insults, k=1 + n_words // 30)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(0)
    rows = [
        (n, (prose if n % 5 else insulting)(rng, rng.randint(20, 200)))
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    edge_case_labels = [(None, 1), (400, 0), (401, None), (402, 7), (999, 1), labels[0]]
    edge_case_rows = [
        (None, "no id"),
        (400, None),
        (401, "no label"),
        (402, "odd label"),
        rows[0],
    ]
    return make_partitioned_df(spark, rows + edge_case_rows), create_local_df(
        spark, labels + edge_case_labels, "doc_id long, toxic int"
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples)


def predict_toxicity(model, texts):
    return (model.predict(pa.array(texts))[1][:, 1] >= THRESHOLD).tolist()


def test_classifies_unseen_texts(model):
    rng = random.Random(1)
    assert all(
        predict_toxicity(
            model, [insulting(rng, size) for size in (10, 50, 300, 50_000)]
        )
    )
    assert not any(
        predict_toxicity(
            model, [prose(rng, size) for size in (0, 1, 10, 50, 300, 50_000)]
        )
    )


@pytest.mark.parametrize(
    "misspelt", ["zorgwhellp", "ZORGWHELP!!", "kwaxnyddy", "blyrxw0rt"]
)
def test_detects_unseen_misspellings(model, misspelt):
    assert all(predict_toxicity(model, [insulting(random.Random(2), 12, [misspelt])]))


def test_detects_toxicity_at_end_of_long_text(model):
    assert all(
        predict_toxicity(model, [prose(random.Random(3), 30_000) + " zorgwhelp" * 1500])
    )


def test_edge_case_rows_are_scored_and_retained(spark, model):
    clean_rows = odd_corpus()
    documents_df = make_partitioned_df(spark, [*clean_rows, (9000, "you zorgwhelp")])
    scored = with_toxicity(
        documents_df.selectExpr("*", "'old' AS score"), model
    ).collect()
    assert len(scored) == len(clean_rows) + 1 and all(
        0 <= row.score <= 1 for row in scored
    )
    assert [row.doc_id for row in scored if row.predicted] == [9000]
    non_toxic_df = drop_toxic(documents_df, model)
    assert non_toxic_df.dtypes == documents_df.dtypes
    assert sort_rows(non_toxic_df.select("doc_id", "text").collect()) == sort_rows(
        clean_rows
    )


def test_model_is_independent_of_partitioning(examples):
    settings = ClassifierSettings(max_examples=200, n_steps=50)
    expected = fit_toxicity(*examples, settings)
    actual = fit_toxicity(*(df.repartition(3) for df in examples), settings)
    assert expected.subwords.tolist() == actual.subwords.tolist()
    assert expected.embeddings.tolist() == actual.embeddings.tolist()


def test_empty_training_set_yields_neutral_score(spark, examples):
    model = fit_toxicity(make_partitioned_df(spark, []), examples[1].limit(0))
    assert (
        with_toxicity(make_partitioned_df(spark, [(1, "anything")]), model)
        .first()
        .score
        == 0.5
    )
    assert with_toxicity(make_partitioned_df(spark, []), model).collect() == []
