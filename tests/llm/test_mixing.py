import random
from collections import Counter

import numpy as np
import pytest

from riskladder.functions.frames import create_local_df
from riskladder.llm.mixing import (
    MixSettings,
    fit_rates,
    resample_documents,
    compute_mixing_rates,
)
from riskladder.llm.subwords import fit_classifier
from tests.llm.helpers import make_partitioned_df, odd_corpus, prose

# The second domain uses the same synthetic language as the first, with Greek vowels substituted.
GREEK_VOWEL_TRANSLATION = str.maketrans("aeiou", "αεωιυ")


def make_members_df(spark, n_tokens, posteriors):
    return create_local_df(
        spark,
        zip(n_tokens.tolist(), posteriors.tolist()),
        "n_tokens long, posteriors array<double>",
    )


def fit_sampling_rates(spark, n_tokens, posteriors, weights, settings):
    members_df = make_members_df(spark, n_tokens, posteriors)
    return np.array(
        members_df.select(fit_rates(members_df, weights, settings).rate()).collect()
    ).ravel()


@pytest.mark.parametrize("weights, size", [([1, 1, 1], 1.0), ([0.15, 0.25, 0.6], 0.3)])
@pytest.mark.parametrize("max_rate", [4, None])
def test_expected_token_totals_match_targets(spark, weights, size, max_rate):
    rng = np.random.default_rng(0)
    n_tokens = rng.integers(0, 500, 600)
    posteriors = rng.dirichlet([1.2, 0.4, 0.3], 600)
    rates = fit_sampling_rates(
        spark, n_tokens, posteriors, weights, MixSettings(size, max_rate)
    )
    shares = (rates * n_tokens) @ posteriors / n_tokens.sum() / size
    assert shares == pytest.approx(np.divide(weights, sum(weights)), abs=2e-3)
    assert rates.min() == 0 and (max_rate is None or rates.max() <= max_rate)


def test_rate_is_capped_at_max_rate_for_infeasible_target(spark):
    posteriors = np.eye(3)[[0] * 19 + [1]]
    rates = fit_sampling_rates(
        spark, np.full(20, 10), posteriors, [0.4, 0.4, 0.2], MixSettings(max_rate=3)
    )
    assert rates == pytest.approx([0.4 / 0.95] * 19 + [3], abs=1e-3)


@pytest.mark.parametrize("counts", [[90, 3, 3, 2, 2], [990, 4, 3, 1, 2]])
def test_rare_domains_are_oversampled_to_match_targets(spark, caplog, counts):
    posteriors = np.eye(5).repeat(counts, axis=0)
    weights = [0.45, 0.18, 0.18, 0.14, 0.05]
    rates = fit_sampling_rates(
        spark, np.full(sum(counts), 10), posteriors, weights, MixSettings()
    )
    assert rates @ posteriors / sum(counts) == pytest.approx(weights, abs=1e-4)
    assert "miss their target" not in caplog.text


@pytest.mark.parametrize(
    "counts, settings",
    [
        ([19, 1], MixSettings(max_rate=3)),
        ([19, 1], MixSettings(max_steps=1)),
        ([20, 0], MixSettings()),
    ],
    ids=["bounded rates", "few steps", "absent domain"],
)
def test_logs_gap_when_target_is_missed(spark, caplog, counts, settings):
    posteriors = np.eye(2).repeat(counts, axis=0)
    gap = (
        fit_sampling_rates(spark, np.full(20, 10), posteriors, [1, 1], settings)
        @ posteriors[:, 1]
        / 20
        - 0.5
    )
    assert "miss their target" in caplog.text and f"{gap:+.3g}" in caplog.text


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    texts = (prose(rng, rng.randint(20, 80)) for _ in range(1500))
    return [
        (n, text if n % 5 else text.translate(GREEK_VOWEL_TRANSLATION))
        for n, text in enumerate(texts, 1000)
    ]


@pytest.fixture(scope="module")
def domains(spark, corpus):
    labels_df = create_local_df(
        spark, [(n, int(n % 5 == 0)) for n, _ in corpus[:200]], "doc_id long, label int"
    )
    return fit_classifier(make_partitioned_df(spark, corpus), labels_df, 2)


def test_resampled_corpus_matches_target_shares(spark, corpus, domains):
    n_words = Counter()
    for row in resample_documents(
        make_partitioned_df(spark, corpus), domains, [1, 1]
    ).collect():
        n_words[row.doc_id % 5 == 0] += len(row.text.split())
    target_words = sum(len(text.split()) for _, text in corpus) / 2
    assert list(n_words.values()) == pytest.approx(
        [target_words, target_words], rel=0.06
    )


def test_edge_case_rows_are_resampled_at_computed_rates(spark, corpus, domains):
    rows = odd_corpus() + corpus[:100]
    documents_df = make_partitioned_df(spark, rows).selectExpr(
        "*", "'x' AS rate", "'x' AS posteriors"
    )
    rates = compute_mixing_rates(documents_df, domains, [9, 1]).collect()
    assert len(rates) == len(rows) and all(
        abs(row.n_copies - row.rate) < 1 for row in rates
    )
    mixed_df = resample_documents(documents_df, domains, [9, 1])
    assert mixed_df.dtypes == documents_df.dtypes
    expected = Counter(row.doc_id for row in rates for _ in range(row.n_copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["empty", "no words"])
def test_resampling_is_noop_without_tokens(spark, domains, rows):
    assert (
        sorted(
            map(
                tuple,
                resample_documents(make_partitioned_df(spark, rows), domains, [1, 1])
                .select("doc_id", "text")
                .collect(),
            )
        )
        == rows
    )
