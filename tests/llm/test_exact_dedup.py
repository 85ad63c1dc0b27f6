from collections import Counter, defaultdict

import pytest

from riskladder.llm.exact_dedup import drop_exact_duplicates, find_duplicates
from tests.llm.helpers import make_partitioned_df, odd_corpus


@pytest.mark.parametrize("ignore_case, first_digit_bytes", [(True, 64), (False, 3)])
def test_duplicate_groups_match_brute_force(spark, ignore_case, first_digit_bytes):
    def normalise(text):
        return (text or "").encode().lower() if ignore_case else (text or "").encode()

    digit_boundary_texts = [
        "z" * size for size in (3, 3, 4, 51, 51, 63, 64, 64, 65, 1088, 1088, 1089)
    ]
    rows = odd_corpus() + list(enumerate(digit_boundary_texts, 1000))
    expected_groups = defaultdict(list)
    for doc_id, text in rows:
        expected_groups[normalise(text)].append(doc_id)

    actual = find_duplicates(
        make_partitioned_df(spark, rows), ignore_case, first_digit_bytes
    ).collect()

    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        ids = expected_groups[normalise(row.text)]
        assert row.group_size == len(ids)
        assert row.keep_id == max(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        assert row.doc_id == row.keep_id or not row.kept
    assert Counter(normalise(row.text) for row in actual if row.kept) == Counter(
        expected_groups.keys()
    )


def test_drop_exact_duplicates_preserves_input_columns(spark):
    input_df = make_partitioned_df(
        spark, [(1, "Same"), (2, "same"), (2, "same"), (3, "other")]
    )
    deduped_df = drop_exact_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert sorted((row.doc_id, row.text, row.kept) for row in deduped_df.collect()) == [
        (2, "same", "x"),
        (3, "other", "x"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_duplicates(make_partitioned_df(spark, [])).collect() == []
