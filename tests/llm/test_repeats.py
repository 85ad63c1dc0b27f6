import random
import re
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskladder.llm.corpus import NULL_ID_RANK
from riskladder.llm.substring_dedup import remove_repeated_words
from riskladder.llm.suffix_dedup import (
    longest_previous_factors,
    remove_repeated_bytes,
    suffix_array,
)
from tests.llm.helpers import make_partitioned_df, sort_rows, odd_corpus


def brute_force_remove_repeats(rows, tokenize, length, is_repeat):
    """Yield (doc_id, token count, removed spans, retained tokens) per row by checking every window of every text."""
    texts = [
        (NULL_ID_RANK if doc_id is None else doc_id, tokenize(text or ""))
        for doc_id, text in rows
    ]
    occurrences = defaultdict(list)
    for rank, tokens in texts:
        for start in range(len(tokens) - length + 1):
            occurrences[tokens[start : start + length]].append((rank, start))
    window_stats = {
        window: (min(positions), len(positions))
        for window, positions in occurrences.items()
    }
    for (doc_id, _), (rank, tokens) in zip(rows, texts):
        removed_mask = np.zeros(len(tokens), bool)
        for start in range(len(tokens) - length + 1):
            if is_repeat((rank, start), *window_stats[tokens[start : start + length]]):
                removed_mask[start : start + length] = True
        runs = [
            list(run)
            for removed, run in groupby(range(len(tokens)), removed_mask.__getitem__)
            if removed
        ]
        retained = [
            token for token, removed in zip(tokens, removed_mask) if not removed
        ]
        yield doc_id, len(tokens), [(run[0], run[-1] + 1) for run in runs], retained


def collect_sorted_rows(df):
    return sort_rows(
        (doc_id, n, list(map(tuple, spans)), retained)
        for doc_id, n, spans, retained in df.collect()
    )


def make_two_letter_corpus(separator):
    rng = random.Random(3)
    return [
        (doc_id, separator.join(rng.choices("ab", k=rng.randint(0, 60))))
        for doc_id in range(80)
    ]


@pytest.mark.parametrize(
    "rows, length, keep_first, max_contexts",
    [
        (odd_corpus(), 200, False, 50_000),
        (odd_corpus(1), 200, True, 50_000),
        (odd_corpus(2), 200, False, 3),
        (make_two_letter_corpus(""), 13, True, 20),
        ([], 200, False, 50_000),
    ],
    ids=["all copies", "later copies", "crowded anchors", "two letters", "empty"],
)
def test_repeated_bytes_match_brute_force(
    spark, rows, length, keep_first, max_contexts
):
    def is_repeat(position, first, count):
        return position > first if keep_first else count > 1

    expected = [
        (*fields, bytes(retained))
        for *fields, retained in brute_force_remove_repeats(
            rows, str.encode, length, is_repeat
        )
    ]
    result_df = remove_repeated_bytes(
        make_partitioned_df(spark, rows), length, keep_first, max_contexts
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)


@pytest.mark.parametrize(
    "rows, length, max_contexts",
    [
        (odd_corpus(), 13, 50_000),
        (odd_corpus(1), 13, 3),
        (make_two_letter_corpus(" "), 12, 35),
        ([], 13, 50_000),
    ],
    ids=["odd", "crowded blocks", "two words", "empty"],
)
def test_repeated_words_match_brute_force(spark, rows, length, max_contexts):
    def split_words(text):
        return tuple(re.findall(r"[^\x20\x09-\x0D]+", text))

    results = brute_force_remove_repeats(
        rows, split_words, length, lambda position, first, _: position[0] > first[0]
    )
    expected = [(*fields, " ".join(retained)) for *fields, retained in results]
    assert collect_sorted_rows(
        remove_repeated_words(make_partitioned_df(spark, rows), length, max_contexts)
    ) == sort_rows(expected)


@given(st.lists(st.sampled_from([0, 1, 200]), min_size=8, max_size=60))
def test_longest_previous_factors_match_brute_force(values):
    depth, data = 6, np.array(values, np.uint8)
    starts = np.arange(len(data) - depth + 1)
    order, lcp = suffix_array(data, starts, depth)
    prefixes = [values[start : start + depth] for start in order]
    assert prefixes == sorted(prefixes)
    expected = [
        max(
            (
                n
                for n in range(depth + 1)
                for prev in range(start)
                if values[prev:][:n] == values[start:][:n]
            ),
            default=0,
        )
        for start in order
    ]
    assert longest_previous_factors(order, lcp).tolist() == expected
