import random
from itertools import combinations

import pytest

from riskladder.functions.frames import create_local_df
from riskladder.llm.components import connected_components
from riskladder.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
    find_hamming_neighbours,
)
from riskladder.session import temporary_settings
from tests.llm.helpers import (
    distance,
    make_partitioned_df,
    sort_rows,
    odd_corpus,
    reference_duplicate_groups,
    to_signed_int64,
)


def test_duplicate_groups_match_brute_force(spark):
    rows = odd_corpus()
    groups = reference_duplicate_groups(rows)
    documents_df = make_partitioned_df(spark, rows)
    expected = [
        (doc_id, bits, group_id) for group_id, group in groups for doc_id, bits in group
    ]
    assert sort_rows(find_near_duplicates(documents_df).collect()) == sort_rows(
        expected
    )

    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    assert sort_rows(deduped_df.select("doc_id").collect()) == sort_rows(
        (group_id,) for group_id, _ in groups
    )


@pytest.mark.parametrize(
    "settings",
    [SimHashSettings(tile_size=4), SimHashSettings(max_distance=6, n_segments=3)],
)
def test_multi_index_hamming_search_matches_brute_force(spark, settings):
    rng = random.Random(1)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(400)
    )
    fingerprints = sorted(
        {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    )
    adjacency = find_hamming_neighbours(
        create_local_df(spark, zip(fingerprints), "fingerprint long"), settings
    ).collect()
    actual = {
        (min(node, other), max(node, other))
        for node, neighbours in adjacency
        for other in neighbours
    }
    assert actual == {
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= settings.max_distance
    }


def test_connected_components_merge_long_chains_across_partitions(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(-500, 500), 120)
    chains = [nodes[:90], nodes[90:]]
    adjacency = [
        (node, [next_node])
        for chain in chains
        for node, next_node in zip(chain, chain[1:])
    ] + [(900, []), (901, [901])]
    rng.shuffle(adjacency)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = connected_components(
            create_local_df(spark, adjacency, "node long, neighbours array<long>")
        ).collect()
    assert sort_rows(actual) == sort_rows(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_partitioned_df(spark, [])).collect() == []
