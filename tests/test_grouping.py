"""Compare the skew-handling, set-similarity and connected-components operators with brute-force results."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from millrace.frames import local_frame
from millrace.operators.components import connected_components
from millrace.operators.similarity import build_similarity_edges
from millrace.operators.skew import (
    broadcast_if_small,
    with_group_totals,
    with_previous_row,
)
from tests.plain.uploads import components
from tests.support import assert_same_rows, settings


def test_group_totals_match_window_aggregates(spark):
    df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, -1, id % 50) AS key")
    result = with_group_totals(
        df, "key", "id", {"first": ("min", "id"), "n": ("sum", "1")}
    )
    assert_same_rows(
        result,
        df.selectExpr(
            "key",
            "id",
            "min(id) OVER (PARTITION BY key)",
            "count(*) OVER (PARTITION BY key)",
        ),
    )


def test_previous_row_matches_lag_across_range_partitions_of_hot_key(spark):
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 4 = 0, id % 40, 17) AS key", "hash(id) % 5 AS at"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = (
            with_previous_row(df, "key", ["at", "id"])
            .select("id", "previous.id")
            .collect()
        )
    assert_same_rows(
        result, df.selectExpr("id", "lag(id) OVER (PARTITION BY key ORDER BY at, id)")
    )


def test_broadcast_hint_is_added_only_to_small_dataframes(spark):
    for n_rows, expect_broadcast in ((10, True), (40_000, False)):
        df, row_count = broadcast_if_small(
            spark.range(n_rows).selectExpr("repeat('x', 1000) AS key")
        )
        assert row_count == n_rows
        assert (
            "broadcast" in df._jdf.queryExecution().analyzed().toString()
        ) == expect_broadcast


@pytest.mark.parametrize("task_edges", [0, 1_000_000])
def test_connected_components_of_chains_stars_and_random_edges(spark, task_edges):
    rng = random.Random(2)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(700, 1100)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)]
    rng.shuffle(edges)
    result = connected_components(
        local_frame(spark, edges, "a bigint, b bigint"), task_edges=task_edges
    )
    expected = components({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        result,
        [
            (node, min(members))
            for node, members in expected.items()
            if node != min(members)
        ],
    )


def collect_similarity_links(spark, sets, threshold, **options):
    sets_df = local_frame(
        spark, enumerate(map(sorted, sets)), "set_id bigint, items array<string>"
    )
    return [
        tuple(edge)
        for edge in build_similarity_edges(sets_df, threshold, **options).collect()
    ]


@pytest.mark.parametrize(
    "threshold, vocabulary", [(Fraction(7, 10), 18), (Fraction(1, 2), 40)]
)
def test_similarity_edges_yield_same_components_as_all_pairs_jaccard(
    spark, threshold, vocabulary
):
    rng = random.Random(vocabulary)
    sets = [
        set(map(str, rng.sample(range(vocabulary), rng.randint(1, 11))))
        for _ in range(700)
    ]
    similar_pairs = {
        (a, b)
        for a, b in combinations(range(700), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }
    edges = collect_similarity_links(spark, sets, threshold, block_rows=5)
    assert {tuple(sorted(edge)) for edge in edges} <= similar_pairs
    assert components(range(700), edges) == components(range(700), similar_pairs)


def test_near_duplicates_are_linked_without_emitting_all_pairs(spark):
    shared_items = {f"shared{i}" for i in range(10)}
    edges = collect_similarity_links(
        spark, [shared_items | {f"own{i}"} for i in range(3000)], Fraction(7, 10)
    )
    assert {node for edge in edges for node in edge} == set(range(3000))
    assert len(edges) < 4 * 3000
