"""Test the three deduplicators on duplicate-heavy random corpora, configured so small inputs cover every code path."""

import os
import random
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.frames import local_frame, run_concurrently
from millrace.llm import linking
from millrace.llm.arrays import bytes_of
from millrace.llm.bwt import Merge, transform
from millrace.llm.linking import SimilarityThreshold, link_groups
from millrace.llm.minhash import MinHash, find_near_duplicates
from millrace.llm.stars import star_components
from millrace.llm.substring_dedup import remove_repeated_passages
from millrace.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import plain
from tests.llm.corpora import apply_random_edits, generate_text, make_text_df
from tests.support import assert_same_rows

STRINGS = st.text("ab\0", max_size=30).map(str.encode)
SHARDS = st.lists(st.lists(STRINGS, min_size=1, max_size=4), min_size=1, max_size=4)


def small_alphabet_texts(alphabet, separator, max_length):
    """Generate texts from an alphabet small enough to produce overlapping random repeats of every length."""
    rng = random.Random(max_length)
    return {
        doc_id: separator.join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for doc_id in range(60)
    }


def with_edge_case_rows(texts):
    """Return the document rows plus an exact duplicate, a duplicate id with null text, and a row with a null id."""
    return [*texts.items(), (3, texts[3]), (4, None), (None, texts[5])]


@given(SHARDS, st.integers(1, 40))
@settings(deadline=None)
def test_merge_sorts_suffixes_and_computes_common_prefix_lengths(shards, depth):
    merge = Merge.of([transform(*bytes_of(pa.array(shard))) for shard in shards], depth)
    strings = [string for shard in shards for string in shard]
    locations = list(zip(*merge.locate()))
    assert sorted(locations) == [
        (index, n)
        for index, string in enumerate(strings)
        for n in range(len(string) + 1)
    ]
    prefixes = [
        strings[index][len(strings[index]) - n :][:depth] for index, n in locations
    ]
    merged_prefixes = [prefixes[row] for row in merge.interleave]
    assert merged_prefixes == sorted(merged_prefixes)
    expected = [
        len(os.path.commonprefix(pair))
        for pair in zip(merged_prefixes, merged_prefixes[1:])
    ]
    assert (
        merge.common_prefixes(merge.interleave[:-1], merge.interleave[1:]).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "anchor_bytes, bucket_bytes", [(3, 500), (9, 1 << 20), (13, 3000)]
)
def test_byte_dedup_is_independent_of_anchor_size_and_bucket_boundaries(
    spark, anchor_bytes, bucket_bytes
):
    texts = small_alphabet_texts("abé", "", 200)
    docs = make_text_df(spark, with_edge_case_rows(texts))
    result = remove_repeated_bytes(
        docs, window=13, anchor_bytes=anchor_bytes, bucket_bytes=bucket_bytes
    )
    assert_same_rows(result, plain.without_repeated_bytes(texts, 13))


@pytest.mark.parametrize("window, anchor_words", [(9, 1), (9, 4), (1, 7)])
def test_passage_dedup_handles_frequent_seed_collisions(spark, window, anchor_words):
    texts = small_alphabet_texts(["a", "A", "a,"], " ", 700)
    result = remove_repeated_passages(
        make_text_df(spark, with_edge_case_rows(texts)),
        window=window,
        anchor_words=anchor_words,
    )
    assert_same_rows(result, plain.without_repeated_passages(texts, window))


def test_near_duplicates_match_brute_force_around_threshold(spark):
    original = generate_text(1, 120)
    boilerplate = generate_text(2, 100)
    texts = {
        doc_id: apply_random_edits(original, doc_id, 1 + doc_id % 3)
        for doc_id in range(60)
    }
    texts |= {
        doc_id: f"{boilerplate} {generate_text(doc_id, 8 + doc_id % 60)}"
        for doc_id in range(100, 160)
    }
    for doc_id in range(200, 230):
        texts[doc_id] = apply_random_edits(
            texts.get(doc_id - 1, generate_text(3, 120)), doc_id, 2
        )
    texts |= {
        300: "a b c d e f g h",
        301: "A b c d e f g h i",
        302: "É",
        303: "é",
        304: "",
        305: None,
        306: " ",
    }
    docs = make_text_df(spark, with_edge_case_rows(texts))
    jobs = [
        lambda size=size: find_near_duplicates(docs, block_members=size).collect()
        for size in (1, 4, 256)
    ]
    for result in run_concurrently(spark, jobs):
        assert_same_rows(result, plain.near_duplicates(texts, 5))


def test_link_groups_matches_all_pairs_components_with_few_edges(spark):
    rng = random.Random(4)
    sets = {
        doc_id: set(rng.sample(range(16), 9)) for doc_id in range(120)
    } | dict.fromkeys(range(120, 400), {20, 21})
    rows = [
        (doc_id, sorted(elements), len(elements)) for doc_id, elements in sets.items()
    ]
    members = [
        (120 * (doc_id >= 120), doc_id) for doc_id in sets if doc_id not in (0, 120)
    ]
    build_edges = partial(
        link_groups,
        local_frame(spark, members, "pivot long, doc_id long"),
        local_frame(spark, rows, "doc_id long, elements array<long>, size long"),
    )
    edges = (
        build_edges(
            SimilarityThreshold(Fraction(4, 5), Fraction(4, 5)), block_members=16
        )
        .drop("pivot")
        .distinct()
        .collect()
    )
    similar_pairs = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    assert plain.connected_components(sets, edges) == plain.connected_components(
        sets, similar_pairs
    )
    assert len(edges) < len(sets)


def test_link_groups_skips_tiling_for_duplicates_with_dissimilar_pivot_and_for_boilerplate(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "_overlaps", None)
    rows = [(0, [0], 1), (500, [1], 1)]
    rows += [(doc_id, [*range(20), 1000 + doc_id], 21) for doc_id in range(1, 100)]
    rows += [
        (doc_id, [*range(30, 33), 1000 + doc_id, 2000 + doc_id], 5)
        for doc_id in range(501, 600)
    ]
    members = [
        (pivot, doc_id)
        for pivot, end in [(0, 100), (1, 100), (500, 600)]
        for doc_id in range(pivot + 1, end)
    ]
    edges = link_groups(
        local_frame(spark, members, "pivot long, doc_id long"),
        local_frame(spark, rows, "doc_id long, elements array<long>, size long"),
        SimilarityThreshold(Fraction(4, 5), Fraction(4, 5)),
        block_members=4,
    )
    assert_same_rows(
        edges.drop("pivot").distinct(), [(doc_id, 1) for doc_id in range(2, 100)]
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash, errors = MinHash(shingle_words=2), []
    for seed in range(200):
        pair = [
            generate_text(seed, 150),
            apply_random_edits(generate_text(seed, 150), seed, 8),
        ]
        left, right = (plain.shingles(text, 2) for text in pair)
        signatures = minhash.signatures(minhash.shingle_sets(pa.array(pair)))
        errors.append(
            np.mean(signatures[0] == signatures[1])
            - len(left & right) / len(left | right)
        )
    assert abs(np.mean(errors)) < 0.006 and np.std(errors) < 0.03


def test_star_components_handles_shuffled_chain_and_hub(spark):
    chain = random.Random(5).sample(range(-20, 20), 40)
    edges = [
        (max(pair), min(pair))
        for pair in [
            *zip(chain, chain[1:]),
            *((999, doc_id) for doc_id in range(100, 200)),
        ]
    ]
    roots = plain.connected_components({node for edge in edges for node in edge}, edges)
    result = star_components(local_frame(spark, edges * 2, "doc_id long, root long"))
    assert_same_rows(
        result, [(node, root) for node, root in roots.items() if node != root]
    )
