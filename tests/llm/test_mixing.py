"""Test source mixture planning and the resulting blocks and documents."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from millrace.llm.mixing import mix_sources, permute_index
from tests.llm.corpora import make_text_df
from tests.support import assert_same_rows

SOURCES = ["web"] * 6 + ["code"] * 2 + [None, "unwanted"]
ROWS = [
    (key, "\n".join(f"{key}.{n}" for n in range(key % 70)), SOURCES[key % 10])
    for key in range(400)
]
OPTIONS = {
    "weights": {"web": 1, "code": 2, None: 5, "absent": 9},
    "max_epochs": 2.5,
    "block_words": 8,
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [*ROWS, ROWS[50], (None, "no id", "web"), (400, None, "web")]
    return make_text_df(spark, rows, "doc_id long, text string, source string")


@pytest.fixture(scope="module")
def mixture(docs):
    return mix_sources(docs, **OPTIONS, shard_blocks=400)


def test_permutations_are_bijective_and_differ_by_key(spark):
    indices = spark.range(1, 40).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS index"
    )
    permuted = indices.select(
        "*",
        *(
            permute_index(col("index"), col("size"), lit(key)).alias(key)
            for key in "ab"
        ),
    )
    assert_same_rows(permuted.select("size", "a"), indices)
    assert permuted.filter("a = b OR a = index").count() < indices.count() / 5


def test_blocks_meet_targets_and_exhaust_each_source_before_repeating(mixture):
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(text.split())
    targets = {None: 2.5 * sizes[None]}
    targets |= {
        "web": (sizes.total() - targets[None]) / 3,
        "code": (sizes.total() - targets[None]) * 2 / 3,
    }
    blocks = mixture.blocks().collect()
    assert {block.source for block in blocks} == set(targets)
    for source, target in targets.items():
        source_blocks = [block.words for block in blocks if block.source == source]
        word_counts = Counter(word for words in source_blocks for word in words)
        assert (
            abs(word_counts.total() - target) <= 0.5
            and max(word_counts.values()) - min(word_counts.values()) <= 1
        )
        assert len(word_counts) == min(sizes[source], word_counts.total())
        assert sum(len(words) != 8 for words in source_blocks) <= 3


def test_each_shard_approximates_overall_source_distribution(mixture):
    blocks = mixture.blocks().select("shard", "slot", "source").collect()
    overall_counts = Counter(block.source for block in blocks)
    shards = {block.shard for block in blocks}
    assert len(shards) == 5
    for shard in shards:
        shard_rows = [block for block in blocks if block.shard == shard]
        assert sorted(block.slot for block in shard_rows) == list(
            range(len(shard_rows))
        )
        for source, count in Counter(block.source for block in shard_rows).items():
            assert count / len(shard_rows) == pytest.approx(
                overall_counts[source] / len(blocks), abs=0.08
            )


def test_documents_match_block_words_and_untruncated_texts_are_unchanged(mixture):
    documents = mixture.documents().collect()
    originals = {doc_id: text for doc_id, text, _ in ROWS}
    block_word_counts = Counter(
        word for block in mixture.blocks().collect() for word in block.words
    )
    assert (
        Counter(word for row in documents for word in row.text.split())
        == block_word_counts
    )
    assert all(
        row.text == originals[row.doc_id]
        for row in documents
        if len(row.text) == len(originals[row.doc_id])
    )


def test_mixture_depends_on_seed_but_not_partitioning(docs, mixture):
    assert_same_rows(
        mix_sources(docs.repartition(7), **OPTIONS, shard_blocks=400).segments,
        mixture.segments,
    )
    assert (
        not mix_sources(docs, **OPTIONS, seed=1)
        .usage()
        .exceptAll(mixture.usage())
        .isEmpty()
    )


def test_rejects_negative_weights(docs):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, [1, -1])
