"""Test that the shared DataFrame helpers spread skewed keys across partitions."""

from pyspark.sql.functions import col

from millrace.llm.tables import join_totals, deduplicate_by_key, with_offsets
from tests.llm.corpora import make_text_df
from tests.support import assert_same_rows, get_physical_plan, settings

SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


def test_join_totals_uses_skew_join_for_hot_key(spark):
    df = spark.range(50_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id, -1) AS key", "xxhash64(id) AS payload"
    )
    with settings(spark, SMALL_PARTITION_CONF):
        joined = join_totals(df, df.groupBy("key").count(), "key")
        assert {row["count"] for row in joined.collect()} == {1, 45_000}
        assert "skew=true" in get_physical_plan(joined)


def test_offsets_accumulate_across_range_partitions_of_one_key(spark):
    df = spark.range(5000).selectExpr("'hot' AS key", "id").repartition(3)
    expected = [("hot", row_id, row_id * (row_id - 1) // 2) for row_id in range(5000)]
    assert_same_rows(with_offsets(df, ["key", "id"], col("id")), expected)


def test_deduplicate_by_key_keeps_max_row_per_id(spark):
    docs = make_text_df(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    assert_same_rows(deduplicate_by_key(docs, "doc_id", "text"), [(1, "b"), (2, None)])
