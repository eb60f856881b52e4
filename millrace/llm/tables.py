"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    spark_partition_id,
    struct,
)

from millrace.storage import scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select ``key`` and ``columns``, drop null keys, and keep the greatest row per key, ordered by ``columns``.

    The keys are checked for duplicates first, so texts are only shuffled if a duplicate exists.
    """
    keyed_df = df.select(col(key).cast("long").alias(key), *columns).filter(
        col(key).isNotNull()
    )
    if keyed_df.groupBy(key).count().filter("count > 1").isEmpty():
        return keyed_df
    return (
        keyed_df.groupBy(key)
        .agg(F.max(struct(*columns)).alias("greatest"))
        .select(key, "greatest.*")
    )


def checkpoint_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared checkpoint folder and return a DataFrame that reads it back."""
    spark = df.sparkSession
    folder = scratch_folder(spark, label)
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def no_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus, so Spark never broadcasts it based on an estimate
    from its compressed size."""
    return df.hint("merge")


def join_totals(
    df: DataFrame, totals: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on ``key`` so that adaptive query execution (AQE) can split skewed keys.

    AQE only does so between two plain shuffles. Passing the join key through a generator forces one on the aggregate.
    """
    return df.join(
        no_broadcast(totals.withColumn(key, evaluate_once(col(key)))), key, how
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data. An explicit partition count stops Spark from coalescing partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def evaluate_once(column: Column) -> Column:
    """Wrap a column so that Spark neither inlines it nor recomputes it for each row of a later ``explode``."""
    return explode(array(column))


def with_offsets(
    df: DataFrame, order_by: Sequence[str | Column], size: Column
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size``. ``order_by`` must define a unique ordering.

    Rows are range-partitioned evenly, which splits skewed keys, and only one subtotal per partition is broadcast.
    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    partitioned_df = checkpoint_to_parquet(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    subtotals = partitioned_df.groupBy("_range").agg(F.sum(size).alias("subtotal"))
    partition_offsets = subtotals.selectExpr(
        "_range", "sum(subtotal) OVER (ORDER BY _range) - subtotal AS _start"
    )
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.join(broadcast(partition_offsets), "_range")
        .withColumn(
            "offset", col("_start") + F.sum(size).over(cumulative_window) - size
        )
        .drop("_range", "_start")
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete an action's shuffle files when it finishes, instead of waiting for garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
