"""Skew-resistant grouped operations that distribute hot keys across partitions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lag,
    lead,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from millrace.storage import materialize

_NUM_SALT_BUCKETS = 1024
_BROADCAST_THRESHOLD_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 48


def with_group_totals(
    df: DataFrame, key: str, salt_by: str, aggregations: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add per-``key`` aggregates to every row, like a window function, without sending a whole group to one task.

    ``aggregations`` maps each new column to a function (``sum``, ``min`` or ``max``) and its input SQL expression.
    Groups are salted with a hash of ``salt_by``, so only a bounded number of partial aggregates is merged per key.
    ``df`` is scanned twice, so materialize it first if it is expensive to compute.
    """
    salted = df.withColumn(
        "_salt", F.expr(f"pmod(xxhash64({salt_by}), {_NUM_SALT_BUCKETS})")
    )
    partial_aggs = salted.groupBy(key, "_salt").agg(
        *(
            F.expr(f"{agg_func}({expr}) AS {name}")
            for name, (agg_func, expr) in aggregations.items()
        )
    )
    merge_exprs = [
        f"{agg_func}({name}) OVER (PARTITION BY {key}) AS {name}"
        for name, (agg_func, _) in aggregations.items()
    ]
    return salted.join(
        partial_aggs.selectExpr(key, "_salt", *merge_exprs), [key, "_salt"]
    ).drop("_salt")


def with_previous_row(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add a ``previous`` struct holding the preceding row within each ``key``, or null for the first row.

    ``order_by`` must define a unique ordering. Rows are evenly range-partitioned to split hot keys. Each partition's
    last row per key is copied to the next partition with that key, so a per-partition window sees every predecessor.
    """
    partitioned = materialize(
        df.repartitionByRange(key, *order_by).withColumn("_range", spark_partition_id())
    )
    row_struct = struct(*df.columns)
    boundary_rows = (
        partitioned.groupBy(key, "_range")
        .agg(max_by(row_struct, struct(*order_by)).alias("_last"))
        .select(
            "_last.*",
            lead("_range")
            .over(Window.partitionBy(key).orderBy("_range"))
            .alias("_range"),
        )
        .filter("_range IS NOT NULL")
    )
    return (
        partitioned.withColumn("_is_copy", lit(False))
        .unionByName(boundary_rows.withColumn("_is_copy", lit(True)))
        .withColumn(
            "previous",
            lag(row_struct).over(Window.partitionBy(key, "_range").orderBy(*order_by)),
        )
        .filter("NOT _is_copy")
        .drop("_range", "_is_copy")
    )


def measure(df: DataFrame) -> tuple[int, bool]:
    """Return the row count and whether ``df`` can be broadcast, given its size and the session config.

    ``df`` should be materialized or cheap to compute.
    """
    n_rows, n_bytes = df.selectExpr(
        "count(*)", "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        n_rows,
        broadcast_enabled
        and n_bytes + n_rows * _ROW_OVERHEAD_BYTES <= _BROADCAST_THRESHOLD_BYTES,
    )


def broadcast_if_small(df: DataFrame) -> tuple[DataFrame, int]:
    """Return ``df`` with a join hint, and its row count. ``df`` should be materialized or cheap to compute.

    Hints a broadcast join if ``df`` can be broadcast and a sort-merge join otherwise, overriding Spark's estimate.
    """
    n_rows, can_broadcast = measure(df)
    return broadcast(df) if can_broadcast else df.hint("merge"), n_rows
