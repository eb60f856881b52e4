"""Merge a new crawl into stored catalog entries: ``table_name, partition_spec, table_path, registered_at``."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from millrace.catalog.crawl import Crawl
from millrace.functions.sql import is_one_of, literal
from millrace.sinks.tables import write_parquet
from millrace.storage import get_input_locations, materialize


def merge_crawl(
    entries_df: DataFrame, crawl: Crawl, lake_path: str, target: str, now: datetime
) -> DataFrame:
    """Write the updated entries to ``target`` and return the ``action`` taken for each table and partition.

    The action is ``foreign`` if any of the table's entries has a path other than ``<lake_path>/<table>``, and ``kept``
    if the table is now broken; in both cases its entries are left unchanged. Every other partition is ``added``,
    ``dropped`` or ``refreshed``, and reports its current ``n_rows`` unless it was dropped.
    """
    expected_path = f"concat({literal(lake_path)}, '/', table_name)"
    foreign_df = (
        entries_df.filter(f"NOT table_path <=> {expected_path}")
        .selectExpr("table_name", "true AS is_foreign")
        .distinct()
    )
    action = f"""CASE
        WHEN is_foreign THEN 'foreign'
        WHEN {is_one_of("table_name", crawl.broken)} THEN 'kept'
        WHEN is_listed IS NULL THEN 'added'
        WHEN n_rows IS NULL THEN 'dropped'
        ELSE 'refreshed' END"""
    merged_df = materialize(
        entries_df.withColumn("is_listed", lit(True))
        .join(crawl.partitions(), ["table_name", "partition_spec"], "full")
        .join(foreign_df, "table_name", "left")
        .selectExpr("*", f"{action} AS action")
        .selectExpr("*", "action IN ('added', 'refreshed') AS is_current")
    )
    updated_df = merged_df.filter(
        "is_current OR (is_listed AND action <> 'dropped')"
    ).selectExpr(
        "table_name",
        "partition_spec",
        f"IF(is_current, {expected_path}, table_path) AS table_path",
        f"IF(is_current, TIMESTAMP_NTZ {literal(now.isoformat())}, registered_at) AS registered_at",
    )
    write_parquet(updated_df, target, inputs=get_input_locations(entries_df))
    return merged_df.selectExpr(
        "table_name",
        "partition_spec",
        "action",
        "IF(is_current, n_rows, NULL) AS n_rows",
    )
