"""Validate a stream of CSV lines: deduplicate redeliveries, quarantine invalid lines and maintain daily counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from millrace.feeds.feed import text_schema
from millrace.functions.sql import identifier
from millrace.operators.lines import IS_QUARANTINED, IS_USABLE, split_lines
from millrace.operators.skew import broadcast_if_small
from millrace.sinks.batches import BatchedOutput, RunningTotals
from millrace.sinks.tables import cluster_by
from millrace.storage import Location
from millrace.streaming.runner import start_micro_batch_query

_LINE_IDS_DIR = "line_ids"
_LINE_SCHEMA = "line_id bigint, received_at timestamp_ntz, status string"
_OUTPUT_ROUTING_EXPR = f"""CASE WHEN _is_known THEN 'redelivered' WHEN {IS_USABLE} THEN 'rows'
                   WHEN {IS_QUARANTINED} THEN 'quarantine' ELSE 'blank' END"""
_DAILY_COUNTS = RunningTotals(
    "counts",
    "received_on date, status string, n_lines bigint, n_redelivered bigint",
    keys=["received_on", "status"],
    merges={"n_lines": "sum", "n_redelivered": "sum"},
)


class LineStream:
    """Writes usable lines as parsed columns and quarantined lines as raw text, deduplicated by ``line_id``.

    A redelivery is an exact duplicate of an earlier row and may be arbitrarily late, so no watermark could expire an
    ID. Instead of keeping every ID in streaming state, each batch appends its IDs to a table partitioned by day and
    reads only the partitions for the days it contains.
    """

    def __init__(self, spark: SparkSession, target: str, names: Sequence[str]):
        self._store = BatchedOutput(spark, target)
        self._names = names

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Ingest a stream of ``line_id, received_at, line``."""
        return start_micro_batch_query(lines, self._store.target, self._stage, interval)

    def rows(self) -> DataFrame:
        return self._store.read(
            "rows", f"{_LINE_SCHEMA}, {text_schema(self._names)}"
        ).drop("batch")

    def quarantine(self) -> DataFrame:
        return self._store.read("quarantine", f"{_LINE_SCHEMA}, line string").drop(
            "batch"
        )

    def daily_counts(self) -> DataFrame:
        """Return the number of distinct lines and redeliveries per day and status."""
        return _DAILY_COUNTS.read(self._store)

    def _stage(self, batch_df: DataFrame, store: BatchedOutput, batch_id: int) -> None:
        deduplicated = batch_df.groupBy("line_id", "received_at", "line").agg(
            count("*").alias("n_copies")
        )
        flagged = _flag_seen_ids(deduplicated, batch_df, store, batch_id)
        routed = split_lines(flagged, self._names).selectExpr(
            "line_id",
            "received_at",
            "date(received_at) AS received_on",
            "status",
            "n_copies",
            *map(identifier, self._names),
            f"IF({IS_QUARANTINED}, line, NULL) AS line",
            f"{_OUTPUT_ROUTING_EXPR} AS output",
        )
        staged = store.stage_routed(
            batch_id, routed.sortWithinPartitions("output", "received_on", "line_id")
        )
        _save_seen_ids(staged.filter("output <> 'redelivered'"), store, batch_id)
        is_new = "int(output <> 'redelivered')"
        counts = staged.selectExpr(
            "received_on",
            "status",
            f"{is_new} AS n_lines",
            f"n_copies - {is_new} AS n_redelivered",
        )
        store.stage(
            batch_id,
            {_DAILY_COUNTS.output: _DAILY_COUNTS.upsert(store, batch_id, counts)},
        )


def _flag_seen_ids(
    lines: DataFrame, batch_df: DataFrame, store: BatchedOutput, batch_id: int
) -> DataFrame:
    """Add ``_is_known`` to ``lines``: true if an earlier batch stored the ID, otherwise null.

    IDs are written before their batch commits, so a replayed batch must ignore those from its previous attempts.
    """
    days = (
        batch_df.selectExpr("collect_set(string(date(received_at)))").first()[0]
        if batch_id
        else []
    )
    partition_dirs = [
        f"{store.target}/{_LINE_IDS_DIR}/received_on={day}" for day in days
    ]
    partition_dirs = [
        path for path in partition_dirs if Location(store.spark, path).exists()
    ]
    if not partition_dirs:
        return lines.selectExpr("*", "boolean(NULL) AS _is_known")
    stored_ids = (
        store.spark.read.schema("line_id bigint, batch bigint")
        .parquet(*partition_dirs)
        .filter(f"batch < {batch_id}")
    )
    incoming_ids, _ = broadcast_if_small(batch_df.select("line_id").distinct())
    seen_ids = (
        stored_ids.join(incoming_ids, "line_id", "left_semi")
        .selectExpr("line_id", "true AS _is_known")
        .distinct()
    )
    return lines.join(seen_ids, "line_id", "left")


def _save_seen_ids(lines: DataFrame, store: BatchedOutput, batch_id: int) -> None:
    ids = lines.selectExpr("line_id", f"{batch_id}L AS batch", "received_on")
    writer = cluster_by(ids, ["received_on"], ids.count()).write.partitionBy(
        "received_on"
    )
    writer.mode("append").parquet(f"{store.target}/{_LINE_IDS_DIR}")
