"""Incrementally update a data lake's partition list and row counts from incoming files, without recrawling it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.catalog.files import data_files, inspect_files
from millrace.sinks.batches import BatchedOutput, RunningTotals
from millrace.streaming.runner import start_micro_batch_query

_PARTITION_TOTALS = RunningTotals(
    "partitions",
    """table_name string, partition_spec string,
       n_files bigint, n_unreadable bigint, n_rows bigint, last_modified timestamp_ntz""",
    keys=["table_name", "partition_spec"],
    merges={
        "n_files": "sum",
        "n_unreadable": "sum",
        "n_rows": "sum",
        "last_modified": "max",
    },
)


class PartitionStream:
    """Maintains per-partition statistics. Each incoming data file is inspected independently and counted once."""

    def __init__(self, spark: SparkSession, target: str):
        self._store = BatchedOutput(spark, target)

    def start(self, objects: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Ingest a stream of objects, either with their ``body`` or as notifications with ``path`` and ``n_bytes``."""
        return start_micro_batch_query(objects, self._store.target, _stage, interval)

    def partitions(self) -> DataFrame:
        return _PARTITION_TOTALS.read(self._store)


def _stage(objects: DataFrame, store: BatchedOutput, batch: int) -> None:
    updates = inspect_files(data_files(objects)).selectExpr(
        "table_name",
        "partition_spec",
        "int(piece = 0) AS n_files",
        "int(piece = 0 AND NOT readable) AS n_unreadable",
        "n_rows",
        "modified_at AS last_modified",
    )
    store.stage(
        batch,
        {_PARTITION_TOTALS.output: _PARTITION_TOTALS.upsert(store, batch, updates)},
    )
