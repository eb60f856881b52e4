"""Append incoming rows to record archives partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.frames import run_concurrently
from millrace.functions.sql import identifier
from millrace.records.archives import append_batch, read_archive, init_archive
from millrace.records.layout import Layout, first_invalid_field_expr
from millrace.sinks.batches import BatchedOutput
from millrace.sinks.tables import cluster_by
from millrace.streaming.runner import start_micro_batch_query

_MONTH_COLUMN = "record_month"


class ArchiveStream:
    """Writes rows to ``<target>/archive``, partitioned by the month of ``time_column``, and quarantines invalid rows.

    Field widths cannot be inferred from a stream, so ``layout`` must be declared up front. Each batch writes its part
    files first and commits its rejected rows last; if it fails in between, the replay overwrites those part files.
    """

    def __init__(
        self, spark: SparkSession, target: str, layout: Layout, time_column: str
    ):
        self._store = BatchedOutput(spark, target)
        self._archive = f"{self._store.target}/archive"
        self._layout = layout
        self._time_column = time_column

    def start(self, df: DataFrame, interval: str | None = None) -> StreamingQuery:
        init_archive(self._store.spark, self._archive, self._layout)
        return start_micro_batch_query(df, self._store.target, self._stage, interval)

    def records(self, *fields: str) -> DataFrame:
        """Return the archived ``fields`` (all by default), along with the raw ``record`` and ``record_month``."""
        return read_archive(
            self._store.spark,
            self._archive,
            fields or None,
            with_record=True,
            folder_by=_MONTH_COLUMN,
        )

    def quarantine(self, source_schema: str | None = None) -> DataFrame:
        """Return rejected rows with ``record_month``, ``bad_field`` and any columns in ``source_schema`` (DDL)."""
        schema = ", ".join(
            filter(None, [f"{_MONTH_COLUMN} string, bad_field string", source_schema])
        )
        return self._store.read("quarantine", schema).drop("batch")

    def _stage(self, batch_df: DataFrame, store: BatchedOutput, batch_id: int) -> None:
        checked_df = batch_df.selectExpr(
            "*",
            f"date_format({identifier(self._time_column)}, 'yyyy-MM') AS {_MONTH_COLUMN}",
            f"{first_invalid_field_expr(self._layout)} AS bad_field",
        )
        valid_df = cluster_by(
            checked_df.filter("bad_field IS NULL"), [_MONTH_COLUMN], batch_df.count()
        )
        run_concurrently(
            store.spark,
            [
                lambda: append_batch(valid_df, self._archive, _MONTH_COLUMN, batch_id),
                lambda: store.stage(
                    batch_id, {"quarantine": checked_df.filter("bad_field IS NOT NULL")}
                ),
            ],
        )
