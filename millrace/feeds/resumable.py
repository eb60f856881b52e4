"""Convert a feed incrementally, in runs that can be safely interrupted and resumed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.feeds.feed import Feed, text_schema
from millrace.sinks.batches import BatchedOutput
from millrace.sources.objects import select_objects
from millrace.storage import materialize

_LEDGER_SCHEMA = "object_key string, _run_no int, _verdict string"


class ResumableConversion:
    """A Parquet target with string columns and a ledger of processed objects.

    Each run commits its rows and ledger entries atomically. A run interrupted before the commit publishes nothing,
    and the next run retries its objects without reprocessing committed ones.
    """

    def __init__(self, spark: SparkSession, target: str, header: Sequence[str]):
        self._store = BatchedOutput(spark, target)
        self._header = header

    def run(self, objects: DataFrame, run_no: int) -> bool:
        """Convert and commit the objects not yet in the ledger. Return False without writing if there are none."""
        batch_id = self.stage(objects, run_no)
        if batch_id is not None:
            self._store.commit(batch_id)
        return batch_id is not None

    def stage(self, objects: DataFrame, run_no: int) -> int | None:
        """Stage a :meth:`run` without committing it. Return the batch ID, or None if no objects are pending."""
        pending_keys = objects.select("object_key").join(
            self.ledger(), "object_key", "left_anti"
        )
        pending, n_pending = select_objects(
            objects, materialize(pending_keys), "object_key"
        )
        if n_pending == 0:
            return None
        batch_id = self._store.next_batch()
        rows = Feed(pending if batch_id else objects, self._header).rows_and_verdicts(
            "object_key", tokens=()
        )
        output = "IF(_verdict IS NULL, 'rows', 'ledger') AS output"
        self._store.stage_routed(
            batch_id, rows.selectExpr("*", f"{run_no} AS _run_no", output)
        )
        return batch_id

    def rows(self) -> DataFrame:
        """Return the committed rows: ``object_key`` and the feed's columns."""
        return self._store.read(
            "rows", f"object_key string, {text_schema(self._header)}"
        ).drop("batch")

    def ledger(self) -> DataFrame:
        """Return each processed object with its run number and validation status."""
        return (
            self._store.read("ledger", _LEDGER_SCHEMA)
            .drop("batch")
            .toDF("object_key", "run_no", "verdict")
        )
