"""Track schema evolution per object key, widening types to cover every version received."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.cells import inferred_type
from millrace.sinks.batches import BatchedOutput, RunningTotals
from millrace.streaming.runner import start_micro_batch_query
from millrace.uploads.schemas import profile_upload_columns

# Store cell classes instead of types: a version with no values is inferred as "string" but must not widen the type.
_COLUMN_TOTALS = RunningTotals(
    "columns",
    "object_key string, column_name string, classes int, n_versions bigint, n_values bigint, first_seen timestamp_ntz",
    keys=["object_key", "column_name"],
    merges={
        "classes": "bit_or",
        "n_versions": "sum",
        "n_values": "sum",
        "first_seen": "min",
    },
)


class SchemaStream:
    """Maintains schemas that widen as valid uploads arrive, regardless of arrival order."""

    def __init__(self, spark: SparkSession, target: str):
        self._store = BatchedOutput(spark, target)

    def start(self, uploads: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_micro_batch_query(uploads, self._store.target, _stage, interval)

    def columns(self) -> DataFrame:
        """Return the widest type, version and value counts, and first-seen time for each object key and column."""
        return _COLUMN_TOTALS.read(self._store).selectExpr(
            "object_key",
            "column_name",
            f"{inferred_type('classes')} AS widest_type",
            "n_versions",
            "n_values",
            "first_seen",
        )


def _stage(uploads: DataFrame, store: BatchedOutput, batch: int) -> None:
    updates = profile_upload_columns(uploads, "object_key", "uploaded_at").selectExpr(
        "object_key",
        "column_name",
        "classes",
        "1L AS n_versions",
        "n_values",
        "uploaded_at AS first_seen",
    )
    store.stage(
        batch, {_COLUMN_TOTALS.output: _COLUMN_TOTALS.upsert(store, batch, updates)}
    )
