"""Incremental Parquet output, written in numbered batches that are committed atomically.

A batch has several named outputs, such as data rows and their ledger. They are staged in a
hidden directory and published together with a single rename::

    target/_staged/7-<id>/output=rows/...   in progress, or left by an interrupted run
    target/batch=6/output=rows/...          committed

Like a Structured Streaming checkpoint, this requires a file system with atomic directory renames and does not
support concurrent writers.
"""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr

from millrace.frames import local_frame, run_concurrently
from millrace.sinks.tables import DEFAULT_GZIP_LEVEL, gzip_options
from millrace.storage import Location


class BatchedOutput:
    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self._location = Location(spark, target)
        self.target = self._location.uri
        self._writer_id = uuid.uuid4().hex[:12]

    def committed(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            int(path.rpartition("=")[2]) for path in self._location.find("batch=*")
        )

    def next_batch(self) -> int:
        return max(self.committed(), default=-1) + 1

    def is_committed(self, batch_id: int) -> bool:
        return Location(self.spark, self._folder(batch_id)).exists()

    def stage(self, batch_id: int, outputs: Mapping[str, DataFrame]) -> None:
        """Write outputs to the batch's staging directory, which is hidden from readers."""
        staging_dir = self._staging_folder(batch_id)
        writes = [
            partial(_create_writer(df).parquet, f"{staging_dir}/output={name}")
            for name, df in outputs.items()
        ]
        run_concurrently(self.spark, writes)

    def stage_routed(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Start a batch by staging ``df`` partitioned by its ``output`` column, and read back the staged rows."""
        _create_writer(df).partitionBy("output").parquet(self._staging_folder(batch_id))
        return self.spark.read.schema(df.schema).parquet(self._staging_folder(batch_id))

    def commit(self, batch_id: int) -> None:
        self._location.rename(self._staging_folder(batch_id), self._folder(batch_id))

    def read(
        self, outputs: str | Sequence[str], schema: str, *, since: int = 0
    ) -> DataFrame:
        """Read ``outputs`` from committed batches with ID >= ``since``, adding the ID as the ``batch`` column."""
        output_pattern = outputs if isinstance(outputs, str) else ",".join(outputs)
        batch_pattern = (
            ",".join(
                str(batch_id) for batch_id in self.committed() if batch_id >= since
            )
            if since
            else "*"
        )
        paths = self._location.find(
            f"batch={{{batch_pattern}}}/output={{{output_pattern}}}"
        )
        read_schema = f"{schema}, batch bigint"
        if not paths:
            return local_frame(self.spark, [], read_schema)
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self.target)
            .parquet(*paths)
            .drop("output")
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.target}/batch={batch_id}"

    def _staging_folder(self, batch_id: int) -> str:
        return f"{self.target}/_staged/{batch_id}-{self._writer_id}"


class RunningTotals:
    """Running aggregates per key, upserted by each batch of a :class:`BatchedOutput`.

    A batch stores only its delta, so its cost scales with the new data rather than the history. Every
    ``snapshot_interval`` batches, a full snapshot is stored instead, limiting the deltas that readers must merge.
    ``merges`` maps each non-key column to its aggregate function (``sum``, ``min``, ``max`` or ``bit_or``).
    """

    def __init__(
        self,
        output: str,
        schema: str,
        keys: Sequence[str],
        merges: Mapping[str, str],
        snapshot_interval: int = 16,
    ):
        self.output = output
        self._schema = schema
        self._keys = keys
        self._merges = merges
        self._fold_every = snapshot_interval

    def upsert(
        self, store: BatchedOutput, batch_id: int, updates_df: DataFrame
    ) -> DataFrame:
        """Return the delta or snapshot to stage as :attr:`output` to merge ``updates_df`` into the totals."""
        if batch_id and batch_id % self._fold_every == 0:
            updates_df = updates_df.unionByName(self._contributions(store))
        return self._merge(updates_df)

    def read(self, store: BatchedOutput) -> DataFrame:
        """Return the current totals, one row per key."""
        return self._merge(self._contributions(store))

    def _contributions(self, store: BatchedOutput) -> DataFrame:
        last_snapshot_id = max(
            (
                batch_id
                for batch_id in store.committed()
                if batch_id % self._fold_every == 0
            ),
            default=0,
        )
        return store.read(self.output, self._schema, since=last_snapshot_id).drop(
            "batch"
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            expr(f"{aggregate}({name}) AS {name}")
            for name, aggregate in self._merges.items()
        ]
        return df.groupBy(*self._keys).agg(*agg_exprs)


def _create_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **gzip_options(DEFAULT_GZIP_LEVEL)
    )
