"""Sharded file exports, written in id order and committed atomically through a manifest.

A task writes each file under a temporary name and renames it on completion. Shards depend only on the input rows, so
task retries are idempotent: they write the same bytes to the same names. The manifest, a Parquet table with one row per
file, is renamed into place last. Readers use it instead of listing the folder, so they never see a partial export.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.storage import Location

MAX_SHARDS = 1 << 15

_MANIFEST_DIR = "manifest"
_SAMPLES_PER_SHARD = 32


@dataclass(frozen=True)
class IdRanges:
    """Id ranges of roughly equal size in bytes. ``starts`` holds the lower bound of every range after the first."""

    key: str
    starts: list[int]

    @classmethod
    def of(cls, sizes: DataFrame, key: str, shard_bytes: int) -> "IdRanges":
        """Compute range boundaries from a materialized table of ``key`` and ``n_bytes``.

        The number of ranges is capped at ``MAX_SHARDS``; past that, ranges grow beyond ``shard_bytes``.

        Spark's range partitioner samples by position, so its boundaries depend on the input layout. This method
        samples deterministically by id hash, targeting a fixed number of rows per range.
        """
        total_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
        n_shards = min(math.ceil(total_bytes / shard_bytes), MAX_SHARDS)
        if n_shards < 2:
            return cls(key, [])
        bytes_per_sample = math.ceil(total_bytes / (n_shards * _SAMPLES_PER_SHARD))
        sampled = sizes.where(
            pmod(xxhash64(key), lit(bytes_per_sample)) < col("n_bytes")
        )
        weights = (
            sampled.groupBy(key)
            .agg(F.sum(greatest("n_bytes", lit(bytes_per_sample))).alias("weight"))
            .toArrow()
        )
        weights = weights.sort_by(key)
        cumulative_weights = np.cumsum(weights["weight"].to_numpy())
        split_indices = np.searchsorted(
            cumulative_weights,
            np.linspace(0, cumulative_weights[-1], n_shards, endpoint=False)[1:],
            side="right",
        )
        return cls(key, np.unique(weights[key].to_numpy()[split_indices]).tolist())

    def sort(self, rows: DataFrame, *tiebreakers: str | Column) -> DataFrame:
        """Use each row's range index as its partition id, and sort partitions by id and then ``tiebreakers``."""
        return rows.repartitionById(
            len(self.starts) + 1, self._number()
        ).sortWithinPartitions(self.key, *tiebreakers)

    def _number(self) -> Column:
        """Binary search for the range index: the number of ``starts`` less than or equal to the id."""
        starts = from_json(lit(str(self.starts)), "array<long>")
        steps = lit([1 << bit for bit in range(len(self.starts).bit_length(), -1, -1)])

        def advance(index: Column, step: Column) -> Column:
            return when(
                get(starts, index + step - 1) <= col(self.key), index + step
            ).otherwise(index)

        return aggregate(steps, lit(0), advance)


def prepare_export(spark: SparkSession, folder: str) -> str:
    """Return the URI of ``folder``, raising if it holds a committed export. An incomplete attempt is allowed."""
    if Location(spark, f"{folder}/{_MANIFEST_DIR}").exists():
        raise FileExistsError(f"{folder} already holds an export")
    return Location(spark, folder).uri


def write_shards(
    rows: DataFrame,
    folder: str,
    write: Callable[[int, Iterator[pa.RecordBatch]], Iterator[dict]],
    entry: str,
) -> DataFrame:
    """Call ``write`` with each partition's id and record batches, then commit and return the manifest.

    ``write`` yields one manifest row per completed file, matching the DDL schema ``entry``.
    """
    spark = rows.sparkSession
    schema = StructType.fromDDL(entry)
    arrow_schema = to_arrow_schema(schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pylist(
            list(write(TaskContext.get().partitionId(), batches)), arrow_schema
        )

    staging_path = f"{folder}/.{_MANIFEST_DIR}-{uuid.uuid4().hex}"
    rows.mapInArrow(write_partition, schema).write.parquet(staging_path)
    Location(spark, folder).rename(staging_path, f"{folder}/{_MANIFEST_DIR}")
    return read_manifest(spark, folder, entry)


def read_manifest(spark: SparkSession, folder: str, entry: str) -> DataFrame:
    return spark.read.schema(entry).parquet(f"{folder}/{_MANIFEST_DIR}")


def repartition_manifest(manifest: DataFrame) -> DataFrame:
    """Repartition to about one file per task. Manifests are so small that Spark would otherwise use very few tasks."""
    return manifest.repartitionByRange(
        min(max(manifest.count(), 1), MAX_SHARDS), "name"
    )
