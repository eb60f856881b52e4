"""Read Parquet tables stored as a single file or a directory of files."""

import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession

from millrace.storage import Location, TaskFileSystem

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


def load_table(
    spark: SparkSession, path: str, schema: str, *, spread: bool = False
) -> DataFrame:
    """Read a table with an explicit ``schema`` (DDL), avoiding a schema inference job.

    Set ``spread`` when per-row processing is expensive. A table with too few splits or row groups to use every
    core is then repartitioned; a larger one is read without a shuffle.
    """
    table = spark.read.schema(schema).parquet(path)
    return _ensure_parallelism(table, Location(spark, path)) if spread else table


def stream_table(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    spread: bool = False,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read a table's files as a stream, oldest first, with at most ``files_per_batch`` files per micro-batch."""
    location = Location(spark, path)
    if location.is_file():
        # The file source requires a directory or a glob, so pass a single file as a glob that matches only itself.
        folder, _, name = location.uri.rpartition("/")
        path = f"{folder}/{{{name}}}"
    table = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
    return _ensure_parallelism(table, location) if spread else table


def _ensure_parallelism(table: DataFrame, location: Location) -> DataFrame:
    spark = table.sparkSession
    cores = spark.sparkContext.defaultParallelism
    n_files, n_bytes = location.usage()
    needs_repartition = n_files < cores and (
        n_bytes < cores * _MIN_SPLIT_BYTES or _count_row_groups(spark, location) < cores
    )
    return table.repartition(cores) if needs_repartition else table


def _count_row_groups(spark: SparkSession, location: Location) -> int:
    filesystem, path = TaskFileSystem(spark).resolve(location.uri)
    return sum(
        fragment.num_row_groups
        for fragment in ds.dataset(path, filesystem=filesystem).get_fragments()
    )
