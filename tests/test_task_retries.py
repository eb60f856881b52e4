"""Check exactly-once output when every task fails once. Retries need a separate SparkSession, hence a subprocess."""

import gzip
import multiprocessing
import struct
from concurrent.futures import ProcessPoolExecutor

import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from millrace.records.archives import write_archive
from millrace.uploads.convert import convert_latest

N_RECORDS, N_UPLOADS = 40_000, 200


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted all of its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return df.mapInArrow(yield_then_fail, df.schema)


def write_with_retries(folder: str) -> int:
    builder = SparkSession.builder.master("local[2,2]").config(
        "spark.ui.enabled", "false"
    )
    with builder.config(
        "spark.sql.execution.arrow.maxRecordsPerBatch", "20"
    ).getOrCreate() as spark:
        spark.sparkContext.setLogLevel("OFF")
        write_archive(
            fail_first_task_attempt(spark.range(N_RECORDS)), f"{folder}/archive"
        )
        uploads_df = spark.range(N_UPLOADS).selectExpr(
            "id AS upload_id",
            "string(id) AS object_key",
            "id AS uploaded_at",
            "'' AS content_encoding",
            r"binary('n\n' || id) AS body",
        )
        return convert_latest(
            fail_first_task_attempt(uploads_df), f"{folder}/tables"
        ).count()


def test_task_retries_write_each_record_and_table_exactly_once(tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        assert pool.submit(write_with_retries, str(tmp_path)).result() == N_UPLOADS
    archive_bytes = b"".join(
        gzip.decompress(part.read_bytes())
        for part in (tmp_path / "archive").rglob("part-*")
    )
    assert sorted(struct.iter_unpack("<q", archive_bytes)) == list(
        zip(range(N_RECORDS))
    )
    tables = [
        pq.read_table(part)["n"].to_pylist()
        for part in (tmp_path / "tables").rglob("part-*")
    ]
    assert sorted(tables) == [[upload_id] for upload_id in range(N_UPLOADS)]
