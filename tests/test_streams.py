"""Check that streaming results are independent of arrival order, batch size and restarts."""

import random
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from millrace.frames import local_frame
from millrace.plans import streams
from millrace.plans.county import FEED_HEADER, FEED_TYPES, SCHEMAS
from millrace.sinks.batches import BatchedOutput
from millrace.sources.folders import list_objects
from millrace.streaming.feed import FeedStream
from millrace.streaming.lines import LineStream
from millrace.streaming.partitions import PartitionStream
from tests.plain import basics
from tests.plain import exports as plain_exports
from tests.plain import feed as plain_feed
from tests.plain import lake as plain_lake
from tests.plain import uploads as plain_uploads
from tests.support import assert_same_rows, write_tree


@pytest.fixture
def target(tmp_path, monkeypatch):
    """Use one target directory for every plan run in a test, so that reruns restart the same stream."""
    monkeypatch.setattr(
        streams, "scratch_folder", lambda spark, label: str(tmp_path / "target")
    )
    return tmp_path / "target"


@pytest.fixture
def deliver(awkward_dir, tmp_path):
    """Provide a function that writes a random third of a table to the stream source and returns the file path."""

    def write_split(table_name, split_index):
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(7).sample(range(len(table)), len(table))
        path = tmp_path / f"{table_name}.parquet" / f"{split_index}.parquet"
        path.parent.mkdir(exist_ok=True)
        pq.write_table(table.take(shuffled_indices[split_index::3]), path)
        return path

    return write_split


@pytest.fixture
def run_with_crashes(spark, tmp_path, target, deliver, monkeypatch):
    """Provide a function that runs a plan over three batches, crashing once before a commit and once after."""
    original_commit = BatchedOutput.commit

    def run(plan, table_name):
        for split_index, crash_after_commit in enumerate([False, True]):

            def commit_with_crash(
                output,
                batch,
                split_index=split_index,
                crash_after_commit=crash_after_commit,
            ):
                if batch < split_index or crash_after_commit:
                    original_commit(output, batch)
                if batch == split_index:
                    raise OSError("made-up crash")

            deliver(table_name, split_index)
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                patch.setattr(BatchedOutput, "commit", commit_with_crash)
                plan(spark, str(tmp_path))
        deliver(table_name, 2)
        result = plan(spark, str(tmp_path))
        assert BatchedOutput(spark, str(target)).committed() == [0, 1, 2]
        return result

    return run


def test_lines_are_deduplicated_across_batches(
    spark, awkward_dir, target, run_with_crashes
):
    counts_df = run_with_crashes(streams.stream_line_quarantine, "county_lines")
    assert_same_rows(counts_df, plain_feed.stream_line_quarantine(awkward_dir))
    stream = LineStream(spark, str(target), FEED_HEADER)
    lines = set(plain_feed.csv_scan_lines(awkward_dir))
    assert_same_rows(
        stream.rows().drop("received_at"),
        [line for line in lines if line[1] in ("ok", "short")],
    )
    text_by_id = {
        row["line_id"]: row["line"] for row in basics.table(awkward_dir, "county_lines")
    }
    bad_lines = [
        (*line[:2], text_by_id[line[0]])
        for line in lines
        if line[1] in ("long_row", "open_quote")
    ]
    assert_same_rows(stream.quarantine().drop("received_at"), bad_lines)


def test_late_batch_reads_line_ids_only_from_matching_date_partitions(
    spark, tmp_path, target
):
    def ingest_lines(*days):
        lines_df = local_frame(
            spark,
            [(day, datetime(2024, 1, day), "x") for day in days],
            SCHEMAS["county_lines"],
        )
        lines_df.write.mode("append").parquet(str(tmp_path / "county_lines.parquet"))
        return streams.stream_line_quarantine(spark, str(tmp_path))

    ingest_lines(1, 2)
    # Corrupt the files that the next batch does not need, to verify that they are not read.
    for part in [
        *target.glob("batch=0/output=rows/part-*"),
        *target.glob("line_ids/*=2024-01-02/part-*"),
    ]:
        part.write_bytes(b"ruined")
    counts_df = ingest_lines(1, 3).selectExpr(
        "day(received_on)", "n_lines", "n_redelivered"
    )
    assert_same_rows(counts_df, [(1, 1, 1), (2, 1, 0), (3, 1, 0)])


def test_schema_stream_counts_each_upload_exactly_once(awkward_dir, run_with_crashes):
    columns_df = run_with_crashes(streams.stream_type_widening, "upload_objects")
    assert_same_rows(columns_df, plain_uploads.stream_type_widening(awkward_dir))


def test_partition_stream_counts_each_file_exactly_once(awkward_dir, run_with_crashes):
    partitions_df = run_with_crashes(streams.stream_catalog_update, "lake_objects")
    assert_same_rows(partitions_df, plain_lake.stream_catalog_update(awkward_dir))


def test_archive_stream_writes_each_row_exactly_once_to_month_partition(
    awkward_dir, target, run_with_crashes
):
    monthly_df = run_with_crashes(streams.stream_gzip_records, "county_measures")
    assert_same_rows(monthly_df, plain_exports.stream_gzip_records(awkward_dir))
    entries = {path.name for path in (target / "archive").iterdir()}
    assert {"_layout.json", "record_month=2023-12", "record_month=2024-03"} <= entries


def test_feed_recovers_from_failed_batch_and_records_quarantine_reasons(
    spark, awkward_dir, tmp_path, target, deliver
):
    deliver("county_objects", 0)
    streams.stream_csv_to_parquet(spark, str(tmp_path))
    # Corrupt the second file's Parquet footer so that its batch fails, then rewrite the file.
    second_file = deliver("county_objects", 1)
    second_file.write_bytes(second_file.read_bytes()[:-4] + bytes(4))
    with pytest.raises(StreamingQueryException):
        streams.stream_csv_to_parquet(spark, str(tmp_path))
    deliver("county_objects", 1)
    deliver("county_objects", 2)
    assert_same_rows(
        streams.stream_csv_to_parquet(spark, str(tmp_path)),
        plain_feed.stream_csv_to_parquet(awkward_dir),
    )
    reasons = Counter(
        row.reason
        for row in FeedStream(spark, str(target), FEED_TYPES).quarantine().collect()
    )
    assert reasons == {"empty": 4, "open_quote": 2, "long_row": 1, "wrong_header": 1}


def test_type_mismatch_quarantines_only_the_invalid_record(spark, tmp_path):
    objects_df = local_frame(
        spark,
        [("a", datetime(2024, 5, 1), b"n,ok\n1,true\n1.5,yes")],
        SCHEMAS["county_objects"],
    )
    objects_df.write.parquet(str(tmp_path / "in"))
    stream = FeedStream(spark, str(tmp_path / "out"), {"n": "bigint", "ok": "boolean"})
    stream.start(
        spark.readStream.schema(objects_df.schema).parquet(str(tmp_path / "in"))
    ).awaitTermination()
    assert_same_rows(stream.rows(), [("a", "2024-05", 1, True)])
    assert_same_rows(stream.quarantine(), [("a", "2024-05", "bad_n", "1.5,yes")])


def test_running_stream_counts_files_referenced_by_notifications(spark, tmp_path):
    root = write_tree(tmp_path / "lake", {"t/a.csv": b"n\n1\n2\n", "t/b.csv": b""})
    events_dir = tmp_path / "notices"
    events_dir.mkdir()
    files_df = list_objects(spark, root)
    stream = PartitionStream(spark, str(tmp_path / "out"))
    query = stream.start(
        spark.readStream.schema(files_df.schema).parquet(str(events_dir)),
        interval="100 milliseconds",
    )
    try:
        for key, expected in (("t/a.csv", (1, 0, 2)), ("t/b.csv", (2, 1, 2))):
            files_df.filter(f"object_key = '{key}'").write.mode("append").parquet(
                str(events_dir)
            )
            query.processAllAvailable()
            assert_same_rows(
                stream.partitions().select("n_files", "n_unreadable", "n_rows"),
                [expected],
            )
    finally:
        query.stop()
