"""Tests for per-upload Parquet conversion and model-based type suggestions."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from millrace.frames import local_frame
from millrace.plans import county
from millrace.plans import uploads as plans
from millrace.sinks.publishing import MARKER_FILE
from millrace.uploads import schemas
from millrace.uploads.convert import convert_latest, table_location
from millrace.uploads.suggestions import compute_holdout_accuracy, suggest_types
from tests.plain import basics
from tests.plain import uploads as plain_uploads
from tests.support import assert_same_rows, read_tree, settings

MARKER_FILES = {MARKER_FILE, f".{MARKER_FILE}.crc"}
UPLOADS_SCHEMA = "upload_id bigint, object_key string, uploaded_at timestamp_ntz, content_encoding string, body binary"
DECLARATIONS_SCHEMA = (
    "declaration_id bigint, upload_id bigint, col_index int, declared_type string"
)


def make_upload_versions(spark, *bodies):
    rows = [
        (upload_id, "a.csv", datetime(2024, 1, 1), None, body)
        for upload_id, body in enumerate(bodies)
    ]
    return local_frame(spark, rows, UPLOADS_SCHEMA)


def test_each_valid_upload_is_written_with_its_own_schema_and_values(
    spark, awkward_dir, tmp_path
):
    uploads_df = county.load(spark, awkward_dir, "upload_objects")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        report_df = convert_latest(uploads_df, str(tmp_path), group_records=2)
    assert_same_rows(report_df, plain_uploads.convert_each_object(awkward_dir))
    converted = report_df.filter("fault IS NULL").collect()
    assert len(read_tree(tmp_path).keys() - MARKER_FILES) == len(converted)
    sources_by_id = {
        upload["upload_id"]: parsed
        for upload, parsed in plain_uploads.read_valid_uploads(awkward_dir)
    }
    for row in converted:
        output = pq.ParquetFile(
            f"{table_location(str(tmp_path), row.object_key)}/part-0.gz.parquet"
        )
        source, types = sources_by_id[row.upload_id], row.column_types.split(",")
        assert output.schema.names == basics.normalize_column_names(source.header)
        assert output.metadata.row_group(0).column(0).compression == "GZIP"
        assert_same_rows(
            output.read().to_pylist(),
            [list(map(basics.typed, cells, types)) for cells in source.rows],
        )


def test_rerun_overwrites_table_for_same_object_key(spark, tmp_path):
    convert_latest(make_upload_versions(spark, b"n\n1\n2\n"), str(tmp_path))
    convert_latest(
        make_upload_versions(spark, b"n\n1\n2\n", b"ok,n\ntrue,x\n"), str(tmp_path)
    )
    assert_same_rows(
        spark.read.parquet(table_location(str(tmp_path), "a.csv")), [(True, "x")]
    )


def test_malformed_latest_version_removes_previous_table(spark, tmp_path):
    convert_latest(make_upload_versions(spark, b"n\n1\n"), str(tmp_path))
    assert (
        convert_latest(make_upload_versions(spark, b"n\n1\n", b'n\n"2'), str(tmp_path))
        .first()
        .fault
        == "open_quote"
    )
    assert not list(tmp_path.rglob("*.parquet"))


@pytest.mark.parametrize(
    "name",
    [name for name in vars(plain_uploads) if callable(getattr(plans, name, None))],
)
def test_upload_plans_match_reference_with_chunked_reads(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(schemas, "PIECE_BYTES", 12)
    assert_same_rows(
        getattr(plans, name)(spark, awkward_dir),
        getattr(plain_uploads, name)(awkward_dir),
    )


def test_suggestions_use_training_labels_without_holdout_leakage(spark):
    bodies = [
        f"a{n}_zone,b{n}_fee,c{n}_on,d{n}_qty,e{n}_on\n0100{n % 10},{n}.50,2024-01-02,{n}\n".encode()
        for n in range(30)
    ]
    uploads_df = make_upload_versions(spark, *bodies)
    true_types = ["string", "decimal", "date", "bigint", "date"]
    labels = [
        (n * 5 + i, n, i, dtype if n < 10 else "boolean")
        for n in range(30)
        for i, dtype in enumerate(true_types)
    ]
    labels_df = local_frame(spark, labels, DECLARATIONS_SCHEMA)
    held_out = col("upload_id") >= 10

    suggestions_df = suggest_types(uploads_df, labels_df, held_out)
    assert_same_rows(
        suggestions_df.select("col_index", "suggested_type").distinct(),
        enumerate(true_types),
    )
    assert_same_rows(
        suggestions_df,
        suggest_types(uploads_df.repartition(3), labels_df.filter(~held_out), held_out),
    )
    assert_same_rows(compute_holdout_accuracy(suggestions_df, labels_df), [(100, 0.0)])


def test_suggestions_default_to_string_without_labels(spark):
    suggestions_df = suggest_types(
        make_upload_versions(spark, b"n,m\n1\n"),
        local_frame(spark, [], DECLARATIONS_SCHEMA),
        lit(False),
    )
    assert_same_rows(suggestions_df.select("suggested_type"), [("string",)] * 2)
