"""Convert independent uploads in bulk, writing a separate Parquet table for each."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.frames import with_column_evaluated_once
from millrace.functions import cells, dialect
from millrace.functions.headers import unique_names
from millrace.functions.sql import literal
from millrace.operators.skew import broadcast_if_small
from millrace.sinks.publishing import publishing
from millrace.sinks.tables import MAX_GZIP_LEVEL
from millrace.sources.csv_objects import column_classes_expr, record_blocks_expr
from millrace.sources.objects import select_objects
from millrace.storage import TaskFileSystem, get_input_locations, materialize
from millrace.uploads.schemas import parse_uploads, infer_upload_types

_TYPES = ("bigint", "double", "boolean", "string")
_REPORT_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "upload_id": pa.int64(),
        "fault": pa.string(),
        "n_rows": pa.int64(),
        "column_types": pa.string(),
        "n_null_cells": pa.int64(),
    }
)


def table_location(target: str, object_key: str) -> str:
    """Return the table path for ``object_key``, hashed and sanitized to avoid collisions and stay inside ``target``."""
    digest = hashlib.sha256(object_key.encode()).hexdigest()
    slug = re.sub(r"[^A-Za-z0-9]+", "-", object_key)[-80:]
    return f"{target}/{digest[:2]}/{digest[:32]}-{slug}"


def convert_latest(
    uploads: DataFrame,
    target: str,
    *,
    level: int = MAX_GZIP_LEVEL,
    group_records: int = 20_000,
) -> DataFrame:
    """Write the latest version of each key as gzip Parquet at its :func:`table_location` and return a per-key report.

    If the latest version is invalid, it is reported and no table is written. Each run overwrites all of ``target``,
    so there is no fallback to an older version or to a stale table from a previous run.

    Spark's writer supports one schema per job, and a job per key would not scale. Instead, a single job parses,
    infers types for and converts all uploads in batches of ``group_records`` records, and each task writes its own
    tables. Each table is a single file with a fixed name that is replaced atomically, so task retries are idempotent.
    """
    spark = uploads.sparkSession
    with publishing(spark, target, get_input_locations(uploads)) as staging_path:
        typed_df = _with_types(
            parse_uploads(_get_latest_versions(uploads), "object_key", "upload_id")
        )
        blocks_expr = f"explode_outer(IF(fault IS NULL, {record_blocks_expr(group_records)}, NULL))"
        rows_expr = f"transform(coalesce(records, array()), _record -> {dialect.fields('_record')})"
        row_groups = with_column_evaluated_once(
            typed_df.withColumn("records", expr(blocks_expr)), "_rows", rows_expr
        ).selectExpr(
            "object_key",
            "upload_id",
            "fault",
            "header",
            "types",
            f"{_typed_columns_expr()} AS columns",
        )
        write_partition = partial(
            _write_tables, TaskFileSystem(spark), staging_path, level
        )
        return materialize(
            row_groups.mapInArrow(write_partition, from_arrow_schema(_REPORT_SCHEMA))
        )


def _get_latest_versions(uploads: DataFrame) -> DataFrame:
    """Return the latest upload per key, aggregating only timestamps and IDs to avoid shuffling bodies by a hot key."""
    latest_versions = uploads.groupBy("object_key").agg(
        expr("max(struct(uploaded_at, upload_id)) AS version")
    )
    return select_objects(
        uploads, materialize(latest_versions.select("version.upload_id")), "upload_id"
    )[0]


def _with_types(chunks: DataFrame) -> DataFrame:
    """Add ``types``, inferred inline for single-chunk uploads and in a separate first pass for multi-chunk uploads."""
    multi_chunk_types = infer_upload_types(
        chunks.where("NOT is_whole AND fault IS NULL"), "upload_id"
    )
    types_lookup, n_multi_chunk = broadcast_if_small(
        materialize(multi_chunk_types.selectExpr("upload_id", "types AS _types"))
    )
    types_expr = f"transform({column_classes_expr()}, _classes -> {cells.inferred_type('_classes')})"
    if n_multi_chunk:
        chunks = chunks.join(types_lookup, "upload_id", "left")
        types_expr = f"coalesce(_types, {types_expr})"
    return with_column_evaluated_once(
        chunks, "types", f"IF(fault IS NULL, {types_expr}, NULL)"
    )


def _typed_columns_expr() -> str:
    """Build SQL that encodes each column as a struct with one array per type, populating only the matching array."""
    cell_expr = cells.null_if_missing("get(_row, _place)")
    struct_fields = [
        f"IF(_type = {literal(type_name)}, transform(_rows, _row -> {type_name}({cell_expr})), NULL) AS {type_name}"
        for type_name in _TYPES
    ]
    return f"transform(types, (_type, _place) -> struct({', '.join(struct_fields)}))"


def _write_tables(
    files: TaskFileSystem, target: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one table per valid upload in the partition and yield batches of report rows.

    No shuffle separates an upload's chunks, so its row groups are contiguous.
    """
    row_groups = (
        row_group for batch in batches for row_group in batch.to_struct_array()
    )
    uploads = groupby(row_groups, key=lambda row_group: row_group["upload_id"].as_py())
    reports = (
        _write_table(files, target, level, upload_row_groups)
        for _, upload_row_groups in uploads
    )
    for report_batch in batched(reports, 1000):
        yield pa.RecordBatch.from_pylist(list(report_batch), _REPORT_SCHEMA)


def _write_table(
    files: TaskFileSystem,
    target: str,
    level: int,
    row_groups: Iterator[pa.StructScalar],
) -> dict:
    first_group = next(row_groups)
    report = {
        name: first_group[name].as_py() for name in ("object_key", "upload_id", "fault")
    }
    if report["fault"]:
        return report
    names = unique_names(first_group["header"].as_py())
    types = first_group["types"].as_py()

    def to_arrow_table(row_group: pa.StructScalar) -> pa.Table:
        return pa.table(
            [
                column[type_name].values
                for column, type_name in zip(row_group["columns"].values, types)
            ],
            names=names,
        )

    schema = to_arrow_table(first_group).schema
    footers = []
    options = {
        "compression": "gzip",
        "compression_level": level,
        "metadata_collector": footers,
    }
    path = f"{table_location(target, report['object_key'])}/part-0.gz.parquet"
    with files.replacing(path) as stream, pq.ParquetWriter(
        stream, schema, **options
    ) as writer:
        for row_group in chain([first_group], row_groups):
            writer.write_table(to_arrow_table(row_group))
    (footer,) = footers
    return report | {
        "n_rows": footer.num_rows,
        "column_types": ",".join(types),
        "n_null_cells": sum(_iter_null_counts(footer)),
    }


def _iter_null_counts(footer: pq.FileMetaData) -> Iterable[int]:
    for row_group in map(footer.row_group, range(footer.num_row_groups)):
        if row_group.num_rows:
            yield from (
                row_group.column(col_index).statistics.null_count
                for col_index in range(row_group.num_columns)
            )
