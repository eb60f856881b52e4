"""File audits for diagnosing and repairing a data lake's broken tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.catalog.files import data_files, inspect_parquet
from millrace.functions import keys
from millrace.functions.compression import GZIP_MAGIC
from millrace.sources.objects import repartition_listing, is_listing, open_objects

_SCAN_BYTES = 4 << 20


def list_partitions(objects_df: DataFrame) -> DataFrame:
    """Return each partition's file count, size and last modified time, one row per folder level. Opens no files."""
    return (
        data_files(objects_df)
        .filter("partition_spec <> ''")
        .groupBy("table_name", "partition_spec")
        .agg(
            expr("count(*) AS n_files"),
            expr("sum(n_bytes) AS n_bytes"),
            expr("max(modified_at) AS last_modified"),
        )
        .selectExpr(
            "*",
            f"posexplode({keys.partition_folders('partition_spec')}) AS (depth, folder)",
        )
        .selectExpr(
            "table_name",
            "partition_spec",
            "depth",
            f"{keys.partition_name('folder')} AS partition_name",
            f"{keys.partition_value('folder')} AS partition_value",
            "n_files",
            "n_bytes",
            "last_modified",
        )
    )


def find_mislabelled(objects_df: DataFrame) -> DataFrame:
    """Return the data files whose content does not match their extension.

    ``found`` is ``empty``, ``parquet``, ``cut_parquet``, ``gzip``, ``binary`` (contains a NUL byte) or ``text``.
    """
    files_df = data_files(objects_df)
    if is_listing(files_df):
        signatures_df = open_objects(
            repartition_listing(files_df),
            _read_file_signature,
            [],
            "head binary, tail binary, has_nul boolean",
        )
    else:
        signatures_df = files_df.selectExpr(
            "*",
            "substring(body, 1, 4) AS head",
            "substring(body, -4) AS tail",
            "contains(body, X'00') AS has_nul",
        )
    detected_format = """CASE
        WHEN n_bytes = 0 THEN 'empty'
        WHEN head = binary('PAR1') THEN IF(n_bytes >= 12 AND tail = head, 'parquet', 'cut_parquet')
        WHEN startswith(head, X'1F8B') THEN 'gzip'
        WHEN has_nul THEN 'binary'
        ELSE 'text' END"""
    formats_df = signatures_df.selectExpr(
        "object_key", "table_name", "claimed", f"{detected_format} AS found", "n_bytes"
    )
    return formats_df.filter("found <> claimed")


def find_schema_conflicts(objects_df: DataFrame) -> DataFrame:
    """Return the schema conflicts among each table's readable Parquet files, one row per column and data type.

    ``issue`` is ``clash`` if the column has several types, otherwise ``partial`` if some files lack it. ``first_key``
    is the oldest file with that type, a good starting point for debugging.
    """
    footers_df = inspect_parquet(data_files(objects_df)).filter("readable")
    # Append a null sentinel column to every file so the same aggregation also counts the table's files.
    columns_df = footers_df.selectExpr(
        "*", "inline(array_append(array_distinct(footer_columns), NULL))"
    )
    return (
        columns_df.groupBy("table_name", "name", "data_type")
        .agg(
            expr("count(*) AS n_files"),
            expr("sum(n_rows) AS n_rows"),
            expr("min(struct(modified_at, object_key)).object_key AS first_key"),
        )
        .selectExpr(
            "*",
            "max(IF(name IS NULL, n_files, 0)) OVER (PARTITION BY table_name) AS table_files",
        )
        .selectExpr("*", "count(*) OVER (PARTITION BY table_name, name) AS n_types")
        .filter("n_types > 1 OR n_files < table_files")
        .selectExpr(
            "table_name",
            "name AS column_name",
            "data_type",
            "IF(n_types > 1, 'clash', 'partial') AS issue",
            "n_files",
            "n_rows",
            "first_key",
        )
    )


def _read_file_signature(file) -> tuple[bytes, bytes, bool]:
    head = file.read(4)
    if head.startswith((b"PAR1", GZIP_MAGIC)):
        return head, file.read_at(4, max(file.size() - 4, 0)), False
    return (
        head,
        b"",
        b"\0" in head
        or any(b"\0" in block for block in iter(lambda: file.read(_SCAN_BYTES), b"")),
    )
