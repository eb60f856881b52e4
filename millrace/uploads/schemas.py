"""Infer the shape and schema of each upload. Cells are aggregated map-side, so only aggregates are shuffled.

Uploads are rows with an ``upload_id``, an ``object_key``, an ``uploaded_at``, a ``content_encoding`` and a ``body``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, collect_set, expr

from millrace.frames import map_objects
from millrace.functions import cells
from millrace.functions.headers import unique_names
from millrace.sources.csv_objects import (
    column_classes_expr,
    column_counts_expr,
    read_csv_objects,
)
from millrace.sources.objects import PIECE_BYTES


def parse_uploads(uploads: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse uploads, splitting large ones into one row per chunk. Only the encoding ``gzip`` triggers decompression."""
    bodies = uploads.select(*passthrough_cols, "content_encoding", "body")
    return read_csv_objects(
        bodies, "content_encoding <=> 'gzip'", piece_bytes=PIECE_BYTES
    )


def parse_valid_uploads(uploads: DataFrame, *passthrough_cols: str) -> DataFrame:
    return parse_uploads(uploads, *passthrough_cols).filter("fault IS NULL")


def get_valid_headers(uploads: DataFrame) -> DataFrame:
    """Return the ``upload_id`` and ``header`` of each valid upload."""
    return (
        parse_valid_uploads(uploads, "upload_id")
        .filter("piece = 0")
        .select("upload_id", "header")
    )


def get_upload_shapes(uploads: DataFrame) -> DataFrame:
    """Return each upload's row and column counts, or the error (``fault``) that prevents it from loading."""
    return (
        parse_uploads(uploads, "upload_id", "object_key")
        .groupBy("upload_id", "object_key", "fault")
        .agg(
            expr("sum(IF(fault IS NULL, size(records), NULL)) AS n_rows"),
            expr("max(IF(fault IS NULL, bigint(size(header)), NULL)) AS n_cols"),
        )
        .select("upload_id", "object_key", "n_rows", "n_cols", "fault")
    )


def resolve_header_names(uploads: DataFrame) -> DataFrame:
    """Return the raw name and resolved column name for each header field of each valid upload."""
    fields = _with_unique_names(get_valid_headers(uploads)).selectExpr(
        "*", "posexplode(header) AS (col_index, raw_name)"
    )
    return fields.selectExpr(
        "upload_id", "col_index", "raw_name", "names[col_index] AS column_name"
    )


def infer_upload_types(chunks: DataFrame, *keys: str) -> DataFrame:
    """Return the ``keys``, ``header`` and inferred ``types`` of each valid upload, given its parsed ``chunks``."""
    classes_expr = _merge_chunks_expr("classes", "_one | _other")
    return (
        chunks.selectExpr(*keys, "header", f"{column_classes_expr()} AS classes")
        .groupBy(*keys, "header")
        .agg(collect_set("classes").alias("classes"))
        .selectExpr(
            *keys,
            "header",
            f"transform({classes_expr}, _classes -> {cells.inferred_type('_classes')}) AS types",
        )
    )


def infer_upload_schemas(uploads: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each valid upload's ID, ``passthrough_cols`` and ``types``, a map from column name to inferred type."""
    typed_df = infer_upload_types(
        parse_valid_uploads(uploads, "upload_id", *passthrough_cols),
        "upload_id",
        *passthrough_cols,
    )
    return _with_unique_names(typed_df).selectExpr(
        "upload_id", *passthrough_cols, "map_from_arrays(names, types) AS types"
    )


def profile_upload_columns(uploads: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the index, name, cell ``classes`` bitmask, inferred type and counts per column of each valid upload."""
    keys = ["upload_id", *passthrough_cols]
    merge_expr = "struct(_one.classes | _other.classes AS classes, _one.n_values + _other.n_values AS n_values)"
    upload_stats = (
        parse_valid_uploads(uploads, *keys)
        .selectExpr(
            *keys,
            "header",
            "size(records) AS n_rows",
            f"{column_counts_expr()} AS tallies",
        )
        .groupBy(*keys, "header")
        .agg(F.sum("n_rows").alias("n_rows"), collect_list("tallies").alias("tallies"))
    )
    return (
        _with_unique_names(
            upload_stats.withColumn(
                "tallies", expr(_merge_chunks_expr("tallies", merge_expr))
            )
        )
        .selectExpr("*", "posexplode(tallies) AS (col_index, tally)")
        .selectExpr(
            *keys,
            "col_index",
            "names[col_index] AS column_name",
            "tally.classes",
            f"{cells.inferred_type('tally.classes')} AS inferred_type",
            "tally.n_values",
            "n_rows - tally.n_values AS n_missing",
        )
    )


def _merge_chunks_expr(chunk_arrays: str, merge_expr: str) -> str:
    """Build SQL that merges per-column arrays across chunks. ``merge_expr`` combines ``_one`` and ``_other``."""
    remaining_chunks = f"slice({chunk_arrays}, 2, size({chunk_arrays}))"
    return f"aggregate({remaining_chunks}, {chunk_arrays}[0], (_so_far, _next) -> zip_with(_so_far, _next, (_one, _other) -> {merge_expr}))"


def _with_unique_names(df: DataFrame) -> DataFrame:
    return map_objects(
        df, lambda header: (unique_names(header),), ["header"], "names array<string>"
    )
