"""Audit uploads for data loss and type violations before loading them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from millrace.functions import cells
from millrace.functions.sql import literal, literals
from millrace.sources.csv_objects import fold_columns
from millrace.sources.objects import select_objects
from millrace.storage import materialize
from millrace.uploads.schemas import parse_valid_uploads

DECLARABLE_TYPES = (
    "bigint",
    "double",
    "decimal",
    "boolean",
    "date",
    "timestamp",
    "string",
)


def get_latest_declarations(declarations: DataFrame) -> DataFrame:
    """Return the latest ``declared_type`` per upload and column, omitting columns whose latest type is unknown."""
    types_expr = f"array({literals(DECLARABLE_TYPES)})"
    return (
        declarations.groupBy("upload_id", "col_index")
        .agg(
            expr(
                f"max_by(int(array_position({types_expr}, declared_type)), declaration_id) AS place"
            )
        )
        .filter("place > 0")
        .selectExpr(
            "upload_id", "col_index", f"get({types_expr}, place - 1) AS declared_type"
        )
    )


def find_inference_losses(uploads: DataFrame) -> DataFrame:
    """Find numeric columns whose inferred type drops leading zeros or loses precision on large integers."""
    is_exact = cells.equals_exactly(
        "try_cast(_cell AS bigint)", "try_cast(_cell AS double)"
    )
    # A double represents every integer of up to 15 digits exactly.
    is_inexact = f"octet_length(_cell) > 15 AND {cells.is_convertible('_cell', 'bigint')} AND NOT {is_exact}"
    stats_expr = fold_columns(
        "struct(0 AS classes, 0L AS n_values, 0L AS n_zeros_lost, 0L AS n_inexact)",
        f"""IF(_seen.classes >= {cells.BOOLEAN} OR {cells.is_missing("_cell")}, _seen, struct(
            _seen.classes | {cells.value_class("_cell")} AS classes,
            _seen.n_values + 1 AS n_values,
            _seen.n_zeros_lost + int({cells.has_leading_zero("_cell")}) AS n_zeros_lost,
            _seen.n_inexact + int({is_inexact}) AS n_inexact))""",
    )
    return (
        _explode_column_stats(parse_valid_uploads(uploads, "upload_id"), stats_expr)
        .groupBy("upload_id", "col_index")
        .agg(
            expr("bit_or(classes) AS classes"),
            *_sum_columns("n_values", "n_zeros_lost", "n_inexact"),
        )
        .withColumn("inferred_type", expr(cells.inferred_type("classes")))
        .withColumn("n_rounded", expr("IF(inferred_type = 'double', n_inexact, 0)"))
        .filter(
            "inferred_type IN ('bigint', 'double') AND n_zeros_lost + n_rounded > 0"
        )
        .select(
            "upload_id",
            "col_index",
            "inferred_type",
            "n_values",
            "n_zeros_lost",
            "n_rounded",
        )
    )


def find_declared_type_violations(
    uploads: DataFrame, declarations: DataFrame
) -> DataFrame:
    """Return the value count, violation count and first invalid value for each declared column of a valid upload.

    Declarations are aggregated to one row per upload before the join, so only uploads with declarations are
    parsed, and each cell is validated against a single type.
    """
    declared_types = materialize(
        get_latest_declarations(declarations)
        .groupBy("upload_id")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(col_index, declared_type))) AS declared"
            )
        )
    )
    type_checks = " ".join(
        f"WHEN {literal(type_name)} THEN {cells.is_convertible('_cell', type_name)}"
        for type_name in DECLARABLE_TYPES
    )
    common_fields = (
        "_seen.declared_type AS declared_type, _seen.n_values + 1 AS n_values"
    )
    stats_expr = fold_columns(
        "struct(declared[_place] AS declared_type, 0L AS n_values, 0L AS n_bad, string(NULL) AS first_bad)",
        f"""CASE
            WHEN _seen.declared_type IS NULL OR {cells.is_missing("_cell")} THEN _seen
            WHEN CASE _seen.declared_type {type_checks} END
                THEN struct({common_fields}, _seen.n_bad AS n_bad, _seen.first_bad AS first_bad)
            ELSE struct({common_fields}, _seen.n_bad + 1 AS n_bad, coalesce(_seen.first_bad, _cell) AS first_bad) END""",
    )
    uploads_with_declarations, _ = select_objects(uploads, declared_types, "upload_id")
    return (
        _explode_column_stats(
            parse_valid_uploads(uploads_with_declarations, "upload_id", "declared"),
            stats_expr,
        )
        .filter("declared_type IS NOT NULL")
        .groupBy("upload_id", "col_index", "declared_type")
        .agg(
            *_sum_columns("n_values", "n_bad"),
            expr("min_by(first_bad, IF(n_bad > 0, piece, NULL)) AS first_bad"),
        )
    )


def _explode_column_stats(parsed_df: DataFrame, stats_expr: str) -> DataFrame:
    column_stats = parsed_df.selectExpr(
        "upload_id", "piece", f"posexplode({stats_expr}) AS (col_index, tally)"
    )
    return column_stats.select("upload_id", "piece", "col_index", "tally.*")


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
