"""Suggest column types using a classifier trained on owners' type declarations.

Basic type inference reads zero-padded codes as numbers, monetary amounts as doubles and dates as strings. Declared
types are more accurate, and can be predicted from a column's name and the format of its values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from millrace.frames import with_column_evaluated_once
from millrace.functions import cells, dialect
from millrace.functions.headers import normalize_name
from millrace.functions.sql import literal, matches
from millrace.operators.naive_bayes import classify_naive_bayes
from millrace.storage import materialize
from millrace.uploads.audits import DECLARABLE_TYPES, get_latest_declarations
from millrace.uploads.schemas import parse_valid_uploads

_COLUMN_KEYS = ["upload_id", "col_index"]
_CELL_FORMATS = (
    "integer",
    "fraction",
    "boolean",
    "date",
    "timestamp",
    "digits",
    "words",
)


def suggest_types(
    uploads: DataFrame, declarations: DataFrame, is_holdout: Column
) -> DataFrame:
    """Return a ``suggested_type`` and its ``confidence`` for each column of each valid upload.

    ``is_holdout`` is a predicate on ``upload_id``. Declarations for matching uploads are excluded from training.
    """
    labels = get_latest_declarations(
        declarations.filter(~is_holdout)
    ).withColumnRenamed("declared_type", "label")
    examples = materialize(
        _extract_column_features(uploads).join(labels, _COLUMN_KEYS, "left")
    )
    types_fallback_first = sorted(
        DECLARABLE_TYPES, key=lambda type_name: type_name != "string"
    )
    return classify_naive_bayes(examples, _COLUMN_KEYS, types_fallback_first).select(
        *_COLUMN_KEYS,
        is_holdout.alias("held_out"),
        col("prediction").alias("suggested_type"),
        "confidence",
    )


def compute_holdout_accuracy(
    suggestions: DataFrame, declarations: DataFrame
) -> DataFrame:
    """Return one row with the number of holdout columns that have a declared type and the accuracy on them."""
    labeled_holdout = suggestions.filter("held_out").join(
        get_latest_declarations(declarations), _COLUMN_KEYS
    )
    return labeled_holdout.selectExpr(
        "count(*) AS n_labels", "avg(int(suggested_type = declared_type)) AS accuracy"
    )


def _extract_column_features(uploads: DataFrame) -> DataFrame:
    """Extract per-column features: last word of the name, most frequent cell format, zero padding and digit counts."""
    format_counts = ", ".join(
        f"struct(count_if(look = {literal(cell_format)}) AS n, {literal(cell_format)} AS look)"
        for cell_format in _CELL_FORMATS
    )
    profiles = (
        _classify_cell_formats(uploads)
        .groupBy(*_COLUMN_KEYS, "name")
        .agg(
            expr(
                f"IF(count(look) = 0, 'empty', array_max(array({format_counts})).look) AS look"
            ),
            expr("count_if(zero_padded) > 0 AS zero_padded"),
            expr(f"{_constant_value_expr('n_digits')} AS digits"),
            expr(f"{_constant_value_expr('n_places')} AS places"),
        )
    )
    last_word = f"regexp_extract({normalize_name('name')}, '([^ _.-]*)$', 1)"
    features_expr = f"""array(
        concat('word:', {last_word}),
        concat('look:', look),
        concat('word and look:', {last_word}, ':', look),
        concat_ws(':', 'form', look, string(zero_padded), digits, places))"""
    return profiles.selectExpr(*_COLUMN_KEYS, f"{features_expr} AS features")


def _classify_cell_formats(uploads: DataFrame) -> DataFrame:
    """Return each cell's format. A header-only upload yields one null cell per column so its columns are preserved."""
    format_expr = f"""CASE class
        WHEN {cells.MISSING} THEN NULL
        WHEN {cells.INTEGER} THEN 'integer'
        WHEN {cells.FLOAT} THEN 'fraction'
        WHEN {cells.BOOLEAN} THEN 'boolean'
        ELSE CASE
            WHEN {cells.is_convertible("cell", "date")} THEN 'date'
            WHEN {cells.is_convertible("cell", "timestamp")} THEN 'timestamp'
            WHEN {matches("cell", "[+-]?[0-9]+")} THEN 'digits'
            ELSE 'words' END END"""
    records_df = parse_valid_uploads(uploads, "upload_id").selectExpr(
        "upload_id", "header", "explode_outer(records) AS record"
    )
    fields_df = with_column_evaluated_once(
        records_df, "fields", dialect.fields("record")
    )
    cells_df = fields_df.selectExpr("*", "posexplode(header) AS (col_index, name)")
    classified_df = with_column_evaluated_once(
        with_column_evaluated_once(cells_df, "cell", "get(fields, col_index)"),
        "class",
        cells.cell_class("cell"),
    )
    return with_column_evaluated_once(classified_df, "look", format_expr).selectExpr(
        *_COLUMN_KEYS,
        "name",
        "look",
        f"IF(look = 'integer', {cells.has_leading_zero('cell')}, NULL) AS zero_padded",
        "IF(look = 'integer', length(cell), NULL) AS n_digits",
        "IF(look = 'fraction', length(cell) - instr(cell, '.'), NULL) AS n_places",
    )


def _constant_value_expr(column: str) -> str:
    return f"IF(min({column}) <=> max({column}), coalesce(string(min({column})), 'none'), 'varies')"
