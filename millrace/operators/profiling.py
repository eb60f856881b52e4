"""Exact column statistics for choosing types, missing-value tokens and record widths.

All statistics use map-side partial aggregation, so shuffle size grows at most with the number of distinct values,
regardless of how often a value repeats.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, row_number

from millrace.frames import with_column_evaluated_once
from millrace.functions import cells
from millrace.functions.headers import normalize_name
from millrace.functions.sql import identifier, literal, literals
from millrace.operators.inference import column_name_at, explode_cells
from millrace.operators.missing import null_missing, text_columns

_CLASS_COUNTS = {
    "n_missing": cells.MISSING,
    "n_integer": cells.INTEGER,
    "n_float": cells.FLOAT,
    "n_boolean": cells.BOOLEAN,
    "n_text": cells.TEXT,
}


def profile_cells(df: DataFrame) -> DataFrame:
    """Profile each string column: counts by value class, distinct and space-padded counts, and max byte length."""
    columns = text_columns(df)
    values = explode_cells(df, columns).selectExpr(
        "place", f"{cells.null_if_missing('cell')} AS cell"
    )
    # Long values are classified here and shuffled as digests. Short values are shuffled unchanged and
    # classified afterwards, once per distinct value.
    value_counts = (
        values.selectExpr(
            "place",
            "IF(octet_length(cell) > 64, sha2(cell, 256), cell) AS cell",
            f"IF(octet_length(cell) > 64, {cells.value_class('cell')}, NULL) AS long_class",
            "octet_length(cell) AS n_bytes",
            "startswith(cell, ' ') OR endswith(cell, ' ') AS padded",
        )
        .groupBy("place", "cell", "long_class", "n_bytes", "padded")
        .agg(count("*").alias("n_cells"))
    )
    classified = with_column_evaluated_once(
        value_counts,
        "class",
        f"IF(cell IS NULL, 0, coalesce(long_class, {cells.value_class('cell')}))",
    )
    metrics = {
        name: f"sum(IF(class = {mask}, n_cells, 0))"
        for name, mask in _CLASS_COUNTS.items()
    }
    metrics |= {
        "n_distinct": "count(cell)",
        "n_padded": "sum(IF(padded, n_cells, 0))",
        "max_bytes": "bigint(max(n_bytes))",
    }
    return _aggregate_by_column(classified, columns, metrics)


def compare_missing_tokens(
    df: DataFrame,
    tokens: Collection[str],
    *,
    by_column: Mapping[str, Collection[str]] | None = None,
) -> DataFrame:
    """Compare each string column's nulls and inferred type under custom and default missing-value tokens."""
    columns = text_columns(df)
    with_raw_values = df.selectExpr(
        "*", f"array({', '.join(map(identifier, columns))}) AS _written"
    )
    flagged = explode_cells(
        null_missing(with_raw_values, tokens, by_column=by_column), columns, "_written"
    ).selectExpr(
        "place",
        "_written[place] AS written",
        "cell IS NULL AS custom_gap",
        f"{cells.is_missing('_written[place]')} AS default_gap",
    )
    classified = with_column_evaluated_once(
        flagged.filter("NOT (custom_gap AND default_gap)"),
        "class",
        cells.value_class("written"),
    )
    metrics = {
        "n_newly_missing": "count_if(custom_gap)",
        "n_rescued": "count_if(default_gap)",
        "default_type": cells.inferred_type("bit_or(IF(default_gap, 0, class))"),
        "custom_type": cells.inferred_type("bit_or(IF(custom_gap, 0, class))"),
    }
    return _aggregate_by_column(classified, columns, metrics)


def count_missing_tokens(df: DataFrame) -> DataFrame:
    """Count each missing-value token per string column, including variants that differ in case or padding."""
    columns = text_columns(df)
    normalized_tokens = sorted({"", *(token.lower() for token in cells.MISSING_TOKENS)})
    is_short = f"octet_length(trim(cell)) <= {max(map(len, normalized_tokens))}"
    return (
        explode_cells(df, columns)
        .filter(
            f"IF({is_short}, {normalize_name('cell')} IN ({literals(normalized_tokens)}), false)"
        )
        .groupBy("place", "cell")
        .count()
        .selectExpr(
            column_name_at(columns),
            "cell AS spelling",
            f"{cells.is_missing('cell')} AS is_missing",
            "count AS n_cells",
        )
    )


def find_non_numeric_values(
    df: DataFrame, id_column: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most frequent non-numeric values in each mostly numeric string column.

    A first pass selects the columns, so free-text columns are neither rescanned nor shuffled.
    """
    columns = text_columns(df)
    is_present = f"NOT {cells.is_missing('cell')}"
    is_number = cells.is_number("cell")
    values = explode_cells(df, columns).filter(is_present)
    counts = values.groupBy("place").agg(
        F.expr("count(*) AS n_values"), F.expr(f"count_if({is_number}) AS n_numbers")
    )
    mostly_numeric = (
        counts.filter("2 * n_numbers > n_values AND n_numbers < n_values")
        .select("place")
        .collect()
    )
    columns = [columns[row.place] for row in mostly_numeric]
    frequency_window = Window.partitionBy("column_name").orderBy(
        desc("n_cells"), "cell_value"
    )
    return (
        explode_cells(df, columns, f"{identifier(id_column)} AS _row_id")
        .filter(f"IF({is_present}, NOT {is_number}, false)")
        .groupBy("place", "cell")
        .agg(count("*").alias("n_cells"), F.min("_row_id").alias("first_row_id"))
        .selectExpr(
            column_name_at(columns), "cell AS cell_value", "n_cells", "first_row_id"
        )
        .withColumn("place", row_number().over(frequency_window))
        .filter(f"place <= {top_n}")
        .select("column_name", "cell_value", "n_cells", "place", "first_row_id")
    )


def summarize_columns(df: DataFrame, *group_by: str) -> DataFrame:
    """Summarize each typed column per group in one pass: type, row and null counts, numeric range and true count."""
    summary_exprs = [
        _column_summary_expr(name, data_type)
        for name, data_type in df.dtypes
        if name not in group_by
    ]
    group_columns = [identifier(name) for name in group_by]
    aggregated = df.groupBy(*group_columns).agg(
        F.expr(f"array({', '.join(summary_exprs)}) AS _summaries")
    )
    return aggregated.selectExpr(*group_columns, "inline(_summaries)")


def _column_summary_expr(name: str, data_type: str) -> str:
    column = identifier(name)
    min_expr, max_expr = (
        (f"min({column})", f"max({column})")
        if data_type in ("bigint", "double")
        else ("NULL", "NULL")
    )
    n_true = f"count_if({column})" if data_type == "boolean" else "NULL"
    return f"""struct(
        {literal(name)} AS column_name, {literal(data_type)} AS data_type,
        count(*) AS n_rows, count(*) - count({column}) AS n_null,
        double({min_expr}) AS min_value, double({max_expr}) AS max_value, bigint({n_true}) AS n_true)"""


def _aggregate_by_column(
    df: DataFrame, columns: Sequence[str], metrics: Mapping[str, str]
) -> DataFrame:
    """Aggregate by column index (``place``). A null placeholder row per column keeps empty columns in the result."""
    placeholders = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS place"
    )
    return (
        df.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("place")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in metrics.items()))
        .selectExpr(column_name_at(columns), *metrics)
    )
