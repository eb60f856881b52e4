"""Parse extracts with one CSV record per line. Lines are independent, so any input partitioning works."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.frames import with_column_evaluated_once
from millrace.functions import dialect
from millrace.functions.sql import identifier

IS_USABLE = "status IN ('ok', 'short')"
IS_QUARANTINED = "status IN ('open_quote', 'long_row')"


def split_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each ``line``, adding a ``status`` and one string column for each name in ``columns``.

    The status is ``blank``, ``open_quote``, ``long_row``, ``short`` or ``ok``. Columns are populated only for the
    last two; empty or missing fields are null.
    """
    status_expr = f"""CASE
        WHEN line IS NULL OR trim(line) = '' THEN 'blank'
        WHEN {dialect.ends_inside_quotes("line")} THEN 'open_quote'
        WHEN size(_fields) > {len(columns)} THEN 'long_row'
        WHEN size(_fields) < {len(columns)} THEN 'short'
        ELSE 'ok' END"""
    parsed = with_column_evaluated_once(
        with_column_evaluated_once(lines, "_fields", dialect.fields("line")),
        "status",
        status_expr,
    )
    field_exprs = [
        f"IF({IS_USABLE}, nullif(get(_fields, {index}), ''), NULL) AS {identifier(name)}"
        for index, name in enumerate(columns)
    ]
    return parsed.selectExpr("*", *field_exprs).drop("_fields")
