"""Replace missing-value tokens with nulls."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from millrace.frames import replace_columns
from millrace.functions.cells import MISSING_TOKENS, null_if_missing
from millrace.functions.sql import identifier


def text_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "string"]


def require_text_columns(df: DataFrame, columns: Collection[str]) -> None:
    """Raise unless all ``columns`` are string columns, so that a misspelled option is not silently ignored."""
    invalid_columns = set(columns) - set(text_columns(df))
    if invalid_columns:
        raise ValueError(
            f"The table has no text columns called {sorted(invalid_columns)}"
        )


def null_missing(
    df: DataFrame,
    tokens: Collection[str] = MISSING_TOKENS,
    *,
    by_column: Mapping[str, Collection[str]] | None = None,
) -> DataFrame:
    """Replace empty strings and exact token matches with null. Matching is case- and whitespace-sensitive.

    ``by_column`` overrides ``tokens`` for individual columns.
    """
    by_column = by_column or {}
    require_text_columns(df, by_column)
    replacements = {
        name: null_if_missing(identifier(name), by_column.get(name, tokens))
        for name in text_columns(df)
    }
    return replace_columns(df, replacements)
