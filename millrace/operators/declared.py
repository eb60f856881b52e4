"""Cast string columns to caller-declared types without silently converting invalid values to null."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from millrace.frames import with_column_evaluated_once, replace_columns
from millrace.functions import cells
from millrace.functions.sql import identifier, literal
from millrace.operators.inference import apply_types
from millrace.operators.missing import null_missing, require_text_columns


class DeclaredLoad:
    """Validate and cast string columns; see :func:`millrace.functions.cells.convert` for supported types.

    Missing values become null and are valid for every type. A row is rejected if any value cannot be cast, and
    ``bad_column`` names the first invalid column in the order of ``types``.
    """

    def __init__(self, df: DataFrame, types: Mapping[str, str]):
        require_text_columns(df, types)
        self._table = df
        self._types = types

    def all_rows(self) -> DataFrame:
        """Return all rows with ``bad_column`` added. All declared columns are null in rejected rows."""
        return replace_columns(
            self._checked(),
            convert_unless_rejected("bad_column IS NOT NULL", self._types),
        )

    def refused(self) -> DataFrame:
        """Return the rejected rows with their raw values, for quarantine."""
        return self._checked().filter("bad_column IS NOT NULL")

    def strict(self) -> DataFrame:
        """Return the typed DataFrame. Evaluation fails on the first value that cannot be cast."""
        return apply_types(null_missing(self._table), {}, self._types)

    def _checked(self) -> DataFrame:
        return with_column_evaluated_once(
            self._table, "bad_column", first_bad_column(self._types)
        )


def first_bad_column(types: Mapping[str, str]) -> str:
    """Build a SQL expression for the name of the first column that fails to cast, or null if all are valid."""
    checks = [
        f"IF({cells.is_missing(identifier(name))} OR {cells.is_convertible(identifier(name), data_type)}, NULL, {literal(name)})"
        for name, data_type in types.items()
        if data_type != "string"
    ]
    return f"coalesce({', '.join([*checks, 'CAST(NULL AS string)'])})"


def convert_unless_rejected(
    reject_condition: str, types: Mapping[str, str]
) -> dict[str, str]:
    """Build a cast expression per column that yields null for missing values or when ``reject_condition`` is true."""
    cast_exprs = {}
    for name, data_type in types.items():
        column = identifier(name)
        cast_exprs[name] = (
            f"IF({reject_condition} OR {cells.is_missing(column)}, NULL, {cells.convert(column, data_type)})"
        )
    return cast_exprs
