"""Infer the type of each string column from a full scan and cast the DataFrame."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.frames import replace_columns
from millrace.functions import cells
from millrace.functions.sql import identifier, literal, literals
from millrace.operators.missing import require_text_columns, text_columns


def explode_cells(
    df: DataFrame, columns: Sequence[str], *passthrough: str
) -> DataFrame:
    """Unpivot ``columns`` to one row per cell: ``passthrough``, ``place`` (the index in ``columns``) and ``cell``."""
    array_expr = f"CAST(array({', '.join(map(identifier, columns))}) AS array<string>)"
    return df.selectExpr(*passthrough, f"posexplode({array_expr}) AS (place, cell)")


def column_name_at(columns: Sequence[str]) -> str:
    """Build the projection that maps a ``place`` index from :func:`explode_cells` to its ``column_name``."""
    return f"string(array({literals(columns)})[place]) AS column_name"


def infer_types(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, str]:
    """Infer the type of each string column. Missing values must already be null.

    The type is bigint if all values are integers, else double if all are numeric, boolean if all are booleans, and
    otherwise string. All rows are scanned, since a value missed by sampling could cause a null or a cast error.
    """
    columns = text_columns(df) if columns is None else columns
    if not columns:
        return {}
    values = explode_cells(df, columns).filter("cell IS NOT NULL")
    class_masks = dict(
        values.groupBy("place")
        .agg(expr(f"bit_or({cells.value_class('cell')})"))
        .collect()
    )
    return {
        name: cells.type_name(class_masks.get(index, cells.MISSING))
        for index, name in enumerate(columns)
    }


def apply_types(
    df: DataFrame,
    inferred_types: Mapping[str, str],
    overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Cast string columns to ``inferred_types``. A value that cannot be cast to its override type fails the job."""
    overrides = overrides or {}
    require_text_columns(df, overrides)
    cast_exprs = {
        name: f"CAST({identifier(name)} AS {data_type})"
        for name, data_type in inferred_types.items()
    }
    return replace_columns(
        df,
        cast_exprs
        | {name: _convert_or_fail(name, overrides[name]) for name in overrides},
    )


def with_inferred_types(
    df: DataFrame, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Infer and apply types. Overridden columns are not scanned, so overriding all of them skips inference."""
    columns_to_infer = [
        name for name in text_columns(df) if name not in (overrides or {})
    ]
    return apply_types(df, infer_types(df, columns_to_infer), overrides)


def _convert_or_fail(name: str, data_type: str) -> str:
    column = identifier(name)
    message = literal(f"Column {name} is declared as {data_type} but holds: ")
    error_expr = f"IF({column} IS NULL, NULL, raise_error(concat({message}, {column})))"
    return f"coalesce({cells.convert(column, data_type)}, {error_expr})"
