"""Encode the rows of a table as fixed-width binary records."""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import BinaryType, StructField, StructType

from millrace.functions.sql import identifier
from millrace.records import codec
from millrace.records.layout import (
    SPARK_TYPES,
    Layout,
    first_invalid_field_expr,
    infer_layout,
)


def pack(
    df: DataFrame, layout: Layout | None = None, *, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and each row encoded as ``record``. Rows that do not fit the layout fail the job.

    If ``layout`` is omitted, it is inferred from ``df``. Use :func:`get_layout` to retrieve it from the result.
    """
    layout = layout or infer_layout(df)
    return _encode(
        df.selectExpr(*map(identifier, keep), validated_values_expr(layout)), layout
    )


def pack_or_reject(
    df: DataFrame, layout: Layout, *, keep: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`pack`, but invalid rows get a null ``record`` and the first invalid field's name in ``bad_field``."""
    validated_df = df.selectExpr(
        "*", f"{first_invalid_field_expr(layout)} AS bad_field"
    )
    values_expr = f"IF(bad_field IS NULL, {_values_expr(layout)}, NULL) AS _values"
    encoded_df = _encode(
        validated_df.selectExpr(*map(identifier, keep), "bad_field", values_expr),
        layout,
    )
    record = expr("IF(bad_field IS NULL, record, NULL)").alias(
        "record", metadata=encoded_df.schema["record"].metadata
    )
    return encoded_df.select(*map(identifier, keep), record, "bad_field")


def get_layout(packed_df: DataFrame) -> Layout:
    """Return the layout stored in the ``record`` column's metadata."""
    return Layout.from_json(packed_df.schema["record"].metadata["layout"])


def validated_values_expr(layout: Layout) -> str:
    """Return SQL that casts a row to the layout's types as ``_values``, raising an error if it does not fit."""
    invalid_field_expr = first_invalid_field_expr(layout)
    error_expr = f"raise_error(concat('A value does not fit the record field ', {invalid_field_expr}))"
    return f"IF({invalid_field_expr} IS NULL, {_values_expr(layout)}, {error_expr}) AS _values"


def _values_expr(layout: Layout) -> str:
    casts = [
        f"CAST({identifier(field.name)} AS {SPARK_TYPES[field.kind]})"
        for field in layout.fields
    ]
    return f"struct({', '.join(f'{cast} AS _{index}' for index, cast in enumerate(casts))})"


def _encode(df: DataFrame, layout: Layout) -> DataFrame:
    record_field = StructField(
        "record", BinaryType(), metadata={"layout": layout.to_json()}
    )
    return df.mapInArrow(
        partial(_encode_batches, layout),
        StructType([*df.drop("_values").schema, record_field]),
    )


def _encode_batches(
    layout: Layout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in codec.iter_blocks(batches, layout):
        records = codec.as_binary(codec.encode(block["_values"], layout))
        yield block.append_column("record", records).drop_columns("_values")
