"""Validate and decode record exports stored as rows, each with a gzip ``body`` and its own ``layout``."""

import io
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.frames import replace_columns
from millrace.functions.compression import GZIP_ERRORS, decompress_blocks
from millrace.functions.sql import identifier, literal
from millrace.records import codec
from millrace.records.layout import FIXED_WIDTHS, Field, Layout
from millrace.sinks.tables import (
    DEFAULT_GZIP_LEVEL,
    ConversionResult,
    save_rejected,
    write_parquet,
)
from millrace.sources.objects import open_objects, select_objects
from millrace.storage import materialize


class _FieldDecoder(NamedTuple):
    """Decoding rules for a column type: accepted field kinds, intermediate Arrow type and post-processing SQL."""

    kinds: tuple[str, ...]
    arrow_type: pa.DataType
    finish: str


_FIELD_DECODERS = {
    "bigint": _FieldDecoder(("int64",), pa.int64(), "{}"),
    "double": _FieldDecoder(("float64", "int64"), pa.float64(), "nanvl({}, NULL)"),
    "boolean": _FieldDecoder(("bool",), pa.bool_(), "{}"),
    "string": _FieldDecoder(
        ("text",), pa.binary(), "nullif(make_valid_utf8(string({})), '')"
    ),
}

_KIND_WIDTHS = " ".join(
    f"WHEN {literal(kind)} THEN field.width = {width}"
    for kind, width in FIXED_WIDTHS.items()
)
_IS_VALID_LAYOUT = f"""size(layout) > 0
    AND size(array_distinct(array_compact(layout.name))) = size(layout)
    AND forall(layout, field -> CASE field.kind {_KIND_WIDTHS} WHEN 'text' THEN field.width > 0 END <=> true)"""


def validate_exports(objects_df: DataFrame) -> DataFrame:
    """Return the status, record size, decompressed size and record count for each ``object_key``.

    The status is the first of ``bad_layout``, ``bad_gzip`` and ``partial_record`` that applies, otherwise ``ok``.
    """
    return _checked(objects_df.select("object_key", "layout", "body")).drop("layout")


def decode_exports(objects_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Decode valid exports into one row per record, with ``object_key``, a zero-based ``record_no`` and ``columns``.

    ``columns`` maps field names to bigint, double, boolean or string. Missing fields, fields of an incompatible
    kind, NaNs and empty strings are decoded as null.
    """
    return _decode_valid_exports(
        objects_df, materialize(validate_exports(objects_df)), columns
    )


def exports_to_parquet(
    objects_df: DataFrame, target: str, columns: Mapping[str, str]
) -> ConversionResult:
    """Replace ``target`` with one gzip Parquet table of all valid exports, and report the rejected ones."""
    validation_df = materialize(validate_exports(objects_df))
    decoded_df = _decode_valid_exports(objects_df, validation_df, columns)
    write_parquet(decoded_df, target, level=DEFAULT_GZIP_LEVEL)
    rejected_df = validation_df.where("status <> 'ok'").selectExpr(
        "object_key", "status AS reason"
    )
    return ConversionResult(
        objects_df.sparkSession.read.schema(decoded_df.schema).parquet(target),
        save_rejected(rejected_df, target),
    )


def _decode_valid_exports(
    objects_df: DataFrame, validation_df: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    valid_df, _ = select_objects(
        objects_df,
        validation_df.where("status = 'ok'").select("object_key"),
        "object_key",
    )
    arrow_types = {
        name: _FIELD_DECODERS[data_type].arrow_type
        for name, data_type in columns.items()
    }
    schema = from_arrow_schema(
        pa.schema({"object_key": pa.string(), "record_no": pa.int64(), **arrow_types})
    )
    decoded_df = valid_df.selectExpr(
        "object_key", "layout", "body AS stored"
    ).mapInArrow(partial(_decode_batches, columns), schema)
    column_exprs = {
        name: _FIELD_DECODERS[data_type].finish.format(identifier(name))
        for name, data_type in columns.items()
    }
    return replace_columns(decoded_df, column_exprs)


def _checked(objects_df: DataFrame) -> DataFrame:
    record_bytes = f"IF({_IS_VALID_LAYOUT}, aggregate(layout, 0L, (total, field) -> total + field.width), NULL)"
    status = """CASE
        WHEN record_bytes IS NULL THEN 'bad_layout'
        WHEN raw_bytes IS NULL THEN 'bad_gzip'
        WHEN raw_bytes % record_bytes > 0 THEN 'partial_record'
        ELSE 'ok' END"""
    passthrough_columns = [name for name in objects_df.columns if name != "body"]
    return (
        open_objects(objects_df, _get_decompressed_length, [], "raw_bytes bigint")
        .selectExpr("*", f"{record_bytes} AS record_bytes")
        .selectExpr(
            *passthrough_columns, f"{status} AS status", "record_bytes", "raw_bytes"
        )
        .selectExpr(
            "*", "IF(status = 'ok', raw_bytes DIV record_bytes, NULL) AS n_records"
        )
    )


def _get_decompressed_length(file: pa.NativeFile) -> tuple[int | None]:
    try:
        return (sum(map(len, decompress_blocks(file))) if file.size() else None,)
    except GZIP_ERRORS:
        return (None,)


def _decode_batches(
    columns: Mapping[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode exports one at a time, combining small results into larger Arrow batches."""
    pending, pending_bytes = [], 0
    for export in (export for batch in batches for export in batch.to_pylist()):
        for decoded in _decode_export(columns, **export):
            pending.append(decoded)
            pending_bytes += decoded.get_total_buffer_size()
            if pending_bytes >= codec.BLOCK_BYTES:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _decode_export(
    columns: Mapping[str, str], object_key: str, layout: list[dict], stored: bytes
) -> Iterator[pa.RecordBatch]:
    export_layout = Layout(tuple(Field(**field) for field in layout))
    fields_by_name = {
        field.name: (field, offset) for field, offset in export_layout.with_offsets()
    }
    records_per_block = codec.records_per_block(export_layout)
    for block_index, block in enumerate(
        decompress_blocks(
            io.BytesIO(stored), records_per_block * export_layout.record_bytes
        )
    ):
        records = codec.as_matrix(block, export_layout)
        decoded = {
            "object_key": pa.repeat(object_key, len(records)),
            "record_no": pa.array(
                block_index * records_per_block
                + np.arange(len(records), dtype=np.int64)
            ),
        }
        for name, data_type in columns.items():
            kinds, arrow_type, _ = _FIELD_DECODERS[data_type]
            if name in fields_by_name and fields_by_name[name][0].kind in kinds:
                decoded[name] = codec.decode_field(records, *fields_by_name[name]).cast(
                    arrow_type, safe=False
                )
            else:
                decoded[name] = pa.nulls(len(records), arrow_type)
        yield pa.record_batch(decoded)
