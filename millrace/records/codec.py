"""Batch conversion between Arrow columns and binary records, as Spark has no expression for a double's raw bits."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from millrace.records.layout import Field, Layout

BLOCK_BYTES = 4 << 20

_QUIET_NAN = np.frombuffer(bytes.fromhex("000000000000F87F"), "<f8")[0]


def records_per_block(layout: Layout) -> int:
    """Return the number of records to process at once, keeping task memory bounded for wide records."""
    return max(1, BLOCK_BYTES // layout.record_bytes)


def iter_blocks(
    batches: Iterator[pa.RecordBatch], layout: Layout
) -> Iterator[pa.RecordBatch]:
    block_rows = records_per_block(layout)
    for batch in batches:
        yield from (
            batch.slice(start, block_rows)
            for start in range(0, batch.num_rows, block_rows)
        )


def encode(rows: pa.StructArray, layout: Layout) -> np.ndarray:
    """Encode ``rows`` as a byte matrix with one record per row. The values must fit the layout."""
    records = np.zeros((len(rows), layout.record_bytes), np.uint8)
    for (field, offset), values in zip(layout.with_offsets(), rows.flatten()):
        if field.kind == "text":
            _write_text_field(records, offset, values)
        else:
            records[:, offset : offset + field.width] = (
                _encode_numbers(field, values).view(np.uint8).reshape(-1, field.width)
            )
    return records


def as_matrix(block: bytes, layout: Layout) -> np.ndarray:
    if len(block) % layout.record_bytes:
        raise ValueError(
            f"The data ends inside a record of {layout.record_bytes} bytes"
        )
    return np.frombuffer(block, np.uint8).reshape(-1, layout.record_bytes)


def as_binary(records: np.ndarray) -> pa.Array:
    """Convert a byte matrix to an Arrow binary array with one value per row."""
    return _binary_array(records.reshape(-1), np.full(len(records), records.shape[1]))


def decode_field(records: np.ndarray, field: Field, offset: int) -> pa.Array:
    """Decode one field from every record. Text is returned as bytes with trailing NULs stripped."""
    field_bytes = records[:, offset : offset + field.width]
    if field.kind == "bool":
        return pa.array(field_bytes[:, 0] != 0)
    if field.kind == "text":
        text_mask = np.logical_or.accumulate(field_bytes[:, ::-1] != 0, axis=1)[:, ::-1]
        return _binary_array(field_bytes[text_mask], text_mask.sum(axis=1))
    return pa.array(
        np.ascontiguousarray(field_bytes).view(
            "<i8" if field.kind == "int64" else "<f8"
        )[:, 0]
    )


def _encode_numbers(field: Field, values: pa.Array) -> np.ndarray:
    if field.kind == "int64":
        return values.fill_null(0).to_numpy().astype("<i8")
    if field.kind == "bool":
        return values.fill_null(False).to_numpy(zero_copy_only=False)
    doubles = values.to_numpy(zero_copy_only=False)
    return np.where(np.isnan(doubles), _QUIET_NAN, doubles).astype("<f8")


def _write_text_field(records: np.ndarray, offset: int, values: pa.Array) -> None:
    binary_values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary_values.buffers()
    value_offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_values.offset : binary_values.offset + len(binary_values) + 1
    ]
    if value_offsets[-1] > value_offsets[0]:
        shifts = (
            np.arange(len(binary_values)) * records.shape[1]
            + offset
            - value_offsets[:-1]
        )
        target_indices = np.arange(value_offsets[0], value_offsets[-1]) + np.repeat(
            shifts, np.diff(value_offsets)
        )
        records.reshape(-1)[target_indices] = np.frombuffer(data_buffer, np.uint8)[
            value_offsets[0] : value_offsets[-1]
        ]


def _binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
