"""Reference implementations of the binary record and CSV export queries."""

import math
import struct

from tests.plain.basics import group_by, try_gunzip, pack_record, table, max_byte_width

_PACKED_COLUMNS = "measure_id state county census_year population balance area water_share metro".split()
_STRICT_FORMATS = {
    "measure_id": "q",
    "state": "2s",
    "county": "20s",
    "census_year": "q",
    "balance": "q",
    "area": "d",
    "metro": "?",
}


def _infer_struct_formats(rows):
    state_width, county_width = (
        max_byte_width(row[name] for row in rows) for name in ("state", "county")
    )
    return ["q", f"{state_width}s", f"{county_width}s", "q", "d", "q", "d", "d", "?"]


def pack_records(data_dir):
    rows = table(data_dir, "county_measures")
    formats = _infer_struct_formats(rows)
    for row in rows:
        filled_values = [
            (row[name] or 0) if fmt in "q?" else row[name]
            for name, fmt in zip(_PACKED_COLUMNS, formats)
        ]
        yield row["measure_id"], pack_record(filled_values, formats).hex().upper()


def _find_invalid_field(row):
    for name, fmt in _STRICT_FORMATS.items():
        is_too_long = fmt.endswith("s") and len(
            (row[name] or "").encode()
        ) > struct.calcsize(fmt)
        if is_too_long or (fmt in "q?" and row[name] is None):
            return name


def pack_records_strict(data_dir):
    for row in table(data_dir, "county_measures"):
        invalid_field = _find_invalid_field(row)
        yield row["measure_id"], (
            None
            if invalid_field
            else pack_record(map(row.get, _STRICT_FORMATS), _STRICT_FORMATS.values())
            .hex()
            .upper()
        ), invalid_field


def record_layout(data_dir):
    rows = table(data_dir, "county_measures")
    offset = 0
    for name, fmt in zip(_PACKED_COLUMNS, _infer_struct_formats(rows)):
        width, kind = (
            struct.calcsize(fmt),
            {"q": "int64", "d": "float64", "?": "bool", "s": "text"}[fmt[-1]],
        )
        padding = (
            sum(width - len((row[name] or "").encode()) for row in rows)
            if kind == "text"
            else 0
        )
        yield name, kind, width, offset, sum(row[name] is None for row in rows), padding
        offset += width


def gzip_records_sink(data_dir):
    record_format = "<" + "".join(
        _infer_struct_formats(table(data_dir, "county_measures"))
    )
    for _, record_hex in pack_records(data_dir):
        fields = struct.unpack(record_format, bytes.fromhex(record_hex))
        yield tuple(
            field.rstrip(b"\0").decode() if isinstance(field, bytes) else field
            for field in fields
        )


def gzip_csv_sink(data_dir):
    return [
        tuple(None if value == "" else value for value in row.values())
        for row in table(data_dir, "county_measures")
    ]


def export_reconcile(data_dir):
    source_rows = [
        [row[name] for name in _PACKED_COLUMNS]
        for row in table(data_dir, "county_measures")
    ]
    exports = {
        "parquet": source_rows,
        "csv": [
            [None if value == "" else value for value in row] for row in source_rows
        ],
        "records": list(gzip_records_sink(data_dir)),
    }
    for format_name, round_trip_rows in exports.items():
        for col_index, name in enumerate(_PACKED_COLUMNS):
            pairs = [
                (before[col_index], after[col_index])
                for before, after in zip(source_rows, round_trip_rows)
            ]
            n_changed = sum(
                before != after and not (_is_nan(before) and _is_nan(after))
                for before, after in pairs
            )
            yield format_name, name, len(pairs), sum(
                after is None for _, after in pairs
            ), n_changed


def _is_nan(value):
    return isinstance(value, float) and math.isnan(value)


def _validate_export(export):
    layout = export["layout"] or [None]
    allowed_widths = {
        "int64": [8],
        "float64": [8],
        "bool": [1],
        "text": range(1, 2**31),
    }
    is_valid = all(
        field
        and None not in field.values()
        and field["width"] in allowed_widths.get(field["kind"], [])
        for field in layout
    )
    is_valid = is_valid and len({field["name"] for field in layout}) == len(layout)
    record_size = sum(field["width"] for field in layout) if is_valid else None
    payload = try_gunzip(export["body"]) if export["body"] else None
    if record_size is None or payload is None:
        return "bad_layout" if record_size is None else "bad_gzip", record_size, payload
    return (
        "partial_record" if len(payload) % record_size else "ok",
        record_size,
        payload,
    )


def record_archive_check(data_dir):
    for export in table(data_dir, "record_objects"):
        status, record_size, payload = _validate_export(export)
        payload_size = None if payload is None else len(payload)
        yield export["object_key"], status, record_size, payload_size, (
            payload_size // record_size if status == "ok" else None
        )


def records_to_parquet(data_dir):
    for export in table(data_dir, "record_objects"):
        status, _, payload = _validate_export(export)
        if status != "ok":
            continue
        format_codes = {"int64": "q", "float64": "d", "bool": "?"}
        record_format = "<" + "".join(
            format_codes.get(field["kind"], f"{field['width']}s")
            for field in export["layout"]
        )
        for record_index, values in enumerate(
            struct.iter_unpack(record_format, payload)
        ):
            values_by_field = {
                (field["name"], field["kind"]): value
                for field, value in zip(export["layout"], values)
            }
            texts = [
                values_by_field.get((name, "text"), b"")
                .rstrip(b"\0")
                .decode(errors="replace")
                for name in ("state", "county")
            ]
            numbers = [
                values_by_field.get(
                    (name, "float64"), values_by_field.get((name, "int64"), math.nan)
                )
                for name in ("population", "area")
            ]
            yield (
                export["object_key"],
                record_index,
                values_by_field.get(("entry_id", "int64")),
                *(text or None for text in texts),
                *(None if math.isnan(value) else float(value) for value in numbers),
                values_by_field.get(("metro", "bool")),
                values_by_field.get(("households", "int64")),
            )


def stream_gzip_records(data_dir):
    for month, rows in group_by(
        table(data_dir, "county_measures"), lambda row: f"{row['recorded_at']:%Y-%m}"
    ).items():
        valid_rows = [row for row in rows if not _find_invalid_field(row)]
        ids = [row["measure_id"] for row in valid_rows]
        n_metro = sum(row["metro"] for row in valid_rows)
        id_range = min(ids, default=None), max(ids, default=None)
        yield month, len(rows) - len(valid_rows), len(valid_rows), 55 * len(
            valid_rows
        ), n_metro, *id_range
