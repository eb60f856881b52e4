"""Reference implementations of the queries on the county CSV feed and its line-level extract."""

import hashlib
from collections import Counter
from datetime import datetime

from tests.plain.basics import (
    BOM,
    FEED_HEADER,
    column_type,
    is_castable,
    group_by,
    pack_record,
    parse,
    parse_csv_records,
    table,
    max_byte_width,
    typed,
    value,
)


def _is_accepted(body):
    return parse(body).fault is None and parse(body).header == FEED_HEADER


def _read_accepted_records(data_dir):
    objects = table(data_dir, "county_objects")
    return [
        (obj, row)
        for obj in objects
        if _is_accepted(obj["body"])
        for row in parse(obj["body"]).rows
    ]


def _types(data_dir):
    rows = [row for _, row in _read_accepted_records(data_dir)]
    return [column_type([row[col_index] for row in rows]) for col_index in range(9)]


def csv_load_shape(data_dir):
    accepted_flags = [
        _is_accepted(obj["body"]) for obj in table(data_dir, "county_objects")
    ]
    return [
        (
            len(_read_accepted_records(data_dir)),
            9,
            accepted_flags.count(True),
            accepted_flags.count(False),
        )
    ]


def csv_scan(data_dir):
    return [
        (obj["object_key"], *(cell or None for cell in row))
        for obj, row in _read_accepted_records(data_dir)
    ]


def csv_validate_feed(data_dir):
    for obj in table(data_dir, "county_objects"):
        body, parsed = obj["body"] or b"", parse(obj["body"])
        record_stats = [None] * 4
        if parsed.header:
            field_count_diffs = [
                len(record) - len(parsed.header) for record in parsed.records
            ]
            long_row_numbers = [
                row_number
                for row_number, diff in enumerate(field_count_diffs, 1)
                if diff > 0
            ]
            record_stats = [
                len(field_count_diffs),
                sum(diff < 0 for diff in field_count_diffs),
                len(long_row_numbers),
                min(long_row_numbers, default=None),
            ]
        status = parsed.fault or (
            "accepted" if parsed.header == FEED_HEADER else "wrong_header"
        )
        yield obj["object_key"], status, *record_stats, body.startswith(
            BOM
        ), body.decode(errors="ignore").encode() != body


def csv_to_parquet(data_dir):
    types = _types(data_dir)
    return [
        tuple(map(typed, row, types)) for _, row in _read_accepted_records(data_dir)
    ]


csv_to_gzip_csv = csv_to_parquet


def csv_to_gzip_records(data_dir):
    rows = csv_to_parquet(data_dir)
    formats = []
    for column, data_type in zip(zip(*rows), _types(data_dir)):
        if data_type == "string":
            formats.append(f"{max_byte_width(column)}s")
        else:
            formats.append(
                "d"
                if None in column
                else {"bigint": "q", "double": "d", "boolean": "?"}[data_type]
            )
    for row in rows:
        record = pack_record(row, formats)
        report_id = (
            int(float(row[0])) if formats[0] == "d" and row[0] is not None else row[0]
        )
        yield report_id, len(record), hashlib.sha256(record).hexdigest()


def feed_union_by_name(data_dir):
    for obj in table(data_dir, "county_objects"):
        parsed = parse(obj["body"])
        if parsed.fault is None:
            names = [
                field.strip(" ").encode().lower().decode() for field in parsed.header
            ]
            for row in parsed.rows:
                cells = [
                    value(row[names.index(name)]) if name in names else None
                    for name in [*FEED_HEADER, "sender"]
                ]
                yield obj["object_key"], *cells


def ingest_to_catalog(data_dir):
    for state, rows in group_by(csv_to_parquet(data_dir), lambda row: row[1]).items():
        populations = [row[4] for row in rows if row[4] is not None]
        yield state, len(rows), len({row[3] for row in rows} - {None}), len(
            populations
        ), (sum(populations) if populations else None)


def convert_then_summarize(data_dir):
    rows = csv_to_parquet(data_dir)
    groups = {("all", None, None): rows}
    groups |= group_by(rows, lambda row: ("state", row[1], None)) | group_by(
        rows, lambda row: ("county", row[1], row[2])
    )
    for group_key, group_rows in groups.items():
        populations = [row[4] for row in group_rows if row[4] is not None]
        codes = {row[3] for row in group_rows} - {None}
        mean = sum(populations) / len(populations) if populations else None
        yield *group_key, len(group_rows), len(codes), sum(
            row[6] is True for row in group_rows
        ), mean


def convert_resume(data_dir):
    for obj in table(data_dir, "county_objects"):
        outcome = (
            ("converted", len(parse(obj["body"]).records))
            if _is_accepted(obj["body"])
            else ("rejected", 0)
        )
        yield obj["object_key"], (
            1 if obj["uploaded_at"] < datetime(2024, 1, 1) else 2
        ), *outcome


def reupload_merge(data_dir):
    all_versions = table(data_dir, "county_objects") + table(
        data_dir, "county_reuploads"
    )
    candidates = [
        obj for obj in all_versions if obj.get("deleted") or _is_accepted(obj["body"])
    ]
    for key, versions in group_by(candidates, lambda obj: obj["object_key"]).items():
        latest = max(
            versions,
            key=lambda obj: (
                obj["uploaded_at"],
                "change_id" in obj,
                obj.get("change_id"),
            ),
        )
        if not latest.get("deleted"):
            yield from (
                (key, latest.get("change_id"), *map(value, row))
                for row in parse(latest["body"]).rows
            )


def stream_csv_to_parquet(data_dir):
    types = [
        "bigint",
        "string",
        "string",
        "string",
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    for obj, row in _read_accepted_records(data_dir):
        if all(
            value(cell) is None or is_castable(cell, data_type)
            for cell, data_type in zip(row, types)
        ):
            yield obj["object_key"], f"{obj['uploaded_at']:%Y-%m}", *map(
                typed, row, types
            )


def _parse_line(line):
    records = parse_csv_records(line or "")
    if not records:
        return "open_quote" if records is None else "blank", []
    (fields,) = records
    return (
        ("long_row", [])
        if len(fields) > 9
        else ("short" if len(fields) < 9 else "ok", fields)
    )


def csv_scan_lines(data_dir):
    for row in table(data_dir, "county_lines"):
        status, fields = _parse_line(row["line"])
        if status != "blank":
            yield row["line_id"], status, *(field or None for field in fields), *[
                None
            ] * (9 - len(fields))


def stream_line_quarantine(data_dir):
    rows_by_date_and_status = group_by(
        table(data_dir, "county_lines"),
        lambda row: (row["received_at"].date(), _parse_line(row["line"])[0]),
    )
    for group_key, rows in rows_by_date_and_status.items():
        id_counts = Counter(row["line_id"] for row in rows)
        yield *group_key, len(id_counts), len(rows) - len(id_counts)
