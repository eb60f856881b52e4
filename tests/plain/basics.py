"""Pure-Python reference helpers for CSV parsing, type inference and record packing."""

import gzip
import math
import re
import struct
import zlib
from dataclasses import dataclass
from datetime import date, time
from functools import cache

import pyarrow.parquet as pq

# Missing-value tokens, matching the defaults of pandas.read_csv.
DEFAULT_MISSING_TOKENS = {
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
}
FEED_HEADER = [
    "report_id",
    "state",
    "county",
    "code",
    "population",
    "density",
    "metro",
    "as_of",
    "note",
]
BOM = b"\xef\xbb\xbf"


@cache
def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@dataclass
class Csv:
    fault: str | None
    header: list[str] | None = None
    records: list[list[str]] | None = None

    @property
    def rows(self):
        return [
            record + [None] * (len(self.header) - len(record))
            for record in self.records
        ]

    def column(self, col_index):
        return [row[col_index] for row in self.rows]


def parse_csv_records(text):
    """Parse CSV text into records, or return None if a quoted field is unterminated."""
    records = []
    fields = []
    field = ""
    state = "start"
    line_start = 0
    pos = 0
    while pos <= len(text):
        char = text[pos : pos + 1]
        if state == "quoted":
            if char == "":
                return None
            if text.startswith('""', pos):
                field, pos = field + '"', pos + 1
            elif char == '"':
                state = "plain"
            else:
                field += char
        elif char in ("", "\n") or text.startswith("\r\n", pos):
            if text[line_start:pos].strip(" "):
                records.append([*fields, field])
            pos += char == "\r"
            fields = []
            field = ""
            state = "start"
            line_start = pos + 1
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif char == '"' and state == "start":
            state = "quoted"
        else:
            field, state = field + char, "plain"
        pos += 1
    return records


def try_gunzip(body):
    try:
        return gzip.decompress(body)
    except (OSError, EOFError, zlib.error):
        return None


@cache
def parse(body, gzipped=False):
    if body and gzipped:
        body = try_gunzip(body)
        if body is None:
            return Csv("bad_gzip")
    records = parse_csv_records(
        (body or b"").removeprefix(BOM).decode(errors="replace")
    )
    if records is None:
        return Csv("open_quote")
    if not records:
        return Csv("empty")
    header, *data_records = records
    return Csv(
        (
            "long_row"
            if any(len(record) > len(header) for record in data_records)
            else None
        ),
        header,
        data_records,
    )


def value(cell, tokens=DEFAULT_MISSING_TOKENS):
    return None if cell in tokens else cell


def non_missing_cells(cells, tokens=DEFAULT_MISSING_TOKENS):
    return [cell for cell in cells if value(cell, tokens) is not None]


def kind(cell):
    """Classify a non-missing cell as integer, float, boolean or text."""
    trimmed = cell.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+", trimmed):
        return "integer" if -(2**63) <= int(trimmed) < 2**63 else "text"
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", trimmed):
        return "float" if math.isfinite(float(trimmed)) else "text"
    if re.fullmatch(r"[+-]?inf(inity)?", cell, re.I | re.A):
        return "float"
    return "boolean" if re.fullmatch("true|false", cell, re.I | re.A) else "text"


def is_number(cell):
    return kind(cell) in ("integer", "float")


def column_type(cells, tokens=DEFAULT_MISSING_TOKENS):
    kinds = {kind(cell) for cell in non_missing_cells(cells, tokens)}
    if kinds == {"integer"}:
        return "bigint"
    if kinds and kinds <= {"integer", "float"}:
        return "double"
    return "boolean" if kinds == {"boolean"} else "string"


def typed(cell, data_type):
    if value(cell) is None:
        return None
    converters = {
        "bigint": int,
        "double": float,
        "boolean": lambda text: text.lower() == "true",
        "string": str,
    }
    return converters[data_type](cell)


def is_castable(cell, data_type):
    if data_type == "timestamp":
        date_part, _, time_part = cell.partition(" ")
        return is_castable(date_part, "date") and _is_valid_temporal(
            time, r"(\d\d):(\d\d):(\d\d)", time_part
        )
    return {
        "string": True,
        "bigint": kind(cell) == "integer",
        "double": is_number(cell),
        "decimal": is_number(cell) and math.isfinite(float(cell)),
        "boolean": kind(cell) == "boolean",
        "date": _is_valid_temporal(date, r"(\d{4})-(\d\d)-(\d\d)", cell),
    }[data_type]


def _is_valid_temporal(constructor, pattern, text):
    match = re.fullmatch(pattern, text, re.A)
    try:
        return match is not None and constructor(*map(int, match.groups())) is not None
    except ValueError:
        return False


def normalize_column_names(header):
    names = [field or f"Unnamed: {col_index}" for col_index, field in enumerate(header)]
    seen_names = set()
    for col_index in [i for i, field in enumerate(header) if field] + [
        i for i, field in enumerate(header) if not field
    ]:
        if names[col_index].lower() in seen_names:
            suffix = 1
            while f"{names[col_index]}.{suffix}".lower() in [
                name.lower() for name in names
            ]:
                suffix += 1
            names[col_index] += f".{suffix}"
        seen_names.add(names[col_index].lower())
    return names


def pack_record(values, formats):
    """Pack values using ``struct`` formats, encoding nulls as NaN for doubles and empty strings for text."""
    record = b""
    for item, fmt in zip(values, formats):
        if fmt == "d" and (item is None or math.isnan(item)):
            record += bytes.fromhex("000000000000F87F")
        else:
            record += struct.pack(
                f"<{fmt}", (item or "").encode() if fmt.endswith("s") else item
            )
    return record


def max_byte_width(texts):
    return max([1, *(len(text.encode()) for text in texts if text)])


def numeric_range(values, data_type):
    numbers = (
        [float(item) for item in values if item is not None]
        if data_type in ("bigint", "double")
        else []
    )
    return min(numbers, default=None), max(numbers, default=None)


def group_by(items, key):
    groups = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups
