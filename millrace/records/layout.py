"""Fixed-width record layouts: ordered fields with no index, alignment padding or framing.

=========  =====  ==========================================================================
kind       bytes  encoding
=========  =====  ==========================================================================
int64      8      two's complement, little-endian; cannot be null
float64    8      IEEE 754, little-endian; null and all NaNs are stored as the same quiet NaN
bool       1      0 or 1; cannot be null
text       >= 1   UTF-8, right-padded with NULs; null is stored as an empty string
=========  =====  ==========================================================================
"""

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from millrace.functions.sql import identifier, literal

FIXED_WIDTHS = {"int64": 8, "float64": 8, "bool": 1}
SPARK_TYPES = {
    "int64": "bigint",
    "float64": "double",
    "bool": "boolean",
    "text": "string",
}

_KIND_BY_SPARK_TYPE = {
    "tinyint": "int64",
    "smallint": "int64",
    "int": "int64",
    "bigint": "int64",
    "float": "float64",
    "double": "float64",
    "boolean": "bool",
    "string": "text",
}


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    width: int

    def __post_init__(self) -> None:
        if (
            self.kind not in SPARK_TYPES
            or self.width < 1
            or self.width != FIXED_WIDTHS.get(self.kind, self.width)
        ):
            raise ValueError(
                f"Field {self.name} cannot be {self.kind} with a width of {self.width}"
            )


@dataclass(frozen=True)
class Layout:
    fields: tuple[Field, ...]

    @property
    def record_bytes(self) -> int:
        return sum(field.width for field in self.fields)

    def with_offsets(self) -> list[tuple[Field, int]]:
        return list(
            zip(
                self.fields,
                accumulate((field.width for field in self.fields), initial=0),
            )
        )

    def to_json(self) -> str:
        fields = [
            {**vars(field), "offset": offset} for field, offset in self.with_offsets()
        ]
        return json.dumps(
            {
                "byte_order": "little",
                "record_bytes": self.record_bytes,
                "fields": fields,
            },
            indent=1,
        )

    @staticmethod
    def from_json(text: str) -> "Layout":
        fields = json.loads(text)["fields"]
        return Layout(
            tuple(
                Field(field["name"], field["kind"], field["width"]) for field in fields
            )
        )


def get_field_kinds(df: DataFrame) -> dict[str, str]:
    """Map each column to its field kind. Raises TypeError for unsupported types without running a Spark job."""
    unsupported = [
        f"{name} ({data_type})"
        for name, data_type in df.dtypes
        if data_type not in _KIND_BY_SPARK_TYPE
    ]
    if unsupported:
        raise TypeError(f"Records cannot hold the columns {', '.join(unsupported)}")
    return {name: _KIND_BY_SPARK_TYPE[data_type] for name, data_type in df.dtypes}


def declare_layout(df: DataFrame, text_widths: Mapping[str, int]) -> Layout:
    """Build a layout from the schema of ``df`` and explicit text widths, without reading any rows."""
    kinds = get_field_kinds(df)
    text_columns = {name for name, kind in kinds.items() if kind == "text"}
    if text_columns != set(text_widths):
        raise ValueError(
            f"Give widths for exactly the text columns {sorted(text_columns)}"
        )
    return _layout(kinds, text_widths)


def infer_layout(df: DataFrame) -> Layout:
    """Infer a layout in a single aggregation, sizing each text field to its longest value."""
    text_columns = [
        name for name, kind in get_field_kinds(df).items() if kind == "text"
    ]
    widths = (
        df.selectExpr(*map(_text_width_expr, text_columns)).first()
        if text_columns
        else ()
    )
    return build_layout(df, dict(zip(text_columns, widths)))


def build_layout(
    df: DataFrame,
    text_widths: Mapping[str, int],
    nullable_columns: Collection[str] = (),
) -> Layout:
    """Build a layout from known text widths. Integer and boolean ``nullable_columns`` become float64 fields."""
    kinds = get_field_kinds(df)
    return _layout(
        kinds | {name: "float64" for name in nullable_columns if kinds[name] != "text"},
        text_widths,
    )


def describe_layout(df: DataFrame) -> DataFrame:
    """Return one row per field of the inferred layout, including its null count and total padding bytes."""
    fields = []
    for name, kind in get_field_kinds(df).items():
        width = FIXED_WIDTHS.get(kind) or _text_width_expr(name)
        used_bytes = f"coalesce(sum(octet_length({identifier(name)})), 0)"
        padding = f"{width} * count(*) - {used_bytes}" if kind == "text" else "0L"
        fields.append(
            f"""struct({literal(name)} AS field_name, {literal(kind)} AS kind, {width} AS width,
                {_null_count_expr(name)} AS n_null, {padding} AS padding_bytes)"""
        )
    offset = "aggregate(slice(fields, 1, place), 0, (total, earlier) -> total + earlier.width) AS byte_offset"
    return (
        df.selectExpr(f"array({', '.join(fields)}) AS fields")
        .selectExpr("fields", "posexplode(fields) AS (place, field)")
        .selectExpr(
            "field.field_name",
            "field.kind",
            "field.width",
            offset,
            "field.n_null",
            "field.padding_bytes",
        )
    )


def first_invalid_field_expr(layout: Layout) -> str:
    """Return SQL for the name of the first field whose value does not fit the layout, or null if all fit."""
    checks = []
    for field in layout.fields:
        column = identifier(field.name)
        if field.kind == "text":
            checks.append(
                f"IF(octet_length({column}) > {field.width}, {literal(field.name)}, NULL)"
            )
        elif field.kind != "float64":
            checks.append(f"IF({column} IS NULL, {literal(field.name)}, NULL)")
    return f"coalesce({', '.join([*checks, 'string(NULL)'])})"


def _layout(kinds: Mapping[str, str], text_widths: Mapping[str, int]) -> Layout:
    return Layout(
        tuple(
            Field(name, kind, FIXED_WIDTHS.get(kind) or text_widths[name])
            for name, kind in kinds.items()
        )
    )


def _text_width_expr(name: str) -> str:
    return f"greatest(max(octet_length({identifier(name)})), 1)"


def _null_count_expr(name: str) -> str:
    return f"count_if({identifier(name)} IS NULL)"
