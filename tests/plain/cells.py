"""Reference implementations of the missing-value, typing and profiling queries on ``county_rows``."""

from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from re import fullmatch

from tests.plain.basics import (
    DEFAULT_MISSING_TOKENS,
    column_type,
    is_castable,
    group_by,
    is_number,
    kind,
    numeric_range,
    non_missing_cells,
    table,
    typed,
    value,
)

COLUMNS = "state county code population density metro as_of budget households parcel_ref coastal spare note".split()


def columns(data_dir):
    return [
        (name, [row[name] for row in table(data_dir, "county_rows")])
        for name in COLUMNS
    ]


def table_shape(data_dir):
    return [(len(table(data_dir, "county_rows")), 15)]


def csv_missing_values(data_dir):
    return [
        (row["row_id"], *(value(row[name]) for name in COLUMNS))
        for row in table(data_dir, "county_rows")
    ]


def csv_custom_missing_tokens(data_dir):
    for name, cells in columns(data_dir):
        custom_tokens = (DEFAULT_MISSING_TOKENS | {"-", "?", "unknown", "-999"}) - (
            {"NA"} if name == "state" else set()
        )
        n_newly_missing, n_no_longer_missing = (
            sum(cell in tokens for cell in cells)
            for tokens in (
                custom_tokens - DEFAULT_MISSING_TOKENS,
                DEFAULT_MISSING_TOKENS - custom_tokens,
            )
        )
        yield name, n_newly_missing, n_no_longer_missing, column_type(
            cells
        ), column_type(cells, custom_tokens)


def csv_infer_types(data_dir):
    for name, cells in columns(data_dir):
        data_type = column_type(cells)
        values = [typed(cell, data_type) for cell in non_missing_cells(cells)]
        n_true = sum(values) if data_type == "boolean" else None
        yield name, data_type, len(values), len(cells) - len(values), *numeric_range(
            values, data_type
        ), n_true


def _parse_money(cell):
    if is_castable(cell, "decimal"):
        amount = Decimal(cell).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=400)
        )
        return amount if abs(amount) < 10**12 else None


def csv_type_overrides(data_dir):
    converters = {
        "as_of": lambda cell: (
            date.fromisoformat(cell) if is_castable(cell, "date") else None
        ),
        "budget": _parse_money,
        "parcel_ref": lambda cell: (
            Decimal(cell) if fullmatch(" *[+-]?[0-9]{1,20} *", cell) else None
        ),
    }
    for row in table(data_dir, "county_rows"):
        converted = {
            name: convert(row[name])
            for name, convert in converters.items()
            if value(row[name]) is not None
        }
        invalid_column = next(
            (name for name, result in converted.items() if result is None), None
        )
        yield row["row_id"], *(
            [None] * 4
            if invalid_column
            else [value(row["code"]), *map(converted.get, converters)]
        ), invalid_column


def column_profile(data_dir):
    for name, cells in columns(data_dir):
        values = non_missing_cells(cells)
        kind_counts = Counter(map(kind, values))
        yield (
            name,
            len(cells) - len(values),
            *(
                kind_counts[cell_kind]
                for cell_kind in ("integer", "float", "boolean", "text")
            ),
            len(set(values)),
            sum(cell != cell.strip(" ") for cell in values),
            max((len(cell.encode()) for cell in values), default=None),
        )


def missing_token_census(data_dir):
    normalized_tokens = {token.encode().lower() for token in DEFAULT_MISSING_TOKENS}
    for name, cells in columns(data_dir):
        for cell, n_cells in Counter(cells).items():
            if (
                cell is not None
                and cell.strip(" ").encode().lower() in normalized_tokens
            ):
                yield name, cell, cell in DEFAULT_MISSING_TOKENS, n_cells


def type_blockers(data_dir):
    for name, cells in columns(data_dir):
        if 2 * sum(map(is_number, non_missing_cells(cells))) > len(
            non_missing_cells(cells)
        ):
            non_numeric_rows = [
                row
                for row in table(data_dir, "county_rows")
                if value(row[name]) and not is_number(row[name])
            ]
            ranked = sorted(
                group_by(non_numeric_rows, lambda row: row[name]).items(),
                key=lambda pair: (-len(pair[1]), pair[0].encode()),
            )
            for rank, (cell, rows) in enumerate(ranked[:10], 1):
                yield name, cell, len(rows), rank, min(row["row_id"] for row in rows)
