"""Missing-value detection, type inference and casting for string cells.

Cell classes are bit flags. They are combined per column with a bitwise OR, which is order-independent, so the
inferred type never depends on how rows are partitioned across files, tasks or batches.

Cells are matched against a regex before casting, because Spark's casts are too lenient for inference:
they accept ``12d`` as a double and ``yes`` as a boolean.
"""

import re
from collections.abc import Collection

from millrace.functions.sql import literal, literals, matches

# Missing-value tokens, matching the pandas.read_csv defaults. An empty cell is always treated as missing.
MISSING_TOKENS = (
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
)

MISSING = 0
INTEGER = 1
FLOAT = 2
BOOLEAN = 4
TEXT = 8

_TYPE_BY_CLASS_MASK = {
    INTEGER: "bigint",
    FLOAT: "double",
    INTEGER | FLOAT: "double",
    BOOLEAN: "boolean",
}

_INTEGER_PATTERN = r" *+[+-]?+[0-9]++ *+"
_NUMBER_PATTERN = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
_INFINITY = r"[+-]?+(?i:inf|infinity)"
_BOOLEAN = r"(?i:true|false)"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = _DATE + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_PATTERN_BY_TYPE = {
    "bigint": _INTEGER_PATTERN,
    "boolean": _BOOLEAN,
    "date": _DATE,
    "timestamp": _TIMESTAMP,
}

# Fast path: nearly all numbers match one of these patterns, which cannot overflow and so need no try_cast.
_SHORT_INTEGER = r" *+[+-]?+[0-9]{1,18}+ *+"
_SHORT_FRACTION = r" *+[+-]?+[0-9]{1,18}+\.[0-9]*+ *+"

_DECIMAL_TYPE = re.compile(r"decimal\((\d+), *(\d+)\)")


def is_missing(cell: str, tokens: Collection[str] = MISSING_TOKENS) -> str:
    """Check whether the cell is null, empty or an exact match for one of ``tokens``."""
    return f"({cell} IS NULL OR {cell} IN ({literals(['', *tokens])}))"


def null_if_missing(cell: str, tokens: Collection[str] = MISSING_TOKENS) -> str:
    """Replace a missing value with null."""
    return f"IF({is_missing(cell, tokens)}, NULL, {cell})"


def value_class(cell: str) -> str:
    """Classify a non-missing cell.

    Numeric literals start with a character that sorts before ``:``. Other values only need a regex check if
    they are three to eight bytes long (``inf`` to ``infinity``).
    """
    return f"""CASE
        WHEN {cell} >= ':' THEN CASE
            WHEN octet_length({cell}) < 3 OR octet_length({cell}) > 8 THEN {TEXT}
            WHEN {matches(cell, _BOOLEAN)} THEN {BOOLEAN}
            WHEN {matches(cell, _INFINITY)} THEN {FLOAT}
            ELSE {TEXT} END
        WHEN contains({cell}, '.') AND {matches(cell, _SHORT_FRACTION)} THEN {FLOAT}
        WHEN {matches(cell, _SHORT_INTEGER)} THEN {INTEGER}
        WHEN NOT {matches(cell, f"{_NUMBER_PATTERN}|{_INFINITY}")} THEN {TEXT}
        WHEN {matches(cell, _INTEGER_PATTERN)} THEN IF(try_cast({cell} AS bigint) IS NULL, {TEXT}, {INTEGER})
        WHEN {matches(cell, _INFINITY)} OR {is_finite(f"try_cast({cell} AS double)")} THEN {FLOAT}
        ELSE {TEXT} END"""


def cell_class(cell: str, tokens: Collection[str] = MISSING_TOKENS) -> str:
    """Classify a cell as MISSING, INTEGER, FLOAT, BOOLEAN or TEXT."""
    return f"IF({is_missing(cell, tokens)}, {MISSING}, {value_class(cell)})"


def is_finite(number: str) -> str:
    return f"(abs({number}) < double('Infinity'))"


def is_number(cell: str) -> str:
    """Check whether a non-null cell is an integer or a float."""
    return f"({value_class(cell)} <= {FLOAT})"


def has_leading_zero(cell: str) -> str:
    """Check whether the cell is an integer with leading zeros, such as ``01001``, that a numeric cast would drop."""
    return matches(cell, r" *+[+-]?+0[0-9]++ *+")


def equals_exactly(integer: str, double: str) -> str:
    """Check whether a bigint and a double are exactly equal. Plain ``=`` would compare them as doubles."""
    return f"({double} = {integer} AND {double} < power(2, 63) AND try_cast({double} AS bigint) = {integer})"


def type_name(class_mask: int) -> str:
    """Return the column type for a bitmask of cell classes."""
    return _TYPE_BY_CLASS_MASK.get(class_mask, "string")


def inferred_type(class_mask: str) -> str:
    """Build the SQL equivalent of :func:`type_name`."""
    branches = " ".join(
        f"WHEN {mask} THEN {literal(name)}"
        for mask, name in _TYPE_BY_CLASS_MASK.items()
    )
    return f"CASE {class_mask} {branches} ELSE 'string' END"


def convert(cell: str, data_type: str) -> str:
    """Cast the cell to ``data_type``, producing null if it is not a valid value of that type.

    Supported types are string, bigint, double, boolean, date, timestamp (without a time zone) and decimal(p,s).
    Decimals with a nonzero scale accept any numeric literal and round half away from zero; those with scale 0
    accept only integers.
    """
    if data_type == "string":
        return cell
    if data_type == "double":
        return f"IF({is_number(cell)}, try_cast({cell} AS double), NULL)"
    if data_type in _PATTERN_BY_TYPE:
        return _cast_if_matches(cell, _PATTERN_BY_TYPE[data_type], data_type)
    decimal_match = _DECIMAL_TYPE.fullmatch(data_type)
    if decimal_match is None:
        raise ValueError(f"Cells cannot be converted to {data_type!r}")
    precision, scale = map(int, decimal_match.groups())
    if scale == 0:
        return _cast_if_matches(
            cell, rf" *+[+-]?+[0-9]{{1,{precision}}}+ *+", data_type
        )
    # Handle zero first: the decimal cast rejects 0e99 and would expand every decimal place of 1e-99999999.
    return f"""CASE
        WHEN NOT {is_convertible(cell, "decimal")} THEN NULL
        WHEN try_cast({cell} AS double) = 0 THEN CAST(0 AS {data_type})
        ELSE try_cast({cell} AS {data_type}) END"""


def spark_type(data_type: str) -> str:
    """Return the Spark type that :func:`convert` produces for ``data_type``."""
    return "timestamp_ntz" if data_type == "timestamp" else data_type


def is_convertible(cell: str, data_type: str) -> str:
    """Check whether a non-null cell can be cast to ``data_type``. Plain ``decimal`` allows any precision and scale."""
    if data_type == "decimal":
        return f"({is_number(cell)} AND NOT {matches(cell, _INFINITY)})"
    return f"({convert(cell, data_type)} IS NOT NULL)"


def _cast_if_matches(cell: str, pattern: str, data_type: str) -> str:
    return f"IF({matches(cell, pattern)}, try_cast({cell} AS {spark_type(data_type)}), NULL)"
