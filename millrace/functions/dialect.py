"""SQL expressions for parsing CSV text stored in a column.

Input is UTF-8. Fields are comma-delimited, and records end at LF, CRLF or end of input. Empty and space-only lines
are skipped. A field that starts with a quote extends to its closing quote, and quotes inside it are escaped by
doubling. Any other quote, a bare CR and text after a closing quote are treated as literal characters.

Spark's CSV reader cannot report which file has an unterminated quote or a record with too many fields, and it
reads only files, not bodies stored in a table. These expressions do both without leaving the JVM. All regex
quantifiers are possessive, so matching takes linear time and constant stack space.
"""

from millrace.functions.sql import literal, matches

QUOTED_TEXT = r'(?:[^"]++|"")*+'
OPENING_QUOTE = r'"(?<![^,\n]")'
_RECORD = rf'(?:[^"\r\n]++|{OPENING_QUOTE}{QUOTED_TEXT}"?+|"|\r(?!\n))++'
NEXT_RECORD = rf"(?: *+\r?\n)*+(?! *+\z)({_RECORD})(?:\r?\n|\z)"

_LEADING_BLANK_LINE = r"\A\x{FEFF}?+ *+\r?\n"
_FIELD = rf'(?:"{QUOTED_TEXT}"|(?!"))[^,]*+'
_NEXT_FIELD = rf"\G({_FIELD}),"
_QUOTED_START = rf'\A"({QUOTED_TEXT})"'
_UNTERMINATED_RECORD = rf'(?:{_FIELD},)*+"{QUOTED_TEXT}'


def has_bom(body: str) -> str:
    """Check whether the bytes start with the UTF-8 byte order mark."""
    return f"(substring({body}, 1, 3) <=> X'EFBBBF')"


def starts_with_blank_line(body: str) -> str:
    """Check whether the first line is empty or contains only spaces."""
    return f"((string({body}) RLIKE {literal(_LEADING_BLANK_LINE)}) <=> true)"


def text(body: str) -> str:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return f"make_valid_utf8(CAST({body} AS string))"


def records(text: str) -> str:
    """Split CSV text into an array of raw records."""
    pattern = rf"\G{NEXT_RECORD}"
    return f"coalesce(regexp_extract_all({text}, {literal(pattern)}, 1), array())"


def header_and_blocks(text: str, records_per_block: int) -> str:
    """Split CSV text into its header record, if any, followed by blocks of up to ``records_per_block`` records."""
    pattern = rf"\A(?:{NEXT_RECORD})?+|\G(?:{NEXT_RECORD}){{1,{records_per_block}}}+"
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def fields(record: str) -> str:
    """Split a record into unquoted fields. Most records contain no quotes and skip regex parsing."""
    unquoted = f"transform({_raw_fields(record)}, _field -> {_unquote('_field')})"
    return f"""IF(contains({record}, '"'), {unquoted}, split({record}, ','))"""


def ends_inside_quotes(record: str) -> str:
    return f"""(contains({record}, '"') AND {matches(record, _UNTERMINATED_RECORD)})"""


def field_count(record: str) -> str:
    n_commas = f"octet_length({record}) - octet_length(replace({record}, ',', ''))"
    return (
        f"""IF(contains({record}, '"'), size({_raw_fields(record)}), {n_commas} + 1)"""
    )


def has_more_fields_than(record: str, max_fields: str) -> str:
    """Check whether a record has more than ``max_fields`` fields, short-circuiting if it has too few commas."""
    has_enough_commas = f"octet_length(substring_index({record}, ',', {max_fields})) < octet_length({record})"
    return f"({has_enough_commas} AND {field_count(record)} > {max_fields})"


def _raw_fields(record: str) -> str:
    return f"regexp_extract_all({record} || ',', {literal(_NEXT_FIELD)}, 1)"


def _unquote(field: str) -> str:
    pattern = literal(_QUOTED_START)
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""CASE
        WHEN NOT startswith({field}, '"') THEN {field}
        WHEN NOT contains({inner}, '"') THEN {inner}
        ELSE replace(regexp_extract({field}, {pattern}, 1), '""', '"') || regexp_replace({field}, {pattern}, '') END"""
