"""DuckDB reference queries that the tests compare with the county feed plans."""

from collections.abc import Callable

from millrace.plans.cells_sql import kind, value
from millrace.plans.county import FEED_HEADER, FEED_TYPES

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"(?:[^",\n][^,\n]*)?|[^",\n][^,\n]*|)'

# Hex patterns for a valid UTF-8 character and for the longest incomplete prefix replaced by a single U+FFFD.
_UTF8_CONTINUATION = "[89AB]."
_UTF8_3_BYTE_PREFIX = f"(?:E0[AB].|ED[89].|E[1-9A-CEF]{_UTF8_CONTINUATION})"
_UTF8_4_BYTE_PREFIX = f"(?:F0[9AB].|F48.|F[1-3]{_UTF8_CONTINUATION})"
_UTF8_VALID_CHAR = f"[0-7].|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION}|{_UTF8_3_BYTE_PREFIX}{_UTF8_CONTINUATION}|{_UTF8_4_BYTE_PREFIX}{_UTF8_CONTINUATION}{_UTF8_CONTINUATION}"
_UTF8_INVALID_SEQUENCE = (
    f"{_UTF8_4_BYTE_PREFIX}(?:{_UTF8_CONTINUATION})?|{_UTF8_3_BYTE_PREFIX}|.."
)


def _fields(record: str) -> str:
    return f"""[if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all({record} || ',', '({_FIELD_PATTERN}),', 1)]"""


def _build_parse_ctes(source_table: str) -> str:
    """Build the CTEs ``checked`` (each object's ``header``, ``records`` and ``verdict``) and ``accepted`` (records)."""
    return rf"""
WITH decoded AS (
    SELECT *, coalesce(try(decode(body)), decode(unhex(array_to_string(
        [if(regexp_full_match(c, '{_UTF8_VALID_CHAR}'), c, 'EFBFBD')
         FOR c IN regexp_extract_all(hex(body), '{_UTF8_VALID_CHAR}|{_UTF8_INVALID_SEQUENCE}')], ''))), '') AS raw
    FROM {source_table}
), split AS (
    SELECT *, regexp_replace(raw, '^\x{{FEFF}}', '') || chr(10) AS text,
           [regexp_replace(r, '\r?\n$', '') FOR r IN regexp_extract_all(text, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*\n')] AS lines
    FROM decoded
), parsed AS (
    SELECT *, [{_fields("r")} FOR r IN lines IF trim(r, ' ') <> ''] AS all_records FROM split
), headed AS (
    SELECT *, all_records[1] AS header, all_records[2:] AS records, [len(r) FOR r IN all_records] AS widths FROM parsed
), checked AS MATERIALIZED (
    SELECT * EXCLUDE (raw, text, lines, all_records),
           CASE WHEN NOT regexp_full_match(text, '(?:{_FIELD_PATTERN}[,\n])*') THEN 'open_quote'
                WHEN header IS NULL THEN 'empty'
                WHEN list_max(widths) > len(header) THEN 'long_row'
                WHEN header <> {list(FEED_HEADER)!r} THEN 'wrong_header'
                ELSE 'accepted' END AS verdict
    FROM headed
), accepted AS (
    SELECT * EXCLUDE (body, header, records, widths), unnest(records) AS cells FROM checked WHERE verdict = 'accepted'
)"""


def _build_select_list(convert: Callable[[str, str], str]) -> str:
    """Build a SELECT list of the feed's columns from ``cells``, applying ``convert(cell, name)`` to each."""
    return ", ".join(
        f"{convert(f'cells[{position}]', name)} AS {name}"
        for position, name in enumerate(FEED_HEADER, 1)
    )


_FEED_CTES = _build_parse_ctes("county_objects")
_TEXT_COLUMNS = _build_select_list(lambda cell, name: f"nullif({cell}, '')")

# Hardcoded because SQL cannot infer types. Assumes the feed's codes are all digits; otherwise the casts fail.
_INFERRED_TYPES = FEED_TYPES | {"code": "bigint"}

FEED_SHAPE = f"""{_FEED_CTES}
SELECT (SELECT count(*) FROM accepted) AS n_rows, 9::BIGINT AS n_cols,
       count(*) FILTER (verdict = 'accepted') AS n_objects, count(*) FILTER (verdict <> 'accepted') AS n_rejected
FROM checked"""

FEED_CELLS = f"{_FEED_CTES} SELECT object_key, {_TEXT_COLUMNS} FROM accepted"

FEED_VALIDATION_RESULTS = f"""{_FEED_CTES}, counted AS (
    SELECT *, if(verdict IN ('empty', 'open_quote'), NULL, [sign(n - widths[1]) FOR n IN widths[2:]]) AS excess
    FROM checked
)
SELECT object_key, verdict, len(excess) AS n_records,
       len([n FOR n IN excess IF n < 0]) AS n_short, len([n FOR n IN excess IF n > 0]) AS n_long,
       list_position(excess, 1)::BIGINT AS first_long,
       coalesce(hex(body[1:3]) = 'EFBBBF', false) AS has_bom,
       body IS NOT NULL AND try(decode(body)) IS NULL AS bad_utf8
FROM counted"""

TYPED_FEED_ROWS = f"""{_FEED_CTES}
SELECT {_build_select_list(lambda cell, name: f"CAST({value(cell)} AS {_INFERRED_TYPES[name]})")} FROM accepted"""

FEED_UNION_BY_NAME = f"""{_FEED_CTES}, sound AS (
    SELECT object_key, [lower(trim(name, ' ')) FOR name IN header] AS names, unnest(records) AS cells
    FROM checked WHERE verdict IN ('accepted', 'wrong_header')
)
SELECT object_key, {_build_select_list(lambda cell, name: value(f"cells[list_position(names, '{name}')]"))},
       {value("cells[list_position(names, 'sender')]")} AS sender
FROM sound"""

TOTALS_BY_STATE = f"""
SELECT state, count(*) AS n_rows, count(DISTINCT code) AS n_codes, count(population) AS n_population,
       sum(population)::BIGINT AS sum_population
FROM ({TYPED_FEED_ROWS}) GROUP BY state"""

COUNTY_ROLLUP = f"""
SELECT CASE grouping(state, county) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'all' END AS level, state, county,
       count(*) AS n_rows, count(DISTINCT code) AS n_codes, count(*) FILTER (metro) AS n_metro,
       avg(population) AS avg_population
FROM ({TYPED_FEED_ROWS}) GROUP BY ROLLUP (state, county)"""

COMPLETION_RUN_BY_OBJECT = f"""{_FEED_CTES}
SELECT object_key, if(uploaded_at < TIMESTAMP '2024-01-01', 1, 2) AS run_no,
       if(verdict = 'accepted', 'converted', 'rejected') AS status, if(verdict = 'accepted', len(records), 0) AS n_rows
FROM checked"""

MERGED_FEED_ROWS = f"""{_build_parse_ctes("(FROM county_objects UNION BY NAME FROM county_reuploads)")}, winners AS (
    SELECT * FROM checked WHERE deleted OR verdict = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, change_id DESC NULLS LAST) = 1
)
SELECT object_key, change_id, {_build_select_list(lambda cell, name: value(cell))}
FROM (SELECT object_key, change_id, unnest(records) AS cells FROM winners WHERE deleted IS NOT TRUE)"""

ROWS_MATCHING_DECLARED_TYPES = f"""{_FEED_CTES}
SELECT object_key, strftime(uploaded_at, '%Y-%m') AS upload_month,
       {_build_select_list(lambda cell, name: f"try_cast({name} AS {FEED_TYPES[name]})")}
FROM (SELECT object_key, uploaded_at, {_build_select_list(lambda cell, name: value(cell))} FROM accepted)
WHERE (report_id IS NULL OR {kind("report_id")} = 'integer')
  AND (population IS NULL OR {kind("population")} = 'integer')
  AND (density IS NULL OR {kind("density")} IN ('integer', 'float'))
  AND (metro IS NULL OR {kind("metro")} = 'boolean')"""

_LINES_CTE = f"""
WITH lines AS (
    SELECT *, {_fields("line")} AS fields,
           CASE WHEN coalesce(trim(line, ' '), '') = '' THEN 'blank'
                WHEN NOT regexp_full_match(line || ',', '(?:{_FIELD_PATTERN},)*') THEN 'open_quote'
                WHEN len(fields) > 9 THEN 'long_row'
                WHEN len(fields) < 9 THEN 'short'
                ELSE 'ok' END AS status
    FROM county_lines
)"""

SPLIT_LINES = f"""{_LINES_CTE}
SELECT line_id, status, {_TEXT_COLUMNS}
FROM (SELECT *, if(status IN ('ok', 'short'), fields, NULL) AS cells FROM lines WHERE status <> 'blank')"""

DAILY_LINE_COUNTS = f"""{_LINES_CTE}
SELECT received_at::DATE AS received_on, status, count(DISTINCT line_id) AS n_lines,
       count(*) - count(DISTINCT line_id) AS n_redelivered
FROM lines GROUP BY ALL"""
