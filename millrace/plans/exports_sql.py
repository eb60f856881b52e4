"""DuckDB reference queries that the tests compare with the export plans."""


def _little_endian_hex(number_expr: str) -> str:
    return f"array_to_string(list_reverse(regexp_extract_all(hex({number_expr}::BIT::BLOB), '..')), '')"


def _int64_hex(column: str) -> str:
    return _little_endian_hex(f"coalesce({column}, 0)::BIGINT")


def _float64_hex(column: str) -> str:
    return f"if(isnan({column}::DOUBLE) IS NOT FALSE, '000000000000F87F', {_little_endian_hex(f'{column}::DOUBLE')})"


def _text(column: str, width: str) -> str:
    return f"rpad(hex(coalesce({column}, '')), (2 * {width})::INT, '0')"


PACKED_RECORDS = f"""
SELECT measure_id, concat(
    {_int64_hex("measure_id")},
    {_text("state", "greatest(max(strlen(state)) OVER (), 1)")},
    {_text("county", "greatest(max(strlen(county)) OVER (), 1)")},
    {_int64_hex("census_year")}, {_float64_hex("population")}, {_int64_hex("balance")},
    {_float64_hex("area")}, {_float64_hex("water_share")}, if(metro, '01', '00')) AS record_hex
FROM county_measures"""

_VALIDATION_CTE = """
WITH checked AS (
    SELECT *, CASE WHEN strlen(state) > 2 THEN 'state' WHEN strlen(county) > 20 THEN 'county'
                   WHEN census_year IS NULL THEN 'census_year' WHEN balance IS NULL THEN 'balance'
                   WHEN metro IS NULL THEN 'metro' END AS bad_field
    FROM county_measures
)"""

RECORDS_IN_DECLARED_LAYOUT = f"""{_VALIDATION_CTE}
SELECT measure_id, if(bad_field IS NULL, concat(
    {_int64_hex("measure_id")}, {_text("state", "2")}, {_text("county", "20")}, {_int64_hex("census_year")},
    {_int64_hex("balance")}, {_float64_hex("area")}, if(metro, '01', '00')), NULL) AS record_hex, bad_field
FROM checked"""

MONTHLY_ARCHIVE_TOTALS = f"""{_VALIDATION_CTE}
SELECT strftime(recorded_at, '%Y-%m') AS record_month, count(bad_field) AS n_refused,
       count(*) - n_refused AS n_records, 55 * n_records AS raw_bytes,
       count(*) FILTER (bad_field IS NULL AND metro) AS n_metro,
       min(measure_id) FILTER (bad_field IS NULL) AS min_id, max(measure_id) FILTER (bad_field IS NULL) AS max_id
FROM checked GROUP BY record_month"""

_FIELD_KINDS = {
    "measure_id": "int64",
    "state": "text",
    "county": "text",
    "census_year": "int64",
    "population": "float64",
    "balance": "int64",
    "area": "float64",
    "water_share": "float64",
    "metro": "bool",
}
_FIELD_STATS = " UNION ALL ".join(
    f"""SELECT {position} AS place, '{name}' AS field_name, '{kind}' AS kind, count(*) AS n_rows,
               count(*) - count({name}) AS n_null, coalesce(sum(strlen({name}::VARCHAR)), 0) AS used,
               CASE kind WHEN 'text' THEN greatest(max(strlen({name}::VARCHAR)), 1)
                         WHEN 'bool' THEN 1 ELSE 8 END AS width
        FROM county_measures"""
    for position, (name, kind) in enumerate(_FIELD_KINDS.items())
)

RECORD_FIELDS = f"""
SELECT field_name, kind, width::INT AS width, (sum(width) OVER (ORDER BY place) - width)::INT AS byte_offset, n_null,
       if(kind = 'text', width * n_rows - used, 0)::BIGINT AS padding_bytes
FROM ({_FIELD_STATS})"""

RECORD_ROUND_TRIP_MEASURES = """
SELECT measure_id, rtrim(coalesce(state, ''), chr(0)) AS state, rtrim(coalesce(county, ''), chr(0)) AS county,
       coalesce(census_year, 0)::BIGINT AS census_year, coalesce(population::DOUBLE, 'NaN') AS population,
       coalesce(balance, 0) AS balance, coalesce(area, 'NaN') AS area,
       coalesce(water_share::DOUBLE, 'NaN') AS water_share, coalesce(metro, false) AS metro
FROM county_measures"""

CSV_ROUND_TRIP_MEASURES = """
SELECT * REPLACE (nullif(state, '') AS state, nullif(county, '') AS county, nullif(note, '') AS note)
FROM county_measures"""
