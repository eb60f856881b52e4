"""DuckDB reference queries that the tests compare with the plans in :mod:`millrace.plans.cells`."""

from millrace.functions.cells import MISSING_TOKENS

MISSING_TOKENS_SQL = repr(["", *MISSING_TOKENS])

_NUMERIC_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def value(cell: str) -> str:
    return f"CASE WHEN NOT list_contains({MISSING_TOKENS_SQL}, {cell}) THEN {cell} END"


def kind(cell: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({cell}, ' *[+-]?[0-9]+ *')
            THEN if(try_cast({cell} AS BIGINT) IS NULL, 'text', 'integer')
        WHEN regexp_full_match({cell}, {_NUMERIC_PATTERN}) AND isfinite(try_cast({cell} AS DOUBLE)) THEN 'float'
        WHEN strlen({cell}) > length({cell}) THEN 'text'
        WHEN regexp_full_match(lower({cell}), '[+-]?inf(inity)?') THEN 'float'
        WHEN lower({cell}) IN ('true', 'false') THEN 'boolean'
        ELSE 'text' END"""


def _inferred_type_expr(is_value: str) -> str:
    return f"""CASE
        WHEN bool_and(kind = 'integer') FILTER ({is_value}) THEN 'bigint'
        WHEN bool_and(kind IN ('integer', 'float')) FILTER ({is_value}) THEN 'double'
        WHEN bool_and(kind = 'boolean') FILTER ({is_value}) THEN 'boolean'
        ELSE 'string' END"""


_COLUMN_NAMES = "state county code population density metro as_of budget households parcel_ref coastal spare note".split()

# Unpivot to one row per cell. A column with no cells still gets one row, with a null row_id.
_CELLS_CTE = f"""
WITH written AS (
    SELECT row_id, unnest({_COLUMN_NAMES!r}) AS column_name, unnest([{", ".join(_COLUMN_NAMES)}]) AS cell FROM county_rows
), cells AS (
    SELECT *, {value("cell")} IS NOT NULL AS is_value, {kind("cell")} AS kind
    FROM (SELECT unnest({_COLUMN_NAMES!r}) AS column_name) LEFT JOIN written USING (column_name)
)"""

ROW_AND_COLUMN_COUNT = (
    "SELECT count(*) AS n_rows, 15::BIGINT AS n_cols FROM county_rows"
)

ROWS_WITH_MISSING_AS_NULL = f"SELECT row_id, {', '.join(f'{value(name)} AS {name}' for name in _COLUMN_NAMES)} FROM county_rows"

CUSTOM_TOKEN_EFFECTS = f"""{_CELLS_CTE}, checked AS (
    SELECT *, (is_value OR (column_name = 'state' AND cell = 'NA'))
              AND cell NOT IN ('-', '?', 'unknown', '-999') AS is_custom_value
    FROM cells
)
SELECT column_name,
       count(*) FILTER (is_value AND NOT is_custom_value) AS n_newly_missing,
       count(*) FILTER (is_custom_value AND NOT is_value) AS n_rescued,
       {_inferred_type_expr("is_value")} AS default_type,
       {_inferred_type_expr("is_custom_value")} AS custom_type
FROM checked GROUP BY column_name"""

INFERRED_COLUMN_TYPES = f"""{_CELLS_CTE}
SELECT column_name, {_inferred_type_expr("is_value")} AS inferred_type,
       count(*) FILTER (is_value) AS n_values,
       count(row_id) FILTER (NOT is_value) AS n_null,
       if(inferred_type IN ('bigint', 'double'), min(try_cast(cell AS DOUBLE)) FILTER (is_value), NULL) AS min_value,
       if(inferred_type IN ('bigint', 'double'), max(try_cast(cell AS DOUBLE)) FILTER (is_value), NULL) AS max_value,
       if(inferred_type = 'boolean', count(*) FILTER (lower(cell) = 'true'), NULL) AS n_true
FROM cells GROUP BY column_name"""

ROWS_WITH_DECLARED_TYPES = f"""
WITH converted AS (
    SELECT *,
           if(regexp_full_match(as_of, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND as_of >= '0001',
              try_cast(as_of AS DATE), NULL) AS day,
           if({kind("budget")} IN ('integer', 'float'), try_cast(budget AS DECIMAL(14, 2)), NULL) AS money,
           if(regexp_full_match(parcel_ref, ' *[+-]?[0-9]{{1,20}} *'),
              try_cast(parcel_ref AS DECIMAL(20, 0)), NULL) AS parcel
    FROM ({ROWS_WITH_MISSING_AS_NULL})
), checked AS (
    SELECT *, CASE WHEN as_of IS NOT NULL AND day IS NULL THEN 'as_of'
                   WHEN budget IS NOT NULL AND money IS NULL THEN 'budget'
                   WHEN parcel_ref IS NOT NULL AND parcel IS NULL THEN 'parcel_ref' END AS bad_column
    FROM converted
)
SELECT row_id, if(bad_column IS NULL, code, NULL) AS code, if(bad_column IS NULL, day, NULL) AS as_of,
       if(bad_column IS NULL, money, NULL) AS budget, if(bad_column IS NULL, parcel, NULL) AS parcel_ref, bad_column
FROM checked"""

CELL_PROFILES = f"""{_CELLS_CTE}
SELECT column_name,
       count(row_id) FILTER (NOT is_value) AS n_missing,
       count(*) FILTER (is_value AND kind = 'integer') AS n_integer,
       count(*) FILTER (is_value AND kind = 'float') AS n_float,
       count(*) FILTER (is_value AND kind = 'boolean') AS n_boolean,
       count(*) FILTER (is_value AND kind = 'text') AS n_text,
       count(DISTINCT cell) FILTER (is_value) AS n_distinct,
       count(*) FILTER (is_value AND cell <> trim(cell, ' ')) AS n_padded,
       max(strlen(cell)) FILTER (is_value) AS max_bytes
FROM cells GROUP BY column_name"""

MISSING_TOKEN_COUNTS = f"""{_CELLS_CTE}
SELECT column_name, cell AS spelling, NOT is_value AS is_missing, count(*) AS n_cells
FROM cells
WHERE strlen(cell) = length(cell) AND list_contains({MISSING_TOKENS_SQL.lower()}, lower(trim(cell, ' ')))
GROUP BY ALL"""

TOP_NON_NUMERIC_VALUES = f"""{_CELLS_CTE}, blockers AS (
    SELECT * FROM cells WHERE is_value
    QUALIFY avg((kind IN ('integer', 'float'))::INT) OVER (PARTITION BY column_name) > 0.5
            AND kind IN ('boolean', 'text')
)
SELECT column_name, cell AS cell_value, count(*) AS n_cells,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell))::INT AS place,
       min(row_id) AS first_row_id
FROM blockers GROUP BY column_name, cell QUALIFY place <= 10"""
