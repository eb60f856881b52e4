"""DuckDB reference queries that the tests compare with the lake plans that do not parse files."""

_DATA_FILES_CTE = r"""
WITH files AS (
    SELECT *, string_split(object_key, '/') AS segments, segments[1] AS table_name, segments[2:-2] AS folders,
           octet_length(body) AS n_bytes
    FROM lake_objects
    WHERE regexp_matches(object_key, '/.*\.(csv|csv\.gz|parquet)$') AND NOT regexp_matches(object_key, '(^|/)[_.]')
)"""

PARTITION_FOLDERS = f"""{_DATA_FILES_CTE}, partitions AS (
    SELECT table_name, folders, count(*) AS n_files, sum(n_bytes)::BIGINT AS n_bytes, max(modified_at) AS last_modified
    FROM files GROUP BY ALL
), levels AS (
    SELECT *, unnest(folders) AS folder, unnest(range(len(folders)))::INT AS depth FROM partitions
)
SELECT table_name, array_to_string(folders, '/') AS partition_spec, depth, split_part(folder, '=', 1) AS partition_name,
       if(contains(folder, '='), url_decode(nullif(folder[instr(folder, '=') + 1:], '__HIVE_DEFAULT_PARTITION__')),
          NULL) AS partition_value,
       n_files, n_bytes, last_modified
FROM levels"""

MISLABELLED_FILES = f"""{_DATA_FILES_CTE}
SELECT object_key, table_name,
       CASE WHEN object_key LIKE '%.csv' THEN 'text' WHEN object_key LIKE '%.gz' THEN 'gzip'
            ELSE 'parquet' END AS claimed,
       CASE WHEN n_bytes = 0 THEN 'empty'
            WHEN body[1:4] = 'PAR1' AND n_bytes >= 12 AND body[-4:] = 'PAR1' THEN 'parquet'
            WHEN body[1:4] = 'PAR1' THEN 'cut_parquet'
            WHEN hex(body[1:2]) = '1F8B' THEN 'gzip'
            WHEN regexp_matches(hex(body), '^(..)*00') THEN 'binary'
            ELSE 'text' END AS found,
       n_bytes
FROM files WHERE claimed <> found"""
