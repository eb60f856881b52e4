"""What an object key such as ``permits/year=2024/month=01/a.csv`` says about a file in a lake."""

import re

from millrace.functions.sql import literal

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def is_hidden(key: str) -> str:
    """Check whether any path segment starts with ``_`` or ``.`` (marker files, checksums and temporary output)."""
    return f"({key} RLIKE '(?:^|/)[_.]')"


def format_from_extension(key: str) -> str:
    """Infer the format from the file extension: ``text``, ``gzip`` or ``parquet``, or null if unrecognized."""
    return f"""CASE
        WHEN endswith({key}, '.csv') THEN 'text'
        WHEN endswith({key}, '.csv.gz') THEN 'gzip'
        WHEN endswith({key}, '.parquet') THEN 'parquet' END"""


def key_of_scanned_file(table_location: str, uri: str = "_metadata.file_path") -> str:
    """Derive the object key of a row's source file when scanning the fully qualified ``table_location``."""
    depth = len(re.findall(r"/+", table_location))
    path = f"url_decode(replace({uri}, '+', '%2B'))"
    return f"regexp_replace({path}, '^(?:[^/]*/+){{{depth}}}', '')"


def table_name(key: str) -> str:
    return f"substring_index({key}, '/', 1)"


def partition_spec(key: str) -> str:
    """Extract the raw partition path between the table and the file name, or an empty string if there is none."""
    return f"regexp_extract({key}, '(?s)/(.*)/', 1)"


def partition_folders(spec: str) -> str:
    return f"IF({spec} = '', array(), split({spec}, '/'))"


def partition_name(segment: str) -> str:
    return f"substring_index({segment}, '=', 1)"


def partition_value(segment: str) -> str:
    """Extract the value after the first ``=``, decoding ``%XX`` as UTF-8 and preserving ``+`` and any other ``%``."""
    raw_value = f"substr({segment}, instr({segment}, '=') + 1)"
    escaped = f"replace(regexp_replace({raw_value}, '%(?![0-9A-Fa-f]{{2}})', '%25'), '+', '%2B')"
    return f"IF(contains({segment}, '=') AND {raw_value} <> {literal(NULL_PARTITION)}, url_decode({escaped}), NULL)"


def partition_values(spec: str) -> str:
    return (
        f"transform({partition_folders(spec)}, _folder -> {partition_value('_folder')})"
    )
