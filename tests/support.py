"""Helpers for building small inputs and comparing results."""

import io
import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def _normalize_value(value, digits):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.{digits}g}")
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(_normalize_value(element, digits) for element in value)
        if isinstance(value, list | tuple)
        else value
    )


def assert_same_rows(actual, expected, digits=17):
    """Assert rows are equal as multisets, comparing doubles to ``digits`` significant digits (exact by default)."""
    row_sets = [
        result.collect() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    ]
    actual_counts, expected_counts = (
        Counter(_normalize_value(row, digits) for row in rows) for rows in row_sets
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        unexpected or missing
    ), f"{len(unexpected)} unexpected: {unexpected[:3]}\n{len(missing)} lacking: {missing[:3]}"


def assert_equals_sql(actual_df: DataFrame, query: str, data_dir: Path):
    """Assert the schema and rows match ``query`` run in an in-memory DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for file in data_dir.glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        expected = pa.table(connection.sql(query))
    assert (
        actual_df.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    assert_same_rows(actual_df, expected.to_pylist())


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def parquet_bytes(**columns) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def corrupt_first_page(parquet: bytes) -> bytes:
    """Return a copy of the Parquet file with its first page corrupted and its footer intact."""
    return parquet[:4] + b"\xff" * 24 + parquet[28:]


def write_tree(root: Path, files: dict[str, bytes]) -> str:
    for key, body in files.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(body)
    return str(root)


def read_tree(root: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }
