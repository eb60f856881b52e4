"""Small DataFrame helpers shared by every job."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.functions.sql import identifier

_BATCH_BYTES = 16 << 20
_CONCURRENT_JOBS = 8


def with_column_evaluated_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    During predicate pushdown, Catalyst inlines a projected expression into every filter it pushes below the
    projection. It does not inline generator output, hence the single-element ``explode``.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {identifier(name)}")


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace the named columns with SQL expressions, preserving column order."""
    return df.selectExpr(
        *(
            f"{expressions.get(name, identifier(name))} AS {identifier(name)}"
            for name in df.columns
        )
    )


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_objects(
    df: DataFrame,
    func: Callable[..., tuple],
    input_cols: Sequence[str],
    output_ddl: str,
    *,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in ``output_ddl`` by calling ``func`` on the ``input_cols`` of each stored object.

    Intended for per-file operations with no built-in Spark expression, such as opening or decompressing a file.
    """
    return flat_map_objects(
        df, lambda *args: [func(*args)], input_cols, output_ddl, drop=drop
    )


def flat_map_objects(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    output_ddl: str,
    *,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`map_objects`, but emit one row for each tuple that ``func`` yields.

    Results are emitted in Arrow batches of bounded size, regardless of the total output size.
    """
    added_schema = StructType.fromDDL(output_ddl)
    passthrough = [
        field for field in df.schema if field.name not in {*drop, *added_schema.names}
    ]
    schema = StructType(passthrough + added_schema.fields)
    added_types = to_arrow_schema(added_schema).types

    def build_output_batch(
        batch: pa.RecordBatch, results: list[tuple]
    ) -> pa.RecordBatch:
        rows, *columns = (
            pa.array(values, dtype)
            for values, dtype in zip(zip(*results), [pa.int32(), *added_types])
        )
        return pa.record_batch(
            [batch[field.name].take(rows) for field in passthrough] + columns,
            names=schema.names,
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, buffered_bytes = [], 0
            for row_index, args in enumerate(
                zip(*(batch[name] for name in input_cols))
            ):
                for result in func(*(arg.as_py() for arg in args)):
                    results.append((row_index, *result))
                    buffered_bytes += sum(
                        len(value) for value in result if isinstance(value, bytes)
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield build_output_batch(batch, results)
                        results, buffered_bytes = [], 0
            if results:
                yield build_output_batch(batch, results)

    return df.mapInArrow(process_partition, schema)


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
