"""Record archives: a folder of ``part-*.bin.gz`` files with the layout beside them in ``_layout.json``.

Decompressed, a part is whole records back to back. Each task streams its rows into one part, which it writes under a
temporary name and renames when it is whole, so a failed or repeated attempt adds nothing.
"""

import gzip
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from millrace.frames import replace_columns
from millrace.functions import keys
from millrace.functions.compression import decompress_blocks
from millrace.functions.sql import identifier
from millrace.records import codec
from millrace.records.layout import SPARK_TYPES, Layout, infer_layout
from millrace.records.packing import validated_values_expr
from millrace.sinks.publishing import publishing
from millrace.sinks.tables import MAX_GZIP_LEVEL
from millrace.storage import Location, TaskFileSystem, get_input_locations

_LAYOUT_FILE = "_layout.json"
_PART_SUFFIX = ".bin.gz"


def write_archive(
    table: DataFrame,
    target: str,
    layout: Layout | None = None,
    *,
    level: int = MAX_GZIP_LEVEL,
    inputs: Iterable[str] = (),
) -> Layout:
    """Overwrite ``target`` with an archive of ``table``. The records and their layout are published together."""
    spark = table.sparkSession
    layout = layout or infer_layout(table)
    empty_part = _gzip(b"", level)
    with publishing(
        spark, target, [*inputs, *get_input_locations(table)]
    ) as staging_dir:
        if not _write_parts(table, staging_dir, layout, level):
            Location(spark, f"{staging_dir}/{_part_name(0)}").write(empty_part)
        init_archive(spark, staging_dir, layout)
    return layout


def init_archive(spark: SparkSession, target: str, layout: Layout) -> None:
    """Initialize ``target`` for :func:`append_batch`. Raise ``ValueError`` if it already has a different layout."""
    layout_file = Location(spark, f"{target}/{_LAYOUT_FILE}")
    if not layout_file.exists():
        layout_file.write(layout.to_json().encode())
    elif read_layout(spark, target) != layout:
        raise ValueError(f"The archive at {target} has another layout")


def append_batch(
    table: DataFrame,
    target: str,
    folder_by: str,
    batch_id: int,
    *,
    level: int = MAX_GZIP_LEVEL,
) -> None:
    """Append rows under ``<folder_by>=<value>/batch=<batch_id>``.

    Each batch directory is committed atomically. Existing ones are skipped, so replaying a batch is idempotent.
    """
    spark = table.sparkSession
    archive = Location(spark, target)
    layout = read_layout(spark, target)
    with archive.draft_folder("batch") as staging_dir:
        for value in _write_parts(
            table.sortWithinPartitions(folder_by), staging_dir, layout, level, folder_by
        ):
            partition_dir = (
                f"{archive.uri}/{folder_by}={_escape_partition_value(value)}"
            )
            if not Location(spark, f"{partition_dir}/batch={batch_id}").exists():
                Location(spark, partition_dir).make_folder()
                archive.rename(
                    f"{staging_dir}/{folder_by}={_escape_partition_value(value)}",
                    f"{partition_dir}/batch={batch_id}",
                )


def read_layout(spark: SparkSession, location: str) -> Layout:
    return Layout.from_json(
        Location(spark, f"{location}/{_LAYOUT_FILE}").read().decode()
    )


def read_archive(
    spark: SparkSession,
    location: str,
    fields: Sequence[str] | None = None,
    *,
    with_record: bool = False,
    folder_by: str | None = None,
) -> DataFrame:
    """Decode ``fields`` (all by default) using the archive's stored layout, optionally including the raw ``record``."""
    layout = read_layout(spark, location)
    field_kinds = {field.name: field.kind for field in layout.fields}
    fields = list(field_kinds if fields is None else fields)
    text_fields = [name for name in fields if field_kinds[name] == "text"]
    partition_ddl = [f"{identifier(folder_by)} string"] if folder_by else []
    field_ddl = [
        f"{identifier(name)} {'binary' if name in text_fields else SPARK_TYPES[field_kinds[name]]}"
        for name in fields
    ]
    files_df = spark.read.load(
        location,
        "binaryFile",
        pathGlobFilter=f"*{_PART_SUFFIX}",
        recursiveFileLookup=True,
    )
    partition_expr = (
        keys.partition_value("split_part(path, '/', -3)")
        if folder_by
        else "string(NULL)"
    )
    parts_df = files_df.selectExpr("path", f"{partition_expr} AS folder")
    decoded_df = parts_df.mapInArrow(
        partial(
            _decode_parts, TaskFileSystem(spark), layout, fields, with_record, folder_by
        ),
        ", ".join(field_ddl + ["record binary"] * with_record + partition_ddl),
    )
    return replace_columns(
        decoded_df,
        {name: f"make_valid_utf8(string({identifier(name)}))" for name in text_fields},
    )


def _write_parts(
    table: DataFrame,
    root: str,
    layout: Layout,
    level: int,
    folder_by: str | None = None,
) -> list[str | None]:
    """Write one part file per task and ``folder_by`` value, and return the distinct values.

    Rows must already be sorted by ``folder_by`` within each Spark partition.
    """
    store = TaskFileSystem(table.sparkSession)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = _part_name(TaskContext.get().partitionId())
        for value, runs in groupby(
            _encode_partition_runs(layout, batches), itemgetter(0)
        ):
            output_dir = (
                f"{root}/{folder_by}={_escape_partition_value(value)}"
                if folder_by
                else root
            )
            with store.replacing(f"{output_dir}/{file_name}") as part_file:
                for _, records in runs:
                    part_file.write(_gzip(records, level))
            yield pa.record_batch({"folder": pa.array([value], pa.string())})

    partition_expr = (
        f"string({identifier(folder_by) if folder_by else 'NULL'}) AS folder"
    )
    written_df = table.selectExpr(
        validated_values_expr(layout), partition_expr
    ).mapInArrow(write_partition, "folder string")
    return [row.folder for row in written_df.distinct().collect()]


def _encode_partition_runs(
    layout: Layout, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[str | None, bytes]]:
    for block in codec.iter_blocks(batches, layout):
        records = codec.encode(block["_values"], layout)
        runs = pc.run_end_encode(block["folder"])
        run_ends = runs.run_ends.to_pylist()
        for value, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
            yield value, records[start:end].tobytes()


def _part_name(partition_id: int) -> str:
    return f"part-{partition_id:05d}{_PART_SUFFIX}"


def _escape_partition_value(value: str | None) -> str:
    return keys.NULL_PARTITION if value is None else quote(value, safe="")


def _gzip(data: bytes, level: int) -> bytes:
    return gzip.compress(data, level, mtime=0)


def _decode_parts(
    store: TaskFileSystem,
    layout: Layout,
    fields: Sequence[str],
    with_record: bool,
    folder_by: str | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fields_with_offsets = {
        field.name: (field, offset) for field, offset in layout.with_offsets()
    }
    block_bytes = codec.records_per_block(layout) * layout.record_bytes
    for part in (part for batch in batches for part in batch.to_pylist()):
        with store.open(part["path"]) as part_file:
            for block in decompress_blocks(part_file, block_bytes):
                records = codec.as_matrix(block, layout)
                columns = {
                    name: codec.decode_field(records, *fields_with_offsets[name])
                    for name in fields
                }
                if with_record:
                    columns["record"] = codec.as_binary(records)
                if folder_by:
                    columns[folder_by] = pa.repeat(
                        pa.scalar(part["folder"], pa.string()), len(records)
                    )
                yield pa.record_batch(columns)
