"""Split large CSV objects into chunks on record boundaries, allowing for line breaks in quoted fields.

Each chunk is a row with an index (``piece``) and a ``body``. Indexes increase from 0 and may have gaps. A small object
is a single chunk with a null ``_file``. Chunks of larger objects contain only data records, and each carries the
file-level metadata in ``_file``. An object whose fault is ``bad_gzip`` or ``open_quote`` produces one empty chunk.

Whether a line starts inside quotes depends on every byte before it, which is why Spark reads such a file in one task.
Here each byte range of a listed file is scanned independently for both initial quote states. A window over the results,
one row per range, then resolves the actual state. Only offsets are shuffled, never content.
"""

import gzip
import io
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    greatest,
    lag,
    last,
    lead,
    lit,
    when,
)

from millrace.frames import map_objects
from millrace.functions.compression import GZIP_ERRORS, decompress_blocks
from millrace.sources import csv_lines
from millrace.sources.csv_lines import SCAN_TYPE, HeaderInfo
from millrace.sources.objects import repartition_reads, open_objects
from millrace.storage import Location, TaskFileSystem, materialize, scratch_folder

FILE_TYPE = """struct<first_bytes: binary, first_record: string, starts_blank: boolean,
    fault: string, most_fields: int, bad_utf8: boolean>"""
CHUNK_COLUMNS = f"piece int, body binary, _file {FILE_TYPE}"

_BUFFER_BYTES = 64 << 10


def stream_pieces(
    piece_bytes: int, file: pa.NativeFile, gzipped: bool
) -> Iterator[tuple]:
    """Yield ``CHUNK_COLUMNS`` rows for an open object, using bounded memory regardless of its decompressed size.

    A multi-chunk object is decompressed twice, because it must be fully validated before any chunk is emitted.
    """
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if gzipped
        else io.BufferedReader(file, _BUFFER_BYTES)
    )
    try:
        body = stream.read(piece_bytes + 1)
        validation = (
            _validate_file(stream, piece_bytes) if len(body) > piece_bytes else None
        )
    except GZIP_ERRORS:
        yield 0, None, (*HeaderInfo(b""), "bad_gzip", 0, False)
        return
    if validation is None:
        yield 0, body, None
    elif validation[0] is not None:
        yield 0, None, (*csv_lines.seek_text_start(stream), *validation)
    else:
        file_metadata = (*csv_lines.skip_header(stream), *validation)
        blocks = csv_lines.iter_record_blocks(stream, piece_bytes)
        yield from (
            (index, block, file_metadata)
            for index, block in enumerate(chain([next(blocks, None)], blocks))
        )


def read_file_chunks(files: DataFrame, gzipped: str, piece_bytes: int) -> DataFrame:
    """Read listed files as chunks, splitting each across tasks. Returns the listing columns plus ``CHUNK_COLUMNS``."""
    task_fs = TaskFileSystem(files.sparkSession)
    uncompressed, total_bytes = _prepare_uncompressed_sources(files, gzipped)
    range_scans = map_objects(
        repartition_reads(_split_byte_ranges(uncompressed, piece_bytes), total_bytes),
        partial(_probe_range, task_fs, piece_bytes),
        ["source", "size", "piece"],
        f"first_line bigint, if_outside {SCAN_TYPE}, if_inside {SCAN_TYPE}, bad_utf8 boolean",
    )
    chunks = repartition_reads(
        materialize(_resolve_record_boundaries(range_scans).join(files, "path")),
        total_bytes,
    )
    inputs = ["source", "start", "stop", "fault", "most_fields", "bad_utf8"]
    return map_objects(
        chunks,
        partial(_read_chunk, task_fs),
        inputs,
        f"body binary, _file {FILE_TYPE}",
        drop=inputs,
    )


def _validate_file(stream: BinaryIO, block_bytes: int) -> tuple[str | None, int, bool]:
    """Scan a whole file and return its ``fault``, ``most_fields`` (maximum fields per record) and ``bad_utf8``."""
    csv_lines.seek_text_start(stream)
    in_quotes = False
    max_commas = 0
    pending_commas = 0
    bad_utf8 = False
    for lines in csv_lines.iter_line_blocks(stream, block_bytes):
        scan = csv_lines.scan_lines(lines, in_quotes)
        max_commas = max(max_commas, scan.widest, pending_commas + scan.head)
        pending_commas = pending_commas + scan.head if scan.skip is None else scan.tail
        in_quotes = scan.ends_inside
        bad_utf8 = bad_utf8 or not csv_lines.is_utf8(lines)
    return "open_quote" if in_quotes else None, max_commas + 1, bad_utf8


def _prepare_uncompressed_sources(
    files: DataFrame, gzipped: str
) -> tuple[DataFrame, int]:
    """Return an uncompressed source for each file, and their total size in bytes.

    Gzip is not splittable, so gzipped files are first decompressed to scratch space.
    """
    flagged = files.selectExpr("path", "n_bytes AS size", f"{gzipped} AS gzipped")
    plain_bytes, compressed_bytes = flagged.selectExpr(
        "sum(IF(gzipped, 0, size))", "sum(IF(gzipped, size, 0))"
    ).first()
    plain_files = flagged.filter("NOT gzipped").selectExpr(
        "path", "path AS source", "size", "string(NULL) AS fault"
    )
    if not compressed_bytes:
        return plain_files, plain_bytes
    spark = files.sparkSession
    decompress = partial(
        _decompress_to_scratch,
        TaskFileSystem(spark),
        Location(spark, scratch_folder(spark, "inflated")).uri,
    )
    paths = repartition_reads(
        flagged.filter("gzipped").select("path"), compressed_bytes
    )
    decompressed = materialize(
        open_objects(
            paths, decompress, ["path"], "source string, size bigint, fault string"
        )
    )
    return (
        plain_files.union(decompressed),
        plain_bytes + decompressed.agg(F.sum("size")).first()[0],
    )


def _split_byte_ranges(sources: DataFrame, piece_bytes: int) -> DataFrame:
    """Generate one indexed row per byte range, exploding in two steps to keep arrays small for large files."""
    last_index = f"int(greatest(size - 1, 0) DIV {piece_bytes})"
    groups = sources.selectExpr(
        "*", f"explode(sequence(0, {last_index}, 1024)) AS first"
    )
    return groups.selectExpr(
        "*", f"explode(sequence(first, least(first + 1023, {last_index}))) AS piece"
    ).drop("first")


def _resolve_record_boundaries(range_scans: DataFrame) -> DataFrame:
    """Propagate the quote state across each file's ranges and keep the ranges in which a record starts.

    A range either resets the state to a fixed value, preserves it, or flips it. The state after a range is therefore
    the value of the last reset, inverted once for each flip since. For a record that spans ranges, the comma count is
    the ``tail`` of its first range plus the ``head`` of each following range up to the next chunk.
    """
    range_window = Window.partitionBy("path").orderBy("piece")
    file_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    odd_flips = (
        expr("count_if(if_outside.ends_inside AND NOT if_inside.ends_inside)").over(
            range_window
        )
        % 2
        == 1
    )
    base_state = expr(
        "IF(if_outside.ends_inside = if_inside.ends_inside, if_outside.ends_inside <> odd_flips, NULL)"
    )
    ends_inside = coalesce(
        last(base_state, ignorenulls=True).over(range_window), lit(False)
    ) != col("odd_flips")
    continuation_commas = col("later_heads") - lead("later_heads", default=0).over(
        range_window
    )
    return (
        range_scans.withColumn("odd_flips", odd_flips)
        .withColumn("ends_inside", ends_inside)
        .withColumn(
            "starts_inside", lag("ends_inside", default=False).over(range_window)
        )
        .withColumn("found", expr("IF(starts_inside, if_inside, if_outside)"))
        .withColumns(
            {
                "fault": coalesce(
                    "fault", when(last("ends_inside").over(file_window), "open_quote")
                ),
                "bad_utf8": bool_or("bad_utf8").over(file_window),
                "later_heads": F.sum("found.head").over(file_window)
                - F.sum("found.head").over(range_window),
                "start": expr("first_line + found.skip"),
            }
        )
        .filter("start IS NOT NULL AND (fault IS NULL OR piece = 0)")
        .withColumn("stop", coalesce(lead("start").over(range_window), "size"))
        .withColumn(
            "n_commas",
            greatest("found.widest", col("found.tail") + continuation_commas),
        )
        .withColumn("most_fields", F.max("n_commas").over(file_window) + 1)
        .select(
            "path",
            "piece",
            "source",
            "start",
            "stop",
            "fault",
            "most_fields",
            "bad_utf8",
        )
    )


def _decompress_to_scratch(
    files: TaskFileSystem, scratch: str, file: pa.NativeFile, path: str
) -> tuple[str, int, str | None]:
    output_uri = f"{scratch}/{uuid.uuid4().hex}.csv"
    try:
        with files.replacing(output_uri) as stream:
            return (
                output_uri,
                sum(stream.write(block) for block in decompress_blocks(file)),
                None,
            )
    except GZIP_ERRORS:
        return path, 0, "bad_gzip"


def _probe_range(
    files: TaskFileSystem, piece_bytes: int, source: str, size: int, piece: int
) -> tuple:
    """Scan the lines that start in a byte range for both initial states: outside quotes and inside quotes."""
    offset = piece * piece_bytes
    limit = min((piece + 1) * piece_bytes, size)
    with io.BufferedReader(files.open(source), _BUFFER_BYTES) as stream:
        stream.seek(max(offset - 1, 0))
        start = offset - 1 + len(stream.readline(piece_bytes + 1)) if offset else 0
        lines = (
            stream.read(limit - start - 1) + stream.readline() if start < limit else b""
        )
    unquoted_scan = csv_lines.scan_lines(
        lines if piece else lines.removeprefix(csv_lines.BOM), inside=False
    )
    if piece and not lines:
        unquoted_scan = unquoted_scan._replace(skip=None)
    return (
        start,
        unquoted_scan,
        csv_lines.scan_lines(lines, inside=True),
        not csv_lines.is_utf8(lines),
    )


def _read_chunk(
    files: TaskFileSystem,
    source: str,
    start: int,
    stop: int,
    fault: str | None,
    most_fields: int,
    bad_utf8: bool,
) -> tuple[bytes | None, tuple]:
    body, header_info = None, HeaderInfo(b"")
    with io.BufferedReader(files.open(source), _BUFFER_BYTES) as stream:
        if fault == "open_quote":
            header_info = csv_lines.seek_text_start(stream)
        elif fault is None:
            header_info = csv_lines.skip_header(stream)
            start = stream.seek(max(start, stream.tell()))
            body = stream.read(max(stop - start, 0))
    return body, (*header_info, fault, most_fields, bad_utf8)
