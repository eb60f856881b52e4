"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

All numbers are little-endian. ``part-N.records`` holds one frame per document, sorted by ``doc_id``::

    uint64 length | uint32 masked CRC-32 of the length | payload | uint32 masked CRC-32 of the payload

The payload is the int64 ``doc_id`` followed by the token ids, as uint16 if the vocabulary fits and uint32 otherwise.
``part-N.index`` holds three int64 values per record: its ``doc_id``, and its byte and token offsets within the file.
"""

import io
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from struct import calcsize, pack, unpack_from
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit, octet_length, xxhash64

from millrace.llm.arrays import slice_text_batches
from millrace.llm.shards import (
    IdRanges,
    prepare_export,
    read_manifest,
    repartition_manifest,
    write_shards,
)
from millrace.llm.tables import checkpoint_to_parquet
from millrace.llm.tokenizing import TextEncoder
from millrace.storage import Location, TaskFileSystem

_MANIFEST_SCHEMA = "name string, id_bytes int, n_records long, n_tokens long"
_SEQUENCES_SCHEMA = "doc_id long, start long, ids binary"

_LENGTH = "<Q"
_CHECKSUM = "<I"
_DOC_ID = "<q"
_INDEX_ENTRY = "<qqq"
# Standard CRC masking constant. Masking keeps the checksum reliable for data that itself contains CRCs.
_MASK_DELTA = 0xA282EAD8

_SLICE_BYTES = 2 << 20
_INDEX_ENTRIES_PER_READ = 1 << 16


def write_token_records(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    *,
    end_id: int,
    shard_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and write the records. Returns the manifest, one row per shard.

    Each shard covers a ``doc_id`` range with about ``shard_bytes`` of text. Raises ``FileExistsError`` if ``folder``
    already holds an export.

    Every row becomes a record, so documents repeated by a data mix are written once per occurrence; rows sharing an id
    are sorted by text. Rows with a null id are dropped. A null or empty text produces just ``end_id``, and long texts
    are never split across records. Other columns are ignored. Empty input produces an export with no shards.
    """
    spark = docs.sparkSession
    folder, fs = prepare_export(spark, folder), TaskFileSystem(spark)
    id_dtype = np.dtype("<u2" if max(encoder.n_ids - 1, end_id) < 1 << 16 else "<u4")
    end_token_bytes = np.array([end_id], id_dtype).tobytes()
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_shard(shard_id: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        slices = slice_text_batches(batches, _SLICE_BYTES)
        if (first_batch := next(slices, None)) is None:
            return
        name = f"part-{shard_id:05d}"
        n_records = 0
        n_tokens = 0
        offset = 0
        with fs.replacing(f"{folder}/{name}.records") as records_file, fs.replacing(
            f"{folder}/{name}.index"
        ) as index_file:
            for batch in chain([first_batch], slices):
                frames, entries = [], []
                for doc_id, ids in zip(
                    batch["doc_id"].to_pylist(),
                    broadcast_encoder.value.encode(batch["text"]),
                ):
                    entries.append(pack(_INDEX_ENTRY, doc_id, offset, n_tokens))
                    frames.append(
                        encode_frame(
                            pack(_DOC_ID, doc_id)
                            + ids.astype(id_dtype).tobytes()
                            + end_token_bytes
                        )
                    )
                    n_records, n_tokens, offset = (
                        n_records + 1,
                        n_tokens + len(ids) + 1,
                        offset + len(frames[-1]),
                    )
                records_file.write(b"".join(frames))
                index_file.write(b"".join(entries))
        yield {
            "name": name,
            "id_bytes": id_dtype.itemsize,
            "n_records": n_records,
            "n_tokens": n_tokens,
        }

    docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    ).filter("doc_id IS NOT NULL")
    sizes = checkpoint_to_parquet(
        docs.select(
            "doc_id", (octet_length("text") + calcsize(_INDEX_ENTRY)).alias("n_bytes")
        ),
        "sizes",
    )
    return write_shards(
        IdRanges.of(sizes, "doc_id", shard_bytes).sort(docs, "text"),
        folder,
        write_shard,
        _MANIFEST_SCHEMA,
    )


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export as ``doc_id``, ``start`` (the global token offset) and ``ids`` (packed as uint32).

    The read fails on a checksum mismatch, or if a file's record count differs from the manifest.
    """
    fs = TaskFileSystem(spark)

    def scan_shard(shard: dict) -> Iterator[tuple]:
        start = shard["start"]
        with io.BufferedReader(
            fs.open(f"{shard['path']}.records"), _SLICE_BYTES
        ) as stream:
            for _ in range(shard["n_records"]):
                doc_id, ids = _decode_payload(read_frame(stream), shard["id_bytes"])
                yield doc_id, start, ids
                start += len(ids)
            if stream.read(1):
                raise ValueError(
                    f"{shard['path']}.records goes on after its last record"
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batch_records(
            record
            for batch in batches
            for shard in batch.to_pylist()
            for record in scan_shard(shard)
        )

    return _list_shards(spark, folder).mapInArrow(read_partition, _SEQUENCES_SCHEMA)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's location as ``doc_id, start, path, offset, id_bytes``, without opening the record files."""
    fs = TaskFileSystem(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            with fs.open(f"{shard['path']}.index") as stream:
                while content := stream.read(
                    _INDEX_ENTRIES_PER_READ * calcsize(_INDEX_ENTRY)
                ):
                    doc_ids, offsets, starts = (
                        np.frombuffer(content, "<i8").reshape(-1, 3).T
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "start": starts + shard["start"],
                            "path": pa.repeat(f"{shard['path']}.records", len(doc_ids)),
                            "offset": offsets,
                            "id_bytes": np.full(
                                len(doc_ids), shard["id_bytes"], np.int32
                            ),
                        }
                    )

    return _list_shards(spark, folder).mapInArrow(
        read_partition,
        "doc_id long, start long, path string, offset long, id_bytes int",
    )


def fetch_records(entries: DataFrame) -> DataFrame:
    """Fetch the records for the given ``read_index`` rows, in input order, with one seek per record."""
    fs = TaskFileSystem(entries.sparkSession)

    def fetch_record(entry: dict) -> tuple:
        with io.BufferedReader(fs.open(entry["path"])) as stream:
            stream.seek(entry["offset"])
            doc_id, ids = _decode_payload(read_frame(stream), entry["id_bytes"])
        if doc_id != entry["doc_id"]:
            raise ValueError(f"The index of {entry['path']} does not match its records")
        return doc_id, entry["start"], ids

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batch_records(
            fetch_record(entry) for batch in batches for entry in batch.to_pylist()
        )

    return entries.mapInArrow(read_partition, _SEQUENCES_SCHEMA)


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read all records in a seeded random order. Only the index is sorted, so token ids never go through a shuffle."""
    return fetch_records(
        read_index(spark, folder).orderBy(xxhash64(lit(seed), "start"), "start")
    )


def encode_frame(payload: bytes) -> bytes:
    length = pack(_LENGTH, len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def read_frame(stream: BinaryIO) -> bytes:
    """Read the next frame and return its payload. The length prefix is verified against its checksum before use."""
    (length,) = unpack_from(_LENGTH, _read_checked(stream, calcsize(_LENGTH)))
    return _read_checked(stream, length)


def _read_checked(stream: BinaryIO, size: int) -> bytes:
    content = stream.read(size)
    if len(content) < size or stream.read(calcsize(_CHECKSUM)) != _masked_checksum(
        content
    ):
        raise ValueError("A record is cut off or fails its checksum")
    return content


def _masked_checksum(content: bytes) -> bytes:
    crc = zlib.crc32(content)
    return pack(_CHECKSUM, ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def _decode_payload(payload: bytes, id_bytes: int) -> tuple[int, np.ndarray]:
    (doc_id,) = unpack_from(_DOC_ID, payload)
    return doc_id, np.frombuffer(
        payload, f"<u{id_bytes}", offset=calcsize(_DOC_ID)
    ).astype("<u4")


def _list_shards(spark: SparkSession, folder: str) -> DataFrame:
    manifest = read_manifest(spark, folder, _MANIFEST_SCHEMA)
    return repartition_manifest(
        manifest.withColumn(
            "start", expr("sum(n_tokens) OVER (ORDER BY name) - n_tokens")
        ).withColumn("path", concat(lit(f"{Location(spark, folder).uri}/"), "name"))
    )


def _batch_records(
    records: Iterable[tuple[int, int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    def build_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*rows)], names=["doc_id", "start", "ids"]
        )

    rows, batch_bytes = [], 0
    for doc_id, start, ids in records:
        rows.append((doc_id, start, ids.tobytes()))
        batch_bytes += ids.nbytes
        if batch_bytes >= _SLICE_BYTES:
            yield build_batch(rows)
            rows, batch_bytes = [], 0
    if rows:
        yield build_batch(rows)
