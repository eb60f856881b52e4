"""Read and write web pages as WARC 1.1 archives (ISO 28500) with byte-for-byte deterministic output.

Each record is a separate gzip member, and each file starts with a ``warcinfo`` record. Headers, record IDs and
digests are generated from the page; two extension fields store the page IDs.
"""

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.shards import (
    IdRanges,
    prepare_export,
    read_manifest,
    repartition_manifest,
    write_shards,
)
from millrace.llm.tables import join_totals, deduplicate_by_key, checkpoint_to_parquet
from millrace.storage import Location, TaskFileSystem

_MANIFEST_SCHEMA = "name string, first_page_id long, last_page_id long, n_pages long, n_bytes long, sha256 string"
_PAGES_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary"
)

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_URL = "about:blank"
# Characters left unescaped in a URI. Unsafe characters, especially line breaks, are percent-encoded.
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="

_HEADER_BYTES = 512
_BATCH_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    shard_bytes: int = 32 << 20,
    max_file_bytes: int = 1_000_000_000,
    level: int = 6,
) -> DataFrame:
    """Write ``page_id, url, html`` rows to WARC files in ID order and return the manifest, one row per file.

    All records are dated ``date``. Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ID is
    written as a response and the rest as revisit records that reference it and store no payload. Each shard is an
    ID range with about ``shard_bytes`` of payloads. Files roll over before exceeding ``max_file_bytes`` compressed;
    a larger record is written to its own file. Fails if ``output_dir`` already contains an export.

    A null ``html`` becomes an empty payload, and a null or empty ``url`` becomes ``about:blank``. Rows are
    deduplicated by ID, null IDs are dropped, and other columns are ignored. Empty input produces no WARC files.
    """
    spark = pages.sparkSession
    output_dir, fs = prepare_export(spark, output_dir), TaskFileSystem(spark)

    def write_shard(shard_id: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        members = (
            (page["page_id"], _gzip_record(_build_page_record(page, date), level))
            for page in _iter_pages_with_revisits(batches)
        )
        (page_id, member), file_index = next(members, (None, None)), 0
        while member:
            filename = f"part-{shard_id:05d}-{file_index:05d}.warc.gz"
            warcinfo = _gzip_record(
                _build_warcinfo_record(filename, page_id, date), level
            )
            entry = {
                "name": filename,
                "first_page_id": page_id,
                "n_pages": 0,
                "n_bytes": len(warcinfo),
            }
            checksum = hashlib.sha256(warcinfo)
            with fs.replacing(f"{output_dir}/{filename}") as stream:
                stream.write(warcinfo)
                while member and (
                    not entry["n_pages"]
                    or entry["n_bytes"] + len(member) <= max_file_bytes
                ):
                    stream.write(member)
                    checksum.update(member)
                    entry |= {
                        "last_page_id": page_id,
                        "n_pages": entry["n_pages"] + 1,
                        "n_bytes": stream.tell(),
                    }
                    page_id, member = next(members, (None, None))
            yield entry | {"sha256": checksum.hexdigest()}
            file_index += 1

    pages = deduplicate_by_key(pages, "page_id", "html", "url").select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    digests = checkpoint_to_parquet(
        pages.selectExpr(
            "page_id", "length(payload) AS size", "sha2(payload, 256) AS digest"
        ),
        "digests",
    )
    ranges = IdRanges.of(
        digests.withColumn("n_bytes", col("size") + _HEADER_BYTES),
        "page_id",
        shard_bytes,
    )
    # Sort each revisit marker directly before its page. A join would shuffle the payloads a second time.
    pages_with_markers = pages.unionByName(
        _find_revisits(digests, min_revisit_bytes), allowMissingColumns=True
    )
    return write_shards(
        ranges.sort(pages_with_markers, asc_nulls_last("refers_to")),
        output_dir,
        write_shard,
        _MANIFEST_SCHEMA,
    )


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per page: ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload``.

    The size and digest (hex SHA-256) describe the full payload, even for revisit records, whose ``payload`` is null.
    The read fails on a digest mismatch or if a file's page count differs from the manifest.
    """
    root = Location(spark, input_dir).uri
    fs = TaskFileSystem(spark)
    schema = StructType.fromDDL(_PAGES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_file(entry: dict) -> Iterator[pa.RecordBatch]:
        pages, buffered_bytes, n_pages = [], 0, 0
        with fs.open(f"{root}/{entry['name']}") as compressed, gzip.open(
            compressed
        ) as stream:
            for fields, block in read_records(stream):
                if fields["WARC-Type"] != "warcinfo":
                    pages.append(_parse_page_record(fields, block))
                    buffered_bytes, n_pages = (
                        buffered_bytes + len(block) + _HEADER_BYTES,
                        n_pages + 1,
                    )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, arrow_schema)
                    pages, buffered_bytes = [], 0
        if n_pages != entry["n_pages"]:
            raise ValueError(
                f"{entry['name']} holds {n_pages} pages, not {entry['n_pages']}"
            )
        yield pa.RecordBatch.from_pylist(pages, arrow_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pages
            for batch in batches
            for entry in batch.to_pylist()
            for pages in read_file(entry)
        )

    return repartition_manifest(
        read_manifest(spark, input_dir, _MANIFEST_SCHEMA)
    ).mapInArrow(read_partition, schema)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and validated content block of each record in an uncompressed stream."""
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
        fields = dict(line.split(": ", 1) for line in lines)
        block = stream.read(int(fields["Content-Length"]))
        if (
            stream.read(len(_BLANK_LINE)) != _BLANK_LINE
            or _digest(block) != fields["WARC-Block-Digest"]
        ):
            raise ValueError(
                f"The record {fields['WARC-Record-ID']} does not match its length or digest"
            )
        yield fields, block


def _find_revisits(digests: DataFrame, min_bytes: int) -> DataFrame:
    eligible = digests.where(col("size") >= min_bytes)
    originals = eligible.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), count("*").alias("n_pages")
    )
    return (
        join_totals(eligible, originals.where("n_pages > 1"), "digest")
        .where("page_id <> refers_to")
        .select("page_id", "refers_to")
    )


def _iter_pages_with_revisits(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    refers_to = None
    for row in (row for batch in batches for row in batch.to_pylist()):
        if row["refers_to"] is None:
            yield row | {"refers_to": refers_to}
        refers_to = row["refers_to"]


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    digest = _digest(page["payload"])
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or _DEFAULT_URL, _URI_CHARACTERS),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
    }
    if page["refers_to"] is None:
        return _build_record(fields, http_header + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(page["refers_to"], digest, date),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": page["refers_to"],
    }
    return _build_record(fields, http_header)


def _parse_page_record(fields: dict[str, str], block: bytes) -> dict:
    http_header, _, payload = block.partition(_BLANK_LINE)
    is_revisit = fields["WARC-Type"] == "revisit"
    if not is_revisit and _digest(payload) != fields["WARC-Payload-Digest"]:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": int(fields["WARC-Page-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": int(fields["WARC-Refers-To-Page-ID"]) if is_revisit else None,
        "payload_bytes": (
            int(http_header.rpartition(b"Content-Length: ")[2])
            if is_revisit
            else len(payload)
        ),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": None if is_revisit else payload,
    }


def _build_warcinfo_record(filename: str, first_page_id: int, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(first_page_id, filename, date),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        fields, b"software: millrace\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_record(fields: dict, block: bytes) -> bytes:
    fields = fields | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(f"{name}: {value}" for name, value in fields.items())
    return b"".join([_VERSION, header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _record_id(page_id: int, content: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{content}/{date}').urn}>"


def _digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _gzip_record(record: bytes, level: int) -> bytes:
    """Compress a record as a single gzip member with no timestamp or filename in its header."""
    return zlib.compress(record, level, wbits=16 + zlib.MAX_WBITS)
