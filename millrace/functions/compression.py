"""Gzip decompression on executors. Multi-member files are read as one stream, and every checksum is verified."""

import gzip
import zlib
from collections.abc import Iterator
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b"
GZIP_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)


def decompress_blocks(stream: BinaryIO, block_bytes: int = 4 << 20) -> Iterator[bytes]:
    """Yield decompressed blocks of exactly ``block_bytes``, except the last. Raise GZIP_ERRORS on corrupt input."""
    with gzip.GzipFile(fileobj=stream, mode="rb") as gzip_file:
        while block := gzip_file.read(block_bytes):
            yield block
