"""Minimal byte-level CSV scanning, used in tasks to split files at record boundaries and run file-level validation.

Records are not split into fields here; the Spark expressions in :mod:`millrace.functions.dialect` handle that.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from millrace.functions import dialect

BOM = b"\xef\xbb\xbf"
SCAN_TYPE = "struct<skip: int, ends_inside: boolean, head: int, widest: int, tail: int>"

_QUOTED = rf'{dialect.OPENING_QUOTE}{dialect.QUOTED_TEXT}"'
_CLOSED_OR_LITERAL_QUOTE = rf'{_QUOTED}|(?!{dialect.OPENING_QUOTE})"'

_QUOTED_FIELD = re.compile(_QUOTED.encode())
_UP_TO_OPEN_QUOTE = re.compile(rf'(?:[^"]++|{_CLOSED_OR_LITERAL_QUOTE})*+'.encode())
_UP_TO_RECORD_END = re.compile(rf'(?:[^"\n]++|{_CLOSED_OR_LITERAL_QUOTE})*+\n'.encode())
_FIRST_RECORD = re.compile(dialect.NEXT_RECORD.replace(r"\z", r"\Z").encode())
_NON_SEPARATOR_BYTES = bytes(byte for byte in range(256) if byte not in b",\n")
_HEADER_BYTES = 4096


class ScanResult(NamedTuple):
    """Record boundaries and delimiter counts for a block of complete lines.

    ``skip`` is the byte offset of the first record that starts in the block, or None if none does. ``head`` counts the
    delimiters before it, ``tail`` counts those in a trailing incomplete record, and ``widest`` is the per-record maximum.
    """

    skip: int | None
    ends_inside: bool
    head: int
    widest: int
    tail: int


class HeaderInfo(NamedTuple):
    """A file's leading bytes, its raw header, and whether a blank line precedes the header."""

    first_bytes: bytes
    first_record: str | None = None
    starts_blank: bool = False


def scan_lines(lines: bytes, inside: bool) -> ScanResult:
    """Scan a block of complete lines. ``inside`` indicates whether it starts inside a quoted field."""
    text = b'"' + lines if inside else lines
    balanced_end = _UP_TO_OPEN_QUOTE.match(text).end()
    separators = _QUOTED_FIELD.sub(b"", text[:balanced_end]).translate(
        None, _NON_SEPARATOR_BYTES
    )
    n_commas = list(map(len, separators.split(b"\n")))
    if not inside:
        return ScanResult(0, balanced_end < len(text), 0, max(n_commas), n_commas[-1])
    continuation = _UP_TO_RECORD_END.match(text)
    return ScanResult(
        continuation and continuation.end() - 1,
        balanced_end < len(text),
        n_commas[0],
        max(n_commas),
        n_commas[-1],
    )


def is_utf8(lines: bytes) -> bool:
    try:
        lines.decode()
    except UnicodeDecodeError:
        return False
    return True


def iter_line_blocks(stream: BinaryIO, block_bytes: int) -> Iterator[bytes]:
    while block := stream.read(block_bytes):
        yield block if block.endswith(b"\n") else block + stream.readline()


def iter_record_blocks(stream: BinaryIO, block_bytes: int) -> Iterator[bytes]:
    """Yield blocks of complete records. The stream must be at a record boundary and must not end inside quotes."""
    pending = []
    for lines in iter_line_blocks(stream, block_bytes):
        text = b'"' + lines if pending else lines
        pending.append(lines)
        if _UP_TO_OPEN_QUOTE.match(text).end() == len(text):
            yield b"".join(pending)
            pending = []


def seek_text_start(stream: BinaryIO) -> HeaderInfo:
    """Seek to the start of the text, skipping any byte order mark."""
    stream.seek(0)
    first_bytes = stream.read(len(BOM))
    if first_bytes != BOM:
        stream.seek(0)
    return HeaderInfo(first_bytes)


def skip_header(stream: BinaryIO) -> HeaderInfo:
    """Seek past the header. The file must not end inside quotes."""
    header_info = seek_text_start(stream)
    start = offset = stream.tell()
    for block in iter_record_blocks(stream, _HEADER_BYTES):
        if header := _FIRST_RECORD.match(block):
            stream.seek(offset + header.end())
            return HeaderInfo(
                header_info.first_bytes,
                header[1].decode(errors="replace"),
                offset + header.start(1) > start,
            )
        offset += len(block)
    return header_info
