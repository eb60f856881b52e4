"""Tests for reading objects that are much larger than one chunk (``piece_bytes``)."""

import gzip
from operator import itemgetter

import pytest
from millrace.feeds.feed import Feed
from millrace.uploads.schemas import get_upload_shapes
from tests.plain import basics
from tests.support import assert_same_rows, write_tree

N_RECORDS = 20_000_000


@pytest.fixture(scope="module")
def body():
    return gzip.compress(b"name\n" + b"some row\n" * N_RECORDS)


@pytest.mark.parametrize("piece_bytes", [5000, 300_000])
def test_chunked_read_of_sample_extracts_matches_reference_parser(
    spark, data_root, tmp_path, piece_bytes
):
    blocks = sorted(
        basics.table(str(data_root / "sf0.001"), "extract_blocks"),
        key=itemgetter("block_id"),
    )
    blocks_by_key = basics.group_by(blocks, itemgetter("object_key"))
    files = {
        key: b"".join(block["body"] for block in file_blocks)
        for key, file_blocks in blocks_by_key.items()
    }
    feed = Feed.at(
        spark, write_tree(tmp_path, files), basics.FEED_HEADER, piece_bytes=piece_bytes
    )
    expected_rejections, expected_rows = [], []
    for key, content in files.items():
        parsed = basics.parse(content, key.endswith(".gz"))
        if parsed.fault or parsed.header != list(basics.FEED_HEADER):
            expected_rejections.append((key, parsed.fault or "wrong_header"))
        else:
            expected_rows += [
                (key, *(cell or None for cell in row)) for row in parsed.rows
            ]
    assert_same_rows(feed.rejected(), expected_rejections)
    assert_same_rows(feed.cells("object_key"), expected_rows)
