"""Test the on-disk format and read/write round trips of token records and WARC files."""

import gzip
import random
import struct
import zlib

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from millrace.llm.token_records import (
    read_shuffled,
    read_token_records,
    write_token_records,
)
from millrace.llm.tokenizing import TextEncoder
from millrace.llm.warc import read_warc, write_warc
from tests.llm import plain
from tests.llm.corpora import generate_text, make_text_df
from tests.support import assert_same_rows

DOCS = [(key * key - 50, generate_text(key, key % 40)) for key in range(120)] + [
    (14, "again"),
    (14, "again"),
    (15, None),
]
PAGES = [
    (key, f"https://example.org/{key}", f"<p>{generate_text(key % 90, key % 90)}</p>")
    for key in range(200)
]
PAGE_SCHEMA = "page_id long, url string, html string"


def read_part_files(directory):
    return {path.name: path.read_bytes() for path in sorted(directory.glob("part-*"))}


def masked_crc(content):
    crc = zlib.crc32(content)
    return struct.pack("<I", ((crc >> 15) + (crc << 17) + 0xA282EAD8) % 2**32)


@pytest.fixture
def write_tokens(spark, tmp_path):
    def write(end_id=50256):
        encoder = TextEncoder(plain.tokenizer_path("byte_bpe_50k.json"))
        docs = make_text_df(spark, [*DOCS, (None, "x")])
        return write_token_records(
            docs, str(tmp_path), encoder, end_id=end_id, shard_bytes=3000
        )

    return write


@pytest.mark.parametrize("end_id, code", [(50256, "H"), (70000, "I")])
def test_records_are_framed_in_id_order_and_indexed(
    write_tokens, tmp_path, end_id, code
):
    assert write_tokens(end_id).count() > 3
    tokenizer = Tokenizer.from_file(plain.tokenizer_path("byte_bpe_50k.json"))
    expected = b""
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text in DOCS):
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids + [end_id]
        payload = struct.pack(f"<q{len(token_ids)}{code}", doc_id, *token_ids)
        length_prefix = struct.pack("<Q", len(payload))
        expected += (
            length_prefix + masked_crc(length_prefix) + payload + masked_crc(payload)
        )
    assert (
        b"".join(
            content
            for name, content in read_part_files(tmp_path).items()
            if name.endswith(".records")
        )
        == expected
    )


def test_shuffled_read_is_complete_and_deterministic_per_seed(
    spark, write_tokens, tmp_path
):
    write_tokens()
    baseline, same_seed, other_seed = (
        read_shuffled(spark, str(tmp_path), seed).collect() for seed in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed
    assert_same_rows(baseline, read_token_records(spark, str(tmp_path)))


def test_rejects_corrupt_records_and_export_overwrites(spark, write_tokens, tmp_path):
    write_tokens()
    with pytest.raises(FileExistsError):
        write_tokens()
    part_file = tmp_path / "part-00001.records"
    original = part_file.read_bytes()
    # Deliberate corruption: invalid length prefix, modified payload, truncation, and trailing bytes.
    for corrupted in (
        b"\xff" * 8 + original[8:],
        original[:19] + b"\x55" + original[20:],
        original[:-1],
        original + b"\0",
    ):
        part_file.write_bytes(corrupted)
        with pytest.raises(
            PySparkException, match="fails its checksum|after its last record"
        ):
            read_token_records(spark, str(tmp_path)).count()


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(6)
    path = plain.tokenizer_path("word_bpe_49k.json")
    fragments = [
        *"aZsJ7 \n\t.,'|<>!éİΣ😀\u030c\u0338\xa0\x1c\x00",
        "'ll",
        "tion",
        "<|endoftext|>",
    ]
    texts = pa.array(
        [
            None,
            *(
                "".join(rng.choices(fragments, k=rng.randint(0, 12)))
                for _ in range(20_000)
            ),
        ]
    )
    full_text_ids, per_word_ids = (
        TextEncoder(path, by_word=by_word).encode(texts) for by_word in (False, True)
    )
    assert [ids.tolist() for ids in per_word_ids] == [
        ids.tolist() for ids in full_text_ids
    ]


def test_per_word_encoding_rejects_tokenizer_that_encodes_spaces():
    with pytest.raises(ValueError, match="word by word"):
        TextEncoder(plain.tokenizer_path("byte_bpe_50k.json"), by_word=True)


def test_warc_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, tmp_path
):
    pages = make_text_df(
        spark,
        [*PAGES, (500, None, generate_text(0, 3000)), PAGES[7], (None, "u", "x")],
        PAGE_SCHEMA,
    )
    manifest = sorted(
        write_warc(
            pages, str(tmp_path / "a"), shard_bytes=50_000, max_file_bytes=6000
        ).collect()
    )
    write_warc(
        pages.repartition(7),
        str(tmp_path / "b"),
        shard_bytes=50_000,
        max_file_bytes=6000,
    )
    files = read_part_files(tmp_path / "a")
    assert files == read_part_files(tmp_path / "b")
    assert [(row.name, row.n_bytes, row.sha256) for row in manifest] == [
        (name, len(content), plain.sha256(content)) for name, content in files.items()
    ]
    assert len(files) > len({name[:10] for name in files}) > 2
    assert all(row.n_bytes <= 6000 or row.n_pages == 1 for row in manifest)
    assert all(
        row.last_page_id < next_row.first_page_id
        for row, next_row in zip(manifest, manifest[1:])
    )
    assert sum(row.n_pages for row in manifest) == len(PAGES) + 1


def test_revisit_record_references_response_and_omits_payload(spark, tmp_path):
    html = "é" * 50
    pages = [(2, "http://a.example/b c\r\nX: y", html), (1, None, html)]
    write_warc(make_text_df(spark, pages, PAGE_SCHEMA), str(tmp_path))
    assert_same_rows(
        read_warc(spark, str(tmp_path)).drop("payload_digest"),
        [
            (1, "about:blank", "response", None, 100, html.encode()),
            (2, "http://a.example/b%20c%0D%0AX:%20y", "revisit", 1, 100, None),
        ],
    )
    (remaining,), records = read_part_files(tmp_path).values(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        header = (
            decompressor.decompress(remaining)
            .decode()
            .partition("\r\n\r\n")[0]
            .removeprefix("WARC/1.1\r\n")
        )
        records.append(dict(line.split(": ") for line in header.split("\r\n")))
        remaining = decompressor.unused_data
    assert [record["WARC-Type"] for record in records] == [
        "warcinfo",
        "response",
        "revisit",
    ]
    assert records[2]["WARC-Refers-To"] == records[1]["WARC-Record-ID"]


def test_read_warc_uses_manifest_and_verifies_digests(spark, tmp_path):
    (tmp_path / "part-00009-00000.warc.gz").write_bytes(
        b"left by a made-up earlier attempt"
    )
    write_warc(make_text_df(spark, PAGES, PAGE_SCHEMA), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).count() == len(PAGES)
    # Deliberately corrupt a payload while keeping the gzip checksum valid.
    part_file = tmp_path / "part-00000-00000.warc.gz"
    part_file.write_bytes(
        gzip.compress(
            gzip.decompress(part_file.read_bytes()).replace(b"<p>", b"<b>", 1)
        )
    )
    with pytest.raises(PySparkException, match="does not match its length or digest"):
        read_warc(spark, str(tmp_path)).count()
