"""Tests for converting a directory of CSV files and for the output that the sinks write."""

import gzip
import math
import random
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from millrace.cli import main
from millrace.feeds import convert
from millrace.feeds.feed import Feed
from millrace.frames import local_frame
from millrace.plans import feed as feed_plans
from millrace.plans.county import SCHEMAS
from millrace.records.archives import write_archive
from millrace.sinks.tables import read_csv_export, write_csv, write_parquet
from millrace.sources.folders import list_objects
from millrace.storage import create_scratch_database
from tests.plain import basics
from tests.support import assert_same_rows, read_tree, write_tree

FILES = {
    "2024/a.csv": b'state,code,population\nAL,01001,1200\n"N,M",35013,NA\n',
    "2024/b.csv.gz": gzip.compress(b"state,code,population\nal,51510,3400\n"),
    "empty.csv": b"",
    "long.csv": b"state,code,population\nAL,1,2,3\n",
    "swapped.csv": b"code,state,population\n1,AL,2\n",
}
EXPECTED_ROWS = [("AL", 1001, 1200), ("N,M", 35013, None), ("al", 51510, 3400)]
EXPECTED_REJECTIONS = [
    ("empty.csv", "empty"),
    ("long.csv", "long_row"),
    ("swapped.csv", "wrong_header"),
]
CONVERTERS = [convert.to_parquet, convert.to_gzip_csv, convert.to_gzip_records]


@pytest.fixture
def source(tmp_path):
    return write_tree(tmp_path / "in put", FILES)


@pytest.mark.parametrize("converter", CONVERTERS)
def test_conversion_is_idempotent_and_reports_rejected_files(
    spark, source, tmp_path, converter
):
    feed = Feed.at(spark, source)
    converter(feed, str(tmp_path / "out"))
    result = converter(feed, str(tmp_path / "out"))
    missing_value = math.nan if converter is convert.to_gzip_records else None
    assert_same_rows(
        result.table, [(*row[:2], row[2] or missing_value) for row in EXPECTED_ROWS]
    )
    assert_same_rows(result.rejected, EXPECTED_REJECTIONS)


@pytest.mark.parametrize("to", convert.CONVERTERS)
def test_header_fields_are_treated_as_literal_column_names(spark, tmp_path, to):
    header = [
        "a.b",
        "`x`",
        "${env:HOME}",
        "it's",
        "_fields",
        "records",
        "folder",
        "select",
    ]
    source = write_tree(
        tmp_path / "in", {"a.csv": f"{','.join(header)}\n1,2,3,4,5,6,7,8".encode()}
    )
    df = convert.convert_csv(spark, source, str(tmp_path / "out"), to=to).table
    assert df.first().asDict() == dict(zip(header, range(1, 9)))


def test_rejects_target_that_overlaps_source(spark, source, tmp_path):
    (tmp_path / "alias").symlink_to(source)
    feed = Feed(list_objects(spark, source).filter("n_bytes > 0"))
    for target in (
        source,
        f"file://{source}/",
        str(tmp_path),
        f"{source}/2024/..",
        f"{source}/out",
        str(tmp_path / "alias"),
    ):
        for converter in CONVERTERS:
            with pytest.raises(ValueError, match="overlaps"):
                converter(feed, target)
    assert read_tree(tmp_path / "in put") == FILES
    assert convert.to_parquet(feed, f"{source}2").table.count() == len(EXPECTED_ROWS)


@pytest.mark.parametrize("sink", [write_parquet, write_csv, write_archive])
def test_sink_rejects_overwriting_its_input_files(spark, tmp_path, sink):
    path = str(tmp_path / "a %20b")
    spark.range(3).write.parquet(path)
    with pytest.raises(ValueError, match="overlaps"):
        sink(spark.read.parquet(path).filter("id > 0"), path)
    assert spark.read.parquet(path).count() == 3


@pytest.mark.parametrize("sink", [write_parquet, write_csv, write_archive])
def test_sink_rejects_overwriting_unrelated_files(spark, tmp_path, sink):
    files = {
        "papers/thesis.txt": b"mine",
        "project/.git/HEAD": b"mine",
        "table/year=2020/part-0.csv": b"mine",
    }
    write_tree(tmp_path, files)
    for target in (
        "papers",
        "papers/thesis.txt",
        "project",
        "table",
        "table/year=2020",
        "",
    ):
        with pytest.raises(ValueError, match="is a file|not earlier output"):
            sink(spark.range(1), str(tmp_path / target))
    assert read_tree(tmp_path) == files


def test_type_overrides_preserve_leading_zeros_and_fail_on_invalid_values(
    spark, source, tmp_path
):
    df = convert.convert_csv(
        spark, source, str(tmp_path / "out"), overrides={"code": "string"}
    ).table
    assert df.dtypes == [
        ("state", "string"),
        ("code", "string"),
        ("population", "bigint"),
    ]
    assert_same_rows(df.select("code"), zip(["01001", "35013", "51510"]))
    with pytest.raises(PySparkException, match="state is declared as date"):
        convert.convert_csv(
            spark, source, str(tmp_path / "other"), overrides={"state": "date"}
        )


@pytest.mark.parametrize("converter", CONVERTERS)
def test_failed_rerun_preserves_previous_output(spark, source, tmp_path, converter):
    feed = Feed.at(spark, source)
    first_result = converter(feed, str(tmp_path / "out"))
    snapshot = read_tree(tmp_path)
    with pytest.raises(PySparkException, match="state is declared as double"):
        converter(feed, str(tmp_path / "out"), overrides={"state": "double"})
    assert {
        key: body
        for key, body in read_tree(tmp_path).items()
        if key.startswith(("in put", "out"))
    } == snapshot
    assert first_result.table.count() == len(EXPECTED_ROWS)


def test_failed_ingest_keeps_previous_table_registered(spark, source, tmp_path):
    args = (
        Feed.at(spark, source),
        str(tmp_path / "out"),
        create_scratch_database(spark),
        "reports",
        ["code"],
    )
    convert.to_catalog_table(*args)
    with pytest.raises(PySparkException, match="state is declared as double"):
        convert.to_catalog_table(*args, overrides={"state": "double"})
    assert spark.table(f"{args[2]}.reports").count() == len(EXPECTED_ROWS)


def test_gzip_records_conversion_scans_feed_twice(spark, tmp_path):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        for batch in batches:
            scan_count.add(len(batch))
            yield batch

    objects_df = local_frame(
        spark,
        [("a", b"n,name\n1,Pe\xc3\xb1a\nNA,NULL")],
        "object_key string, body binary",
    )
    result = convert.to_gzip_records(
        Feed(objects_df.mapInArrow(count_scans, objects_df.schema)), str(tmp_path)
    )
    assert_same_rows(result.table, [(1.0, "Peña"), (math.nan, "")])
    assert scan_count.value == 2


def test_skewed_object_is_written_by_multiple_tasks(spark, tmp_path):
    bodies = {
        "huge": "\n".join(["n", *map(str, range(60_500))]).encode(),
        "small": b"n\n-1",
        "bare": b"n",
    }
    feed = Feed(local_frame(spark, bodies.items(), "object_key string, body binary"))
    assert_same_rows(
        convert.to_parquet(feed, str(tmp_path)).table, zip(range(-1, 60_500))
    )
    assert (
        max(pq.read_metadata(part).num_rows for part in tmp_path.glob("part-*"))
        < 60_500
    )


@pytest.mark.parametrize(
    "last, totals", [(b"0.5", (3, 1013, 253.375)), (b"many", (3, 1013, 1013 / 3))]
)
def test_summaries_aggregate_numbers_and_booleans_regardless_of_column_type(
    spark, tmp_path, last, totals
):
    pairs = [
        (b" 6 ", b"TRUE"),
        (b"7.0", b"yes"),
        (b"1e3", b"1"),
        (b"inf", b"true"),
        (last, b"false"),
    ]
    body = b"\n".join(
        [
            ",".join(basics.FEED_HEADER).encode(),
            *(b"1,AL,x,01,%s,,%s" % pair for pair in pairs),
        ]
    )
    objects_df = local_frame(
        spark, [("a", datetime(2024, 1, 1), body)], SCHEMAS["county_objects"]
    )
    objects_df.write.parquet(str(tmp_path / "county_objects.parquet"))
    assert_same_rows(
        feed_plans.ingest_to_catalog(spark, str(tmp_path)), [("AL", 5, 1, *totals[:2])]
    )
    overall_df = feed_plans.convert_then_summarize(spark, str(tmp_path)).filter(
        "level = 'all'"
    )
    assert_same_rows(overall_df.select("n_metro", "avg_population"), [(2, totals[2])])


def test_header_inference_fails_without_valid_files(spark, source):
    with pytest.raises(ValueError, match="no sound CSV file"):
        Feed.at(spark, f"{source}/empty.csv").cells()


def test_reingest_overwrites_data_and_partitions(spark, source, tmp_path):
    database = create_scratch_database(spark)
    target = str(tmp_path / "out")
    first_result = convert.to_catalog_table(
        Feed.at(spark, source), target, database, "reports", ["state"]
    )
    assert_same_rows(
        first_result.table.select("state", "code", "population"), EXPECTED_ROWS
    )
    convert.to_catalog_table(
        Feed.at(spark, f"{source}/2024/b.csv.gz"),
        target,
        database,
        "reports",
        ["state"],
    )
    assert_same_rows(spark.sql(f"SHOW PARTITIONS {database}.reports"), [("state=al",)])
    assert spark.table(f"{database}.reports").count() == 1


@pytest.mark.parametrize("sink", [write_parquet, write_csv, write_archive])
def test_gzip_level_is_applied_and_defaults_to_nine(spark, tmp_path, sink):
    df = spark.range(5000, numPartitions=1).selectExpr("bin(xxhash64(id)) AS bits")
    sizes = {}
    for name, options in {
        "fast": {"level": 1},
        "usual": {"level": 6},
        "best": {"level": 9},
        "default": {},
    }.items():
        sink(df, str(tmp_path / name), **options)
        (part,) = (tmp_path / name).glob("part-*")
        sizes[name] = part.stat().st_size
    assert sizes["fast"] > sizes["usual"] > sizes["best"] == sizes["default"]
    assert (
        sink is not write_parquet
        or pq.read_metadata(part).row_group(0).column(0).compression == "GZIP"
    )


@pytest.mark.parametrize("width", [1, 3])
def test_csv_export_round_trips_arbitrary_text(spark, tmp_path, width):
    rng = random.Random(width)
    tokens = [
        "a",
        " ",
        '"',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        "#",
        "é",
        "\t",
        "\0",
        "\ufeff",
        "NA",
    ]
    texts = [
        None,
        *("".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(2000)),
    ]
    rows = [(text, *rng.choices(texts, k=width - 1)) for text in texts]
    df = local_frame(
        spark, rows, ", ".join(f"c{col_index} string" for col_index in range(width))
    )
    write_csv(df, str(tmp_path))
    expected = [[text or None for text in row] for row in rows]
    assert_same_rows(read_csv_export(spark, str(tmp_path), df.schema), expected)
    parts = [
        basics.parse(part.read_bytes(), gzipped=True)
        for part in tmp_path.glob("part-*.csv.gz")
    ]
    assert all(part.header == df.columns for part in parts)
    assert_same_rows(
        [
            [cell or None for cell in record]
            for part in parts
            for record in part.records
        ],
        expected,
    )


def test_csv_export_preserves_microseconds_of_timezone_aware_timestamps(
    spark, tmp_path
):
    df = local_frame(
        spark,
        [(1, datetime(2023, 11, 5, 6, 30, 7, 179575, UTC))],
        "id int, at timestamp",
    )
    write_csv(df, str(tmp_path))
    round_trip_df = read_csv_export(spark, str(tmp_path), df.schema)
    assert_same_rows(
        round_trip_df.selectExpr("unix_micros(at)"), df.selectExpr("unix_micros(at)")
    )


def test_cli_converts_and_writes_report(spark, source, tmp_path, capsys):
    target = str(tmp_path / "out")
    report_path = str(tmp_path / "report")
    main(["convert", source, target, "--type", "code=string", "--report", report_path])
    assert_same_rows(spark.read.parquet(report_path), [(3, 3, 2, 3)])
    assert dict(spark.read.parquet(target).dtypes)["code"] == "string"
    with pytest.raises(SystemExit, match="1"):
        main(["convert", source, target, "--strict"])
    assert "empty.csv cannot be loaded: empty" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command, shown",
    [("shape", "n_rejected"), ("validate", "wrong_header"), ("profile", "population")],
)
def test_cli_prints_reports(spark, source, capsys, command, shown):
    main([command, source, "--header", "state", "code", "population"])
    assert shown in capsys.readouterr().out
