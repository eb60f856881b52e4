"""Tests for crawling directories on disk and registering tables in the catalog."""

import gzip
import random

import pyarrow as pa
import pytest
from millrace.catalog.crawlers import start_crawler
from millrace.cli import main
from millrace.plans import county
from millrace.storage import create_scratch_database
from tests import awkward
from tests.support import assert_same_rows, parquet_bytes, write_tree


@pytest.fixture
def database(spark):
    return create_scratch_database(spark)


def test_crawler_registers_only_target_tables_and_reports_failures(
    spark, awkward_dir, tmp_path, database
):
    crawlers_df = county.load(spark, awkward_dir, "crawlers")
    root = write_tree(tmp_path, awkward.LAKE_FILES)
    result = start_crawler(crawlers_df, "some", root, database).first()
    assert (result.status, result.failures) == ("partial", {"clash": "schema_clash"})
    registered_tables = {table.name for table in spark.catalog.listTables(database)}
    assert registered_tables == {"permits", "permits_raw", "permits_raw_text"}
    with pytest.raises(LookupError, match="no crawler called 'Some'"):
        start_crawler(crawlers_df, "Some", root, database)


@pytest.mark.parametrize(
    "command, table",
    [("crawl", "text"), ("convert-lake", "text"), ("compact-lake", "stored")],
)
def test_cli_registers_tables(spark, tmp_path, database, command, table):
    root = write_tree(
        tmp_path / "lake",
        {"text/a.csv": b"n\n1\n", "stored/a.parquet": parquet_bytes(n=[1])},
    )
    main(
        [
            command,
            root,
            database,
            *([] if command == "crawl" else [str(tmp_path / "out")]),
        ]
    )
    assert_same_rows(spark.table(f"{database}.{table}"), [(1,)])


def test_cli_starts_crawler_by_name(spark, awkward_dir, tmp_path, database, capsys):
    args = [
        "start-crawler",
        write_tree(tmp_path, awkward.LAKE_FILES),
        database,
        f"{awkward_dir}/crawlers.parquet",
    ]
    main([*args, "bad"])
    assert "cut -> bad_file" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="1"):
        main([*args, "unknown"])
