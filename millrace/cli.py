"""Command-line interface. Run ``python -m millrace <command>``, or pass this module to ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.catalog.crawl import crawl_format
from millrace.catalog.crawlers import start_crawler
from millrace.catalog.register import crawl_and_register
from millrace.catalog.rewrite import compact_parquet_tables, convert_csv_tables
from millrace.feeds.convert import CONVERTERS
from millrace.feeds.feed import Feed
from millrace.feeds.validation import validate
from millrace.operators.profiling import profile_cells
from millrace.sinks.tables import MAX_GZIP_LEVEL


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.builder.appName("millrace").getOrCreate()
    try:
        report_df = options.command(spark, options)
    except (FileNotFoundError, LookupError, ValueError) as error:
        parser.exit(1, f"millrace: {error}\n")
    if options.report:
        report_df.write.parquet(options.report)
    else:
        report_df.show(options.show, truncate=False)


def _shape(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the rows and columns of a CSV file or folder."""
    return _open_feed(spark, options).shape()


def _validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Validate every CSV file."""
    return validate(_open_feed(spark, options))


def _profile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Profile the cells of every column."""
    return profile_cells(_open_feed(spark, options).cells())


def _convert(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Convert CSV to typed gzip Parquet, gzip CSV or binary records, replacing the target."""
    feed = _open_feed(spark, options)
    if options.strict:
        feed.require_all_accepted()
    CONVERTERS[options.format](
        feed, options.target, overrides=dict(options.type), level=options.level
    )
    return feed.shape()


def _crawl(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Register the tables of a lake in the catalog."""
    return crawl_and_register(spark, options.root, options.database).crawl.report()


def _start_crawler(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one named crawler."""
    return start_crawler(
        spark.read.parquet(options.definitions),
        options.name,
        options.root,
        options.database,
    )


def _convert_lake(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Convert a lake's CSV tables to registered Parquet tables."""
    return convert_csv_tables(
        crawl_format(spark, options.root, "csv"), options.target, options.database
    )


def _compact_lake(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rewrite a lake's Parquet tables as registered tables of few large files."""
    return compact_parquet_tables(
        crawl_format(spark, options.root, "parquet"), options.target, options.database
    )


def _open_feed(spark: SparkSession, options: argparse.Namespace) -> Feed:
    return Feed.at(spark, options.source, options.header)


def _parse_column_type(text: str) -> tuple[str, str]:
    column, separator, data_type = text.rpartition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected COLUMN=TYPE, not {text!r}")
    return column, data_type


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--report",
        metavar="PATH",
        help="store the whole report as Parquet in this new folder",
    )
    output_parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows of the report to print",
    )
    feed_parser = argparse.ArgumentParser(add_help=False)
    feed_parser.add_argument(
        "source",
        help="a CSV file, a folder of them or a glob; .gz files are decompressed",
    )
    feed_parser.add_argument(
        "--header",
        nargs="+",
        metavar="NAME",
        help="the expected header; by default the most common",
    )
    lake_parser = argparse.ArgumentParser(add_help=False)
    lake_parser.add_argument("root", help="a folder with one subfolder per table")
    lake_parser.add_argument("database", help="where tables are registered")

    parser = argparse.ArgumentParser(prog="millrace")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command, input_parser: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[input_parser, output_parser],
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("shape", _shape, feed_parser)
    add_command("validate", _validate, feed_parser)
    add_command("profile", _profile, feed_parser)
    convert_parser = add_command("convert", _convert, feed_parser)
    convert_parser.add_argument("target")
    convert_parser.add_argument("--format", choices=CONVERTERS, default="parquet")
    convert_parser.add_argument(
        "--level",
        type=int,
        choices=range(10),
        default=MAX_GZIP_LEVEL,
        help="the gzip level",
    )
    convert_parser.add_argument(
        "--type",
        type=_parse_column_type,
        action="append",
        default=[],
        metavar="COLUMN=TYPE",
    )
    convert_parser.add_argument(
        "--strict", action="store_true", help="fail if any file is rejected"
    )
    add_command("crawl", _crawl, lake_parser)
    crawler_parser = add_command("start-crawler", _start_crawler, lake_parser)
    crawler_parser.add_argument(
        "definitions", help="a Parquet table of crawler_name and folders"
    )
    crawler_parser.add_argument("name")
    add_command("convert-lake", _convert_lake, lake_parser).add_argument("target")
    add_command("compact-lake", _compact_lake, lake_parser).add_argument("target")
    return parser


if __name__ == "__main__":
    main()
