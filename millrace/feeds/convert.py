"""Batch-convert a feed to Parquet, normalized CSV or binary records.

Each job reads the feed twice: once to validate its objects and infer the schema, and once to write it. It overwrites
the target, rejects a target that overlaps the feed, logs the row and column counts, and writes the list of rejected
objects to ``<target>/_reports/rejected``, which table readers ignore.

``overrides`` sets explicit types for some columns; a value that does not match its declared type fails the job.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.catalog.ddl import publish_parquet
from millrace.feeds.feed import Feed
from millrace.records.archives import read_archive, write_archive
from millrace.records.layout import build_layout
from millrace.sinks.tables import (
    MAX_GZIP_LEVEL,
    DEFAULT_GZIP_LEVEL,
    ConversionResult,
    cluster_by,
    read_csv_export,
    save_rejected,
    write_csv,
    write_parquet,
)
from millrace.storage import check_no_overlap

log = logging.getLogger(__name__)

Overrides = Mapping[str, str] | None


def to_parquet(
    feed: Feed, target: str, *, overrides: Overrides = None, level: int = MAX_GZIP_LEVEL
) -> ConversionResult:
    """Write the feed as typed gzip Parquet."""
    df = _read_typed_rows(feed, target, overrides)
    write_parquet(df, target, level=level)
    return ConversionResult(
        feed.spark.read.schema(df.schema).parquet(target),
        save_rejected(feed.rejected(), target),
    )


def to_gzip_csv(
    feed: Feed, target: str, *, overrides: Overrides = None, level: int = MAX_GZIP_LEVEL
) -> ConversionResult:
    """Write the feed as gzip CSV in valid UTF-8, with one header, full-length records and normalized values."""
    df = _read_typed_rows(feed, target, overrides)
    write_csv(df, target, level=level)
    return ConversionResult(
        read_csv_export(feed.spark, target, df.schema),
        save_rejected(feed.rejected(), target),
    )


def to_gzip_records(
    feed: Feed, target: str, *, overrides: Overrides = None, level: int = MAX_GZIP_LEVEL
) -> ConversionResult:
    """Write the feed as a record archive, sizing each text field to its longest value.

    Integer and boolean fields cannot represent null, so such columns are stored as doubles if they contain nulls.
    """
    df = _read_typed_rows(feed, target, overrides)
    widths = {
        name: max(column.most_bytes, 1) for name, column in feed.column_facts.items()
    }
    nullable_columns = {
        name for name, column in feed.column_facts.items() if column.has_gap
    }
    write_archive(df, target, build_layout(df, widths, nullable_columns), level=level)
    return ConversionResult(
        read_archive(feed.spark, target), save_rejected(feed.rejected(), target)
    )


CONVERTERS = {"parquet": to_parquet, "csv": to_gzip_csv, "records": to_gzip_records}


def convert_csv(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    to: str = "parquet",
    overrides: Overrides = None,
    level: int = MAX_GZIP_LEVEL,
) -> ConversionResult:
    """Convert the CSV file, folder or glob at ``source``, inferring its header. ``to`` is parquet, csv or records."""
    if to not in CONVERTERS:
        raise ValueError(f"The format must be one of {list(CONVERTERS)}, not {to!r}")
    return CONVERTERS[to](
        Feed.at(spark, source), target, overrides=overrides, level=level
    )


def to_catalog_table(
    feed: Feed,
    target: str,
    database: str,
    table: str,
    partition_by: Sequence[str],
    *,
    overrides: Overrides = None,
) -> ConversionResult:
    """Convert the feed to partitioned Parquet and register it, replacing the table from any previous run."""
    df = cluster_by(
        _read_typed_rows(feed, target, overrides), partition_by, feed.totals().n_rows
    )
    registered_df = publish_parquet(df, target, database, table, partition_by)
    return ConversionResult(registered_df, save_rejected(feed.rejected(), target))


def to_unioned_parquet(
    feed: Feed, target: str, columns: Sequence[str]
) -> ConversionResult:
    """Union all valid objects by column name and write ``columns`` as strings. Header mismatches are not rejected."""
    rejected_df = feed.rejected().filter("reason <> 'wrong_header'")
    df = feed.rows_by_name(columns)
    write_parquet(df, target, level=DEFAULT_GZIP_LEVEL, inputs=feed.inputs)
    return ConversionResult(
        feed.spark.read.schema(df.schema).parquet(target),
        save_rejected(rejected_df, target),
    )


def _read_typed_rows(feed: Feed, target: str, overrides: Overrides) -> DataFrame:
    check_no_overlap(feed.spark, target, feed.inputs)
    df = feed.typed_rows(overrides)
    totals = feed.totals()
    log.info(
        "Writing %d rows of %d columns to %s", totals.n_rows, len(df.columns), target
    )
    if totals.n_rejected:
        log.warning(
            "%d of %d objects were rejected",
            totals.n_rejected,
            totals.n_objects + totals.n_rejected,
        )
    return df
