"""Plans for the county feed's stored files, re-uploads and line-by-line extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from millrace.feeds import convert
from millrace.feeds.feed import Feed
from millrace.feeds.merge import MergedFeed
from millrace.feeds.resumable import ResumableConversion
from millrace.feeds.validation import validate
from millrace.functions import cells
from millrace.operators.lines import IS_QUARANTINED, split_lines
from millrace.plans import county
from millrace.records.archives import read_archive
from millrace.sinks.tables import save_rejected, write_parquet
from millrace.storage import create_scratch_database, scratch_folder


def csv_load_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's row and column counts and the number of accepted and rejected objects."""
    feed = _load_county_feed(spark, data_dir)
    save_rejected(feed.rejected(), scratch_folder(spark, "feed-shape"))
    return feed.shape()


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted record as raw string columns, with its source object key."""
    feed = _load_county_feed(spark, data_dir)
    save_rejected(feed.rejected(), scratch_folder(spark, "feed-scan"))
    return feed.cells("object_key")


def csv_validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation result for each feed object, with the details its sender needs to fix it."""
    return validate(_load_county_feed(spark, data_dir))


def csv_scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's non-blank lines as parsed columns with a status. Malformed lines are also quarantined."""
    lines_df = split_lines(
        county.load(spark, data_dir, "county_lines"), county.FEED_HEADER
    )
    write_parquet(
        lines_df.filter(IS_QUARANTINED).select("line_id", "status", "line"),
        scratch_folder(spark, "bad-lines"),
    )
    return lines_df.filter("status <> 'blank'").select(
        "line_id", "status", *county.FEED_HEADER
    )


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the feed to typed, gzip-compressed Parquet and read it back."""
    return convert.to_parquet(
        _load_county_feed(spark, data_dir), scratch_folder(spark, "feed-parquet")
    ).table


def csv_to_gzip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the feed as normalized, gzip-compressed CSV and read it back."""
    return convert.to_gzip_csv(
        _load_county_feed(spark, data_dir), scratch_folder(spark, "feed-csv")
    ).table


def csv_to_gzip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the feed into a record archive and return the ID, length and SHA-256 of each stored record."""
    target = scratch_folder(spark, "feed-records")
    convert.to_gzip_records(_load_county_feed(spark, data_dir), target)
    return read_archive(spark, target, ["report_id"], with_record=True).selectExpr(
        "try_cast(report_id AS bigint) AS report_id",
        "length(record) AS record_bytes",
        "sha2(record, 256) AS record_sha256",
    )


def feed_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all well-formed feed objects by name into one stored table, allowing reordered, extra or missing columns."""
    target = scratch_folder(spark, "feed-united")
    return convert.to_unioned_parquet(
        _load_county_feed(spark, data_dir), target, [*county.FEED_HEADER, "sender"]
    ).table


def ingest_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into a catalog table partitioned by state and return its per-partition totals."""
    feed = _load_county_feed(spark, data_dir)
    target = scratch_folder(spark, "feed-table")
    reports = convert.to_catalog_table(
        feed, target, create_scratch_database(spark), "county_reports", ["state"]
    )
    population_expr = _integer_expr(
        "population", reports.table.schema["population"].dataType.simpleString()
    )
    return (
        reports.table.withColumn("population", expr(population_expr))
        .groupBy("state")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(DISTINCT code) AS n_codes"),
            expr("count(population) AS n_population"),
            expr("bigint(sum(CAST(population AS decimal(20,0)))) AS sum_population"),
        )
    )


def convert_then_summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the feed to Parquet, then aggregate it by county, by state and overall in a single scan."""
    reports_df = csv_to_parquet(spark, data_dir)
    population_expr = _finite_number_expr(
        "population", reports_df.schema["population"].dataType.simpleString()
    )
    code_totals_df = (
        reports_df.withColumn("population", expr(population_expr))
        .groupBy("state", "county", "code")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(lower(string(metro)) = 'true') AS n_metro"),
            expr("count(population) AS n_population"),
            expr("sum(population) AS population"),
        )
    )
    # A rollup of empty input has no grand total, so add an all-null placeholder row and filter out its groups afterward.
    return (
        code_totals_df.unionByName(spark.range(1).select(), allowMissingColumns=True)
        .rollup("state", "county")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'all' END AS level"
            ),
            expr("coalesce(sum(n_rows), 0) AS n_rows"),
            expr("count(DISTINCT code) AS n_codes"),
            expr("coalesce(sum(n_metro), 0) AS n_metro"),
            expr(
                "try_divide(double(sum(population)), sum(n_population)) AS avg_population"
            ),
        )
        .filter("n_rows > 0 OR level = 'all'")
        .select(
            "level", "state", "county", "n_rows", "n_codes", "n_metro", "avg_population"
        )
    )


def convert_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart and return the run that completed each object and its final row count in the target.

    The first run commits uploads from before 2024 and stops with the rest staged but uncommitted. The second
    run completes them, and the third is a no-op.
    """
    objects_df = county.load(spark, data_dir, "county_objects", spread=True)
    conversion = ResumableConversion(
        spark, scratch_folder(spark, "feed-resumed"), county.FEED_HEADER
    )
    conversion.run(
        objects_df.filter("uploaded_at < TIMESTAMP_NTZ '2024-01-01 00:00:00'"), run_no=1
    )
    conversion.stage(objects_df, run_no=1)
    conversion.run(objects_df, run_no=2)
    conversion.run(objects_df, run_no=3)
    row_counts_df = conversion.rows().groupBy("object_key").count()
    completed_df = conversion.ledger().join(row_counts_df, "object_key", "left")
    return completed_df.selectExpr(
        "object_key",
        "run_no",
        "IF(verdict = 'accepted', 'converted', 'rejected') AS status",
        "coalesce(count, 0) AS n_rows",
    )


def reupload_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all upserts and deletes into the feed's initial load and return the stored rows."""
    merged_feed = MergedFeed(
        spark, scratch_folder(spark, "feed-merged"), county.FEED_HEADER
    )
    merged_feed.load(county.load(spark, data_dir, "county_objects", spread=True))
    merged_feed.merge(county.load(spark, data_dir, "county_reuploads", spread=True))
    return merged_feed.rows()


def _load_county_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed(
        county.load(spark, data_dir, "county_objects", spread=True), county.FEED_HEADER
    )


def _finite_number_expr(column: str, data_type: str) -> str:
    """Build SQL that casts a column of any inferred type for summation. Anything but a finite number becomes null."""
    if data_type == "bigint":
        return f"CAST({column} AS decimal(20,0))"
    number_expr = (
        column
        if data_type == "double"
        else cells.convert(f"string({column})", "double")
    )
    return f"IF({cells.is_finite(number_expr)}, {number_expr}, NULL)"


def _integer_expr(column: str, data_type: str) -> str:
    """Build SQL that casts a column of any inferred type to bigint. Anything but a 64-bit integer value becomes null."""
    if data_type == "bigint":
        return column
    number_expr = _finite_number_expr(column, data_type)
    bigint_expr = f"try_cast({number_expr} AS bigint)"
    from_double = (
        f"IF({cells.equals_exactly(bigint_expr, number_expr)}, {bigint_expr}, NULL)"
    )
    return (
        f"coalesce({cells.convert(column, 'bigint')}, {from_double})"
        if data_type == "string"
        else from_double
    )
