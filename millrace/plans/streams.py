"""Streaming plans that process all available data in a county table and return the stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from millrace.plans import county
from millrace.records.layout import declare_layout
from millrace.storage import scratch_folder
from millrace.streaming.archives import ArchiveStream
from millrace.streaming.feed import FeedStream
from millrace.streaming.lines import LineStream
from millrace.streaming.partitions import PartitionStream
from millrace.streaming.schemas import SchemaStream


def stream_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert feed objects as they arrive and return their records cast to the declared types."""
    job = FeedStream(spark, scratch_folder(spark, "feed-stream"), county.FEED_TYPES)
    job.start(
        county.read_stream(spark, data_dir, "county_objects", spread=True)
    ).awaitTermination()
    return job.rows()


def stream_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming lines and redeliveries by day and status."""
    job = LineStream(spark, scratch_folder(spark, "line-stream"), county.FEED_HEADER)
    job.start(county.read_stream(spark, data_dir, "county_lines")).awaitTermination()
    return job.daily_counts()


def stream_type_widening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged schema of each upload key, with types widened across all its versions."""
    job = SchemaStream(spark, scratch_folder(spark, "schema-stream"))
    job.start(
        county.read_stream(spark, data_dir, "upload_objects", spread=True)
    ).awaitTermination()
    return job.columns()


def stream_catalog_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's partitions with file and row counts, updated incrementally as files arrive."""
    job = PartitionStream(spark, scratch_folder(spark, "partition-stream"))
    job.start(
        county.read_stream(spark, data_dir, "lake_objects", spread=True)
    ).awaitTermination()
    return job.partitions()


def stream_gzip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the measurements and return monthly rejected counts and statistics on the records read back."""
    measures_df = county.read_stream(spark, data_dir, "county_measures")
    layout = declare_layout(
        measures_df.select(*county.EXPORT_COLUMNS), county.EXPORT_TEXT_WIDTHS
    )
    job = ArchiveStream(
        spark, scratch_folder(spark, "record-stream"), layout, "recorded_at"
    )
    job.start(measures_df).awaitTermination()
    combined_df = job.records("measure_id", "metro").unionByName(
        job.quarantine(), allowMissingColumns=True
    )
    return combined_df.groupBy("record_month").agg(
        expr("count(bad_field) AS n_refused"),
        expr("count(record) AS n_records"),
        expr("coalesce(sum(length(record)), 0) AS raw_bytes"),
        expr("count_if(metro) AS n_metro"),
        expr("min(measure_id) AS min_id"),
        expr("max(measure_id) AS max_id"),
    )
