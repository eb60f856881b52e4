"""Schemas, constants and readers for the county dataset, a directory with one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.tables import load_table, stream_table

SCHEMAS = {
    "county_objects": "object_key string, uploaded_at timestamp_ntz, body binary",
    "county_reuploads": "change_id bigint, object_key string, uploaded_at timestamp_ntz, deleted boolean, body binary",
    "county_lines": "line_id bigint, received_at timestamp_ntz, line string",
    "county_rows": """row_id bigint, loaded_at timestamp_ntz, state string, county string, code string,
        population string, density string, metro string, as_of string, budget string, households string,
        parcel_ref string, coastal string, spare string, note string""",
    "county_measures": """measure_id bigint, state string, county string, census_year int, population bigint,
        balance bigint, area double, water_share float, metro boolean, budget decimal(14,2), as_of date,
        recorded_at timestamp_ntz, note string""",
    "upload_objects": """upload_id bigint, object_key string, uploaded_at timestamp_ntz, content_encoding string,
        body binary""",
    "declared_types": "declaration_id bigint, upload_id bigint, col_index int, declared_type string",
    "record_objects": """object_key string, written_at timestamp_ntz,
        layout array<struct<name: string, kind: string, width: int>>, body binary""",
    "lake_objects": "object_key string, modified_at timestamp_ntz, body binary",
    "crawlers": "crawler_name string, folders array<string>",
    "catalog_entries": "table_name string, partition_spec string, table_path string, registered_at timestamp_ntz",
}

# County feed columns in header order, with the types declared for streaming ingestion.
FEED_TYPES = {
    "report_id": "bigint",
    "state": "string",
    "county": "string",
    "code": "string",
    "population": "bigint",
    "density": "double",
    "metro": "boolean",
    "as_of": "string",
    "note": "string",
}
FEED_HEADER = tuple(FEED_TYPES)

# Measurement columns packed into binary records, with field widths inferred from the data.
RECORD_COLUMNS = (
    "measure_id",
    "state",
    "county",
    "census_year",
    "population",
    "balance",
    "area",
    "water_share",
    "metro",
)

# The 55-byte measurement record layout agreed with downstream consumers.
EXPORT_COLUMNS = (
    "measure_id",
    "state",
    "county",
    "census_year",
    "balance",
    "area",
    "metro",
)
EXPORT_TEXT_WIDTHS = {"state": 2, "county": 20}


def load(
    spark: SparkSession, data_dir: str, table_name: str, *, spread: bool = False
) -> DataFrame:
    return load_table(
        spark, f"{data_dir}/{table_name}.parquet", SCHEMAS[table_name], spread=spread
    )


def read_stream(
    spark: SparkSession, data_dir: str, table_name: str, *, spread: bool = False
) -> DataFrame:
    return stream_table(
        spark, f"{data_dir}/{table_name}.parquet", SCHEMAS[table_name], spread=spread
    )
