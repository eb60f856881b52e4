"""Plans for ``county_rows``, which holds reports parsed into raw, untyped string columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format

from millrace.functions.cells import MISSING_TOKENS
from millrace.operators import profiling, sketches
from millrace.operators.declared import DeclaredLoad
from millrace.operators.inference import with_inferred_types
from millrace.operators.missing import null_missing, text_columns
from millrace.operators.shape import shape
from millrace.plans import county
from millrace.sinks.tables import write_parquet
from millrace.storage import scratch_folder

# Sender-specific missing-value tokens. NA is excluded for the state column, where it is a valid value.
SENDER_MISSING_TOKENS = (*MISSING_TOKENS, "-", "?", "unknown", "-999")
STATE_MISSING_TOKENS = tuple(token for token in SENDER_MISSING_TOKENS if token != "NA")

DECLARED_TYPES = {
    "code": "string",
    "as_of": "date",
    "budget": "decimal(14,2)",
    "parcel_ref": "decimal(20,0)",
}


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's row and column counts."""
    return shape(_load_county_rows(spark, data_dir))


def csv_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with the default missing-value tokens replaced by null."""
    return null_missing(_load_county_rows(spark, data_dir).drop("loaded_at"))


def csv_custom_missing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how sender-specific missing-value tokens affect each column's nulls and inferred type."""
    df = _load_county_rows(spark, data_dir)
    return profiling.compare_missing_tokens(
        df, SENDER_MISSING_TOKENS, by_column={"state": STATE_MISSING_TOKENS}
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's inferred type, with its value count, null count and range after casting."""
    df = _load_county_rows(spark, data_dir)
    typed = with_inferred_types(null_missing(df.select(*text_columns(df))))
    return profiling.summarize_columns(typed).selectExpr(
        "column_name",
        "data_type AS inferred_type",
        "n_rows - n_null AS n_values",
        "n_null",
        "min_value",
        "max_value",
        "n_true",
    )


def csv_type_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast codes, dates and amounts to declared types. Flag rejected rows and quarantine their raw values."""
    load = DeclaredLoad(_load_county_rows(spark, data_dir), DECLARED_TYPES)
    write_parquet(load.refused(), scratch_folder(spark, "refused-rows"))
    return load.all_rows().select("row_id", *DECLARED_TYPES, "bad_column")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column: counts by value class, distinct and padded counts, and max byte length."""
    return profiling.profile_cells(_load_county_rows(spark, data_dir))


def missing_token_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing-value tokens in each column, including case and padding variants."""
    return profiling.count_missing_tokens(_load_county_rows(spark, data_dir))


def type_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent non-numeric values in each mostly numeric column."""
    return profiling.find_non_numeric_values(
        _load_county_rows(spark, data_dir), "row_id"
    )


def approx_column_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count, by load month and overall."""
    return sketches.estimate_distinct(
        _load_county_rows(spark, data_dir), date_format("loaded_at", "yyyy-MM")
    )


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each column's numeric values to reveal missing-value sentinels and outliers."""
    return sketches.estimate_quantiles(_load_county_rows(spark, data_dir))


def _load_county_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return county.load(spark, data_dir, "county_rows")
