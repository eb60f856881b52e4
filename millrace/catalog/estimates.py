"""Estimate the row counts of a lake's tables from a sample of their files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from millrace.catalog.files import data_files, inspect_files
from millrace.operators.skew import broadcast_if_small
from millrace.storage import materialize

_STRATUM_COLUMNS = ["table_name", "claimed"]

# Accept an estimate only if at least this many files were sampled and this many standard errors fit the tolerance.
_MIN_SAMPLE_SIZE = 30
_STANDARD_ERRORS = 5


def estimate_rows(
    objects_df: DataFrame, *, sample_files: int = 256, tolerance: float = 0.15
) -> DataFrame:
    """Return each table's exact ``n_files`` and ``n_bytes``, and ``est_rows``, the estimated rows in readable files.

    Samples about ``sample_files`` files per table and file extension by hashing their keys, with probability
    proportional to size. The estimate is extrapolated from their rows per byte, so parsing cost does not grow with
    the lake. Falls back to an exact count where the sample variance is too high to meet ``tolerance``.
    """
    files_df = data_files(objects_df)
    sizes_df = materialize(
        files_df.groupBy(*_STRATUM_COLUMNS).agg(
            count("*").alias("n_files"), F.sum("n_bytes").alias("all_bytes")
        )
    )
    inclusion_probability = (
        f"least(1D, try_divide(double(n_bytes) * {sample_files}, all_bytes))"
    )
    sample_df = (
        files_df.join(broadcast_if_small(sizes_df)[0], _STRATUM_COLUMNS)
        .withColumn(
            "chance",
            expr(f"IF(n_files <= {sample_files}, 1D, {inclusion_probability})"),
        )
        .filter("pmod(xxhash64(object_key), 1000000007) / 1000000007D < chance")
    )
    estimates_df = materialize(
        sizes_df.join(
            _extrapolate(inspect_files(sample_df), tolerance), _STRATUM_COLUMNS, "left"
        )
    )
    fallback_df, n_fallback = broadcast_if_small(
        estimates_df.filter("n_rows IS NULL AND all_bytes > 0").select(
            *_STRATUM_COLUMNS
        )
    )
    if n_fallback:
        exact_counts_df = inspect_files(
            files_df.join(fallback_df, _STRATUM_COLUMNS, "left_semi")
        ).select("table_name", "n_rows")
        estimates_df = estimates_df.unionByName(
            exact_counts_df, allowMissingColumns=True
        )
    return estimates_df.groupBy("table_name").agg(
        expr("sum(n_files) AS n_files"),
        expr("sum(all_bytes) AS n_bytes"),
        expr("coalesce(sum(n_rows), 0) AS est_rows"),
    )


def _extrapolate(sample_df: DataFrame, tolerance: float) -> DataFrame:
    """Estimate ``n_rows`` per stratum, or null if unreliable. Files sampled with probability 1 are counted exactly."""
    rows_per_byte = "IF(chance < 1, n_rows / n_bytes, NULL)"
    error_margin = f"{_STANDARD_ERRORS} * other_bytes * spread / sqrt(n_drawn)"
    estimate = "sure_rows + other_bytes * density"
    is_reliable = f"n_drawn >= {_MIN_SAMPLE_SIZE} AND density > 0 AND {error_margin} <= {tolerance} * ({estimate})"
    n_rows = f"""CASE
        WHEN other_bytes = 0 THEN sure_rows
        WHEN {is_reliable} THEN bigint(rint({estimate})) END"""
    return (
        sample_df.groupBy(
            *_STRATUM_COLUMNS, "all_bytes", "object_key", "n_bytes", "chance"
        )
        .agg(F.sum("n_rows").alias("n_rows"))
        .groupBy(*_STRATUM_COLUMNS, "all_bytes")
        .agg(
            expr("sum(IF(chance = 1, n_rows, 0)) AS sure_rows"),
            expr("all_bytes - sum(IF(chance = 1, n_bytes, 0)) AS other_bytes"),
            expr(f"count({rows_per_byte}) AS n_drawn"),
            expr(f"avg({rows_per_byte}) AS density"),
            expr(f"stddev({rows_per_byte}) AS spread"),
        )
        .selectExpr(*_STRATUM_COLUMNS, f"{n_rows} AS n_rows")
    )
