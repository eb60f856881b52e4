"""Build per-file validation reports for data providers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr

from millrace.feeds.feed import Feed
from millrace.functions import dialect


def validate(feed: Feed) -> DataFrame:
    """Return one row per object with its validation status, short and long record counts, and encoding flags.

    Field counts are compared with the object's own header, and ``first_long`` is a 1-based data record index. The
    counts are null for objects that cannot be split into records.
    """
    n_fields = f"transform(records, _record -> {dialect.field_count('_record')})"
    with_widths = feed.parsed.selectExpr(
        "*", f"IF(fault IS NULL OR fault = 'long_row', {n_fields}, NULL) AS widths"
    )
    piece_stats = with_widths.selectExpr(
        "*",
        f"{feed.verdict} AS verdict",
        f"{dialect.has_bom('first_bytes')} AS has_bom",
        "array_size(widths) AS n_records",
        "array_size(filter(widths, n -> n < size(header))) AS n_short",
        "array_size(filter(widths, n -> n > size(header))) AS n_long",
        "array_position(transform(widths, n -> n > size(header)), true) AS first_long",
    )
    record_offset = (
        "sum(n_records) OVER (PARTITION BY object_key ORDER BY piece) - n_records"
    )
    return (
        piece_stats.withColumn(
            "first_long", expr(f"nullif(first_long, 0) + {record_offset}")
        )
        .groupBy("object_key", "verdict")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_records", "n_short", "n_long")),
            F.min("first_long").alias("first_long"),
            *(bool_or(name).alias(name) for name in ("has_bom", "bad_utf8")),
        )
    )
