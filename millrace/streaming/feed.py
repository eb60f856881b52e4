"""Convert incoming feed objects to Parquet using a declared schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.feeds.feed import Feed
from millrace.frames import with_column_evaluated_once, replace_columns
from millrace.functions import cells, dialect
from millrace.functions.sql import identifier
from millrace.operators.declared import convert_unless_rejected, first_bad_column
from millrace.sinks.tables import DEFAULT_GZIP_LEVEL, gzip_options
from millrace.streaming import runner


class FeedStream:
    """Writes typed records to a Parquet table partitioned by ``upload_month``, and quarantines invalid input.

    ``types`` maps the feed's columns, in header order, to their types, which cannot be inferred from a stream.
    Both outputs are partitions of one file sink, so each object is parsed once and both commit together.
    """

    def __init__(self, spark: SparkSession, target: str, types: Mapping[str, str]):
        self._spark = spark
        self._target = target
        self._types = types

    def start(self, objects: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Ingest a stream of ``object_key, uploaded_at, body``. There is no watermark, so late data is not dropped."""
        writer = (
            self._routed(objects)
            .writeStream.format("parquet")
            .partitionBy("route", "upload_month")
        )
        return runner.start(
            writer.options(path=self._target, **gzip_options(DEFAULT_GZIP_LEVEL)),
            self._target,
            interval,
        )

    def rows(self) -> DataFrame:
        return self._read("rows").selectExpr(
            "object_key", "upload_month", *map(identifier, self._types)
        )

    def quarantine(self) -> DataFrame:
        """Return rejected objects with their ``reason``, and rejected records with ``bad_<column>`` and raw text."""
        quarantined = self._read("quarantine")
        return quarantined.selectExpr(
            "object_key", "upload_month", "_reason AS reason", "_record AS record"
        )

    def _routed(self, objects: DataFrame) -> DataFrame:
        feed = Feed(objects, list(self._types))
        month_expr = "date_format(uploaded_at, 'yyyy-MM') AS upload_month"
        checked_df = feed.parsed.selectExpr(
            "object_key", month_expr, f"{feed.verdict} AS _verdict", "records"
        )
        # Emit one null record for each rejected object, which becomes its quarantine row.
        records = checked_df.selectExpr(
            "*", "explode(IF(_verdict = 'accepted', records, array(NULL))) AS _record"
        )
        raw_df = with_column_evaluated_once(
            records, "_fields", dialect.fields("_record")
        ).selectExpr(
            "*",
            *(
                f"get(_fields, {index}) AS {identifier(name)}"
                for index, name in enumerate(self._types)
            ),
        )
        reason_expr = f"IF(_verdict = 'accepted', concat('bad_', {first_bad_column(self._types)}), _verdict)"
        typed_df = replace_columns(
            with_column_evaluated_once(raw_df, "_reason", reason_expr),
            convert_unless_rejected("_reason IS NOT NULL", self._types),
        )
        return typed_df.selectExpr(
            "object_key",
            *map(identifier, self._types),
            "_reason",
            "IF(_reason IS NULL, NULL, _record) AS _record",
            "IF(_reason IS NULL, 'rows', 'quarantine') AS route",
            "upload_month",
        )

    def _read(self, route: str) -> DataFrame:
        typed_cols = [
            f"{identifier(name)} {cells.spark_type(data_type)}"
            for name, data_type in self._types.items()
        ]
        string_cols = [
            f"{name} string"
            for name in ("object_key", "_reason", "_record", "route", "upload_month")
        ]
        return (
            self._spark.read.schema(", ".join(typed_cols + string_cols))
            .parquet(self._target)
            .filter(f"route = '{route}'")
        )
