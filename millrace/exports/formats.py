"""Export one table in every format to compare output sizes and round-trip results."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from millrace.frames import local_frame, run_concurrently
from millrace.records.archives import read_archive, write_archive
from millrace.records.layout import infer_layout
from millrace.sinks.tables import (
    MAX_GZIP_LEVEL,
    read_csv_export,
    write_csv,
    write_parquet,
)
from millrace.storage import Location

FORMATS = ("parquet", "csv", "records")


class Exporter:
    """Writes a table under ``target`` in any supported format.

    ``packable_df`` is the same table with nulls filled wherever the binary record format cannot represent them.
    """

    def __init__(self, df: DataFrame, packable_df: DataFrame, target: str):
        self._spark = df.sparkSession
        self._table = df
        self._packable = packable_df
        self._layout = infer_layout(packable_df)
        self._target = target

    def export(self, format_name: str, level: int = MAX_GZIP_LEVEL) -> DataFrame:
        """Write the table with the given format and gzip level, then read it back."""
        folder = self._folder(format_name, level)
        if format_name == "parquet":
            write_parquet(self._table, folder, level=level)
            return self._spark.read.schema(self._table.schema).parquet(folder)
        if format_name == "csv":
            write_csv(self._table, folder, level=level)
            return read_csv_export(self._spark, folder, self._table.schema)
        if format_name == "records":
            write_archive(self._packable, folder, self._layout, level=level)
            return read_archive(self._spark, folder)
        raise ValueError(f"The format must be one of {FORMATS}, not {format_name!r}")

    def export_all(self) -> dict[str, DataFrame]:
        """Export every format and return the data read back, keyed by format name."""
        return dict(
            zip(
                FORMATS,
                run_concurrently(
                    self._spark, [partial(self.export, name) for name in FORMATS]
                ),
            )
        )

    def compare_sizes(self, levels: Sequence[int] = (1, 6, 9)) -> DataFrame:
        """Return total bytes, bytes per row and the ratio to the smallest export for each format and gzip level."""
        variants = [(name, level) for name in FORMATS for level in levels]
        sizes = run_concurrently(
            self._spark, [partial(self._stored_bytes, *variant) for variant in variants]
        )
        n_rows = self._table.count()
        return local_frame(
            self._spark,
            [
                (
                    *variant,
                    n_rows,
                    size,
                    size / n_rows if n_rows else None,
                    size / min(sizes),
                )
                for variant, size in zip(variants, sizes)
            ],
            "format string, gzip_level int, n_rows bigint, n_bytes bigint, bytes_per_row double, times_smallest double",
        )

    def _stored_bytes(self, format_name: str, level: int) -> int:
        self.export(format_name, level)
        _, n_bytes = Location(self._spark, self._folder(format_name, level)).usage()
        return n_bytes

    def _folder(self, format_name: str, level: int) -> str:
        return f"{self._target}/{format_name}-gzip{level}"
