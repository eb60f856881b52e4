"""Write a DataFrame as gzip Parquet or gzip CSV.

Both formats use Spark's native writer, so the cluster's commit protocol discards output from failed and duplicate task
attempts. Targets are replaced as described in :mod:`millrace.sinks.publishing` and must not overlap the DataFrame's
input paths. Spark does not track files read through a listing, so pass those paths in ``inputs``.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from millrace.functions.sql import identifier
from millrace.sinks.publishing import publishing
from millrace.storage import get_input_locations

# Exports use maximum compression. Working tables use zlib's default level, which takes about two thirds of
# the write time and produces about 1% larger files.
MAX_GZIP_LEVEL = 9
DEFAULT_GZIP_LEVEL = 6

# Target number of rows per write task.
ROWS_PER_TASK = 500_000

# Hadoop's names for the zlib levels 0 to 9.
_ZLIB_LEVELS = "NO_COMPRESSION BEST_SPEED TWO THREE FOUR FIVE SIX SEVEN EIGHT BEST_COMPRESSION".split()

# Spark's defaults escape quotes with a backslash, drop a NUL next to a quote, rewrite quoted line breaks, trim
# values and truncate timestamps to milliseconds.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class ConversionResult:
    """A job's output, read back from storage: the table and the ``object_key, reason`` of each rejected object."""

    table: DataFrame
    rejected: DataFrame


def gzip_options(level: int) -> dict[str, str]:
    """Return the writer options for a gzip compression level from 0 to 9."""
    if level not in range(len(_ZLIB_LEVELS)):
        raise ValueError(f"The gzip level must be 0 to 9, not {level!r}")
    return {"compression": "gzip", "zlib.compress.level": _ZLIB_LEVELS[level]}


def write_parquet(
    frame: DataFrame,
    target: str,
    *,
    partition_by: Sequence[str] = (),
    level: int = MAX_GZIP_LEVEL,
    inputs: Iterable[str] = (),
) -> None:
    """Replace ``target`` with ``frame`` written as Parquet. Does not repartition; see :func:`cluster_by`."""
    _write(frame, target, inputs, "parquet", partition_by, gzip_options(level))


def write_csv(
    frame: DataFrame,
    target: str,
    *,
    partition_by: Sequence[str] = (),
    max_file_rows: int = 0,
    level: int = MAX_GZIP_LEVEL,
    inputs: Iterable[str] = (),
) -> None:
    """Replace ``target`` with CSV files, each with a header and at most ``max_file_rows`` rows (0 for no limit).

    All values round-trip through :func:`read_csv_export`, except that empty strings become null.
    """
    options = (
        CSV_OPTIONS | gzip_options(level) | {"maxRecordsPerFile": str(max_file_rows)}
    )
    if len(frame.columns) - len(partition_by) == 1:
        # In a single-column file, an unquoted null or all-space value would be skipped as a blank line.
        options["quoteAll"] = "true"
    _write(frame, target, inputs, "csv", partition_by, options)


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`. Malformed values raise an error instead of becoming null."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, mode="FAILFAST").csv(path)


def cluster_by(frame: DataFrame, columns: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``columns`` before a partitioned write of ``n_rows`` rows, to reduce files per partition.

    A rebalance splits skewed keys across tasks. It also coalesces small partitions, which would leave one task writing
    all of a small table's files, so tables that fit in a single task are hash partitioned instead.
    """
    keys = [expr(identifier(name)) for name in columns]
    if not keys:
        return frame
    if n_rows <= ROWS_PER_TASK:
        return frame.repartition(
            frame.sparkSession.sparkContext.defaultParallelism, *keys
        )
    return frame.hint("rebalance", *keys)


def save_rejected(rejected_df: DataFrame, target: str) -> DataFrame:
    """Write a job's rejection report to a hidden directory under ``target`` and read it back."""
    report_dir = f"{target}/_reports/rejected"
    write_parquet(rejected_df.hint("rebalance"), report_dir)
    return rejected_df.sparkSession.read.schema(rejected_df.schema).parquet(report_dir)


def _write(
    frame: DataFrame,
    target: str,
    inputs: Iterable[str],
    format_name: str,
    partition_by: Sequence[str],
    options: dict,
) -> None:
    with publishing(
        frame.sparkSession,
        target,
        [*inputs, *get_input_locations(frame)],
        commits_itself=True,
    ) as output_dir:
        frame.write.mode("append").format(format_name).options(**options).partitionBy(
            *partition_by
        ).save(output_dir)
