"""Rewrite a lake's tables to a new location as gzip Parquet: convert CSV tables and compact Parquet tables.

Each output table has one partition per source partition and is registered only after it is fully written. Source
files are not modified. If the catalog cannot distinguish the source folders by their partition values, those values
become regular columns and the table is partitioned by ``source_folder``, which holds the original folder names.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr

from millrace.catalog import views
from millrace.catalog.crawl import Crawl
from millrace.catalog.ddl import PARQUET_OPTIONS, publish_parquet
from millrace.catalog.tables import LakeTable
from millrace.feeds.feed import Feed
from millrace.frames import local_frame, run_concurrently
from millrace.functions import keys
from millrace.functions.headers import unique_names
from millrace.functions.sql import identifier, is_one_of, literal, literals
from millrace.operators.inference import apply_types
from millrace.operators.profiling import summarize_columns
from millrace.operators.skew import broadcast_if_small
from millrace.sinks.tables import cluster_by
from millrace.storage import materialize, check_no_overlap, escape_glob

SOURCE_FOLDER = "source_folder"
FILE_BYTES = 128 << 20

_COLUMN_STATS_SCHEMA = """column_name string, data_type string, n_rows bigint, n_null bigint,
    min_value double, max_value double"""


def convert_csv_tables(crawl: Crawl, target: str, database: str) -> DataFrame:
    """Convert every valid CSV table to Parquet at ``<target>/<table>``, using the types inferred by the crawl.

    Returns the type, row count, null count and numeric range of the written data per table, partition and column.
    """

    def convert_table(table: LakeTable) -> DataFrame:
        return _compute_column_stats(
            table,
            _store(crawl, table, _read_typed_rows(crawl, table), target, database),
        )

    tables = crawl.stored_as("csv")
    specs_df = _map_source_partitions(crawl, tables).select(
        "table_name", "_partition", "partition_spec"
    )
    stats_df = _rewrite_tables(crawl, tables, convert_table, _COLUMN_STATS_SCHEMA)
    return specs_df.join(stats_df, ["table_name", "_partition"]).drop("_partition")


def compact_parquet_tables(
    crawl: Crawl, target: str, database: str, *, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Compact every valid Parquet table to at most ``ceil(n_bytes / file_bytes)`` files per partition.

    If two column names differ only in case, the later one gets a suffix.
    Returns the input file count and size, and the output row and file counts, per table and partition.
    """

    def compact_table(table: LakeTable) -> DataFrame:
        written_df = _store(
            crawl,
            table,
            _repartition_by_file_size(crawl, table, file_bytes),
            target,
            database,
        )
        return written_df.groupBy("_partition").agg(
            count("*"), count_distinct("_metadata.file_path")
        )

    tables = crawl.stored_as("parquet")
    stats_df = _rewrite_tables(
        crawl, tables, compact_table, "rows_after bigint, files_after bigint"
    )
    return (
        _map_source_partitions(crawl, tables)
        .join(stats_df, ["table_name", "_partition"], "left")
        .selectExpr(
            "table_name",
            "partition_spec",
            "n_files AS files_before",
            "n_bytes AS bytes_before",
            "coalesce(rows_after, 0) AS n_rows",
            "coalesce(files_after, 0) AS files_after",
        )
    )


def _rewrite_tables(
    crawl: Crawl,
    tables: Sequence[LakeTable],
    rewrite: Callable[[LakeTable], DataFrame],
    stats_schema: str,
) -> DataFrame:
    """Rewrite the tables concurrently and union their reports (partition values, then ``stats_schema`` columns)."""
    reports = run_concurrently(
        crawl.spark, [partial(rewrite, table) for table in tables]
    )
    named_reports = [
        report.selectExpr(literal(table.name), "*")
        for table, report in zip(tables, reports)
    ]
    schema = f"table_name string, _partition array<string>, {stats_schema}"
    return reduce(DataFrame.union, named_reports, local_frame(crawl.spark, [], schema))


def _store(
    crawl: Crawl, table: LakeTable, df: DataFrame, target: str, database: str
) -> DataFrame:
    """Write and register a table, then read it back from the catalog with its partition values in ``_partition``."""
    check_no_overlap(crawl.spark, target, [crawl.root])
    partition_by = _output_partition_names(table)
    written_df = publish_parquet(
        df, f"{target}/{table.name}", database, table.name, partition_by
    )
    partition_values = f"CAST(array({', '.join(map(identifier, partition_by))}) AS array<string>) AS _partition"
    return written_df.selectExpr("*", partition_values).drop(
        *table.partition_columns, *partition_by
    )


def _output_partition_names(table: LakeTable) -> list[str]:
    return table.partition_names if table.has_regular_partitions else [SOURCE_FOLDER]


def _map_source_partitions(crawl: Crawl, tables: Sequence[LakeTable]) -> DataFrame:
    """Return the source partitions with their output partition values in ``_partition``."""
    is_regular = is_one_of(
        "table_name", [table.name for table in tables if table.has_regular_partitions]
    )
    partition_values = (
        f"IF({is_regular}, partition_values, array(partition_spec)) AS _partition"
    )
    return crawl.partitions(tables).selectExpr("*", partition_values)


def _partition_columns(table: LakeTable) -> str:
    """Build a SQL struct expression of the columns derived from ``partition_spec``."""
    columns = views.partitions_from(table, "partition_spec")
    if not table.has_regular_partitions:
        columns.append(f"partition_spec AS {SOURCE_FOLDER}")
    return f"struct({', '.join(columns)})"


def _read_typed_rows(crawl: Crawl, table: LakeTable) -> DataFrame:
    partition_struct = f"{_partition_columns(table)} AS _placed"
    files_df = (
        crawl.files_of([table])
        .filter("piece = 0")
        .selectExpr("object_key", "path", "n_bytes", partition_struct)
    )
    text_df = (
        Feed(files_df, table.header)
        .text_rows("_placed")
        .toDF("_placed", *table.catalog_columns)
    )
    typed_df = apply_types(
        text_df,
        {name: column.type_name for name, column in table.catalog_columns.items()},
    )
    return cluster_by(
        typed_df.select("*", "_placed.*").drop("_placed"),
        _output_partition_names(table),
        table.n_rows,
    )


def _compute_column_stats(table: LakeTable, written_df: DataFrame) -> DataFrame:
    source_names = ", ".join(
        literals([name, column.name]) for name, column in table.catalog_columns.items()
    )
    stats_df = summarize_columns(written_df, "_partition").drop("n_true")
    return stats_df.withColumn("column_name", expr(f"map({source_names})[column_name]"))


def _repartition_by_file_size(
    crawl: Crawl, table: LakeTable, file_bytes: int
) -> DataFrame:
    """Hash each partition's rows into one bucket per allowed output file. A task writes one file per partition."""
    location = f"{crawl.root}/{table.name}"
    schema = views.data_schema(table)
    object_key = keys.key_of_scanned_file(location)
    column_names = unique_names(schema.names)
    spark = (
        crawl.spark
        if column_names == schema.names
        else _case_sensitive_session(crawl.spark)
    )
    reader = spark.read.schema(schema).options(
        **PARQUET_OPTIONS, recursiveFileLookup=True
    )
    # Hash the row's input split instead of using a random number, so task retries are deterministic.
    split_hash = "xxhash64(_metadata.file_name, _metadata.file_block_start) AS _origin"
    folder = "left(_metadata.file_path, length(_metadata.file_path) - length(_metadata.file_name)) AS _folder"
    scanned_df = reader.parquet(escape_glob(location)).filter(
        f"NOT {keys.is_hidden(object_key)}"
    )
    df = scanned_df.selectExpr("*", split_hash, folder).toDF(
        *column_names, "_origin", "_folder"
    )

    # Parse partition values once per folder, not once per row. Listing the folders reads no data columns.
    partition_spec = keys.partition_spec(keys.key_of_scanned_file(location, "_folder"))
    folders_df = (
        df.select("_folder")
        .distinct()
        .selectExpr("_folder", f"{partition_spec} AS partition_spec")
    )
    partition_lookup_df = folders_df.join(
        crawl.partitions([table]), "partition_spec"
    ).selectExpr(
        "_folder",
        f"{_partition_columns(table)} AS _placed",
        f"ceil(n_bytes / {file_bytes}) AS _n_files",
    )
    n_tasks = max(
        crawl.spark.sparkContext.defaultParallelism, 2 * table.n_bytes // file_bytes
    )
    return (
        df.join(broadcast_if_small(materialize(partition_lookup_df))[0], "_folder")
        .repartition(n_tasks, "_folder", expr("pmod(_origin, _n_files)"))
        .selectExpr(*map(identifier, column_names), "_placed.*")
    )


def _case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Create a session with the configuration of ``spark`` and case sensitivity enabled."""
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, "spark.sql.caseSensitive": "true"}.items():
        if session.conf.get(name, None) != value:
            session.conf.set(name, value)
    return session
