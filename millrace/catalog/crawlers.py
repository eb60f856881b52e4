"""Named crawlers, each configured by a row with its ``crawler_name`` and the ``folders`` to crawl."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr

from millrace.catalog.register import crawl_and_register
from millrace.frames import local_frame
from millrace.functions.sql import literal


def start_crawler(
    definitions_df: DataFrame, name: str, root: str, database: str
) -> DataFrame:
    """Run one crawler to completion and return its result. Raises ``LookupError`` if the name is unknown."""
    crawler_df = definitions_df.filter(f"crawler_name = {literal(name)}")
    if crawler_df.isEmpty():
        raise LookupError(f"There is no crawler called {name!r}")
    return run_crawlers(crawler_df, root, database)


def run_crawlers(definitions_df: DataFrame, root: str, database: str) -> DataFrame:
    """Run all crawlers over the lake at ``root`` and register their valid tables. A shared table is crawled once.

    Returns one row per crawler with its counts of valid, broken and empty or missing folders, the partition and row
    counts of the valid tables, and ``failures``, a map from each broken table to its error. ``status`` is ``empty``
    if no table was found, ``failed`` if all were broken, ``partial`` if some were, and otherwise ``succeeded``.
    """
    exploded_folders = "explode_outer(array_distinct(array_compact(folders)))"
    crawler_tables_df = definitions_df.selectExpr(
        "crawler_name", f"{exploded_folders} AS table_name"
    )
    folders = crawler_tables_df.agg(collect_set("table_name")).first()[0]
    crawl = crawl_and_register(
        definitions_df.sparkSession, root, database, folders
    ).crawl
    partitions_by_table = crawl.partitions().groupBy("table_name")
    valid_df = partitions_by_table.agg(
        expr("count(*) AS n_partitions"), expr("sum(n_rows) AS n_rows")
    )
    failed_df = local_frame(
        crawl.spark, crawl.broken.items(), "table_name string, error string"
    )
    failures = (
        "collect_list(struct(table_name, error)) FILTER (WHERE error IS NOT NULL)"
    )
    status = """CASE WHEN n_tables + n_failed = 0 THEN 'empty' WHEN n_tables = 0 THEN 'failed'
                     WHEN n_failed > 0 THEN 'partial' ELSE 'succeeded' END"""
    return (
        crawler_tables_df.join(
            valid_df.unionByName(failed_df, allowMissingColumns=True),
            "table_name",
            "left",
        )
        .groupBy("crawler_name")
        .agg(
            expr("count(n_partitions) AS n_tables"),
            expr("count(error) AS n_failed"),
            expr("count(table_name) - count(n_partitions) - count(error) AS n_absent"),
            expr("coalesce(sum(n_partitions), 0) AS n_partitions"),
            expr("coalesce(sum(n_rows), 0) AS n_rows"),
            expr(f"map_from_entries({failures}) AS failures"),
        )
        .selectExpr("crawler_name", f"{status} AS status", "* EXCEPT (crawler_name)")
    )
