"""Test that exports stay correct when every write task fails once. Retries need a separate SparkSession, hence a subprocess."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor

from pyspark import TaskContext
from pyspark.sql import SparkSession

from millrace.llm import queries, shards, token_records, warc
from tests.llm import plain
from tests.llm.corpora import edge_case_tables, edge_case_texts
from tests.support import assert_same_rows


def export_with_retries(data_dir):
    def write_shards_with_injected_failure(rows, folder, write, entry):
        def write_and_fail_once(shard, batches):
            yield from write(shard, batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")

        return shards.write_shards(rows, folder, write_and_fail_once, entry)

    token_records.write_shards = warc.write_shards = write_shards_with_injected_failure
    builder = SparkSession.builder.master("local[2,2]").config(
        "spark.ui.enabled", "false"
    )
    with builder.config("spark.sql.shuffle.partitions", "2").getOrCreate() as spark:
        spark.sparkContext.setLogLevel("OFF")
        return [
            query(spark, data_dir).collect()
            for query in (queries.token_records, queries.archived_pages)
        ]


def test_exports_are_idempotent_under_task_retries(corpus_dirs):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        tokens, pages = pool.submit(
            export_with_retries, corpus_dirs["awkward"]
        ).result()
    assert_same_rows(tokens, plain.token_records(edge_case_texts().items()))
    assert_same_rows(
        pages,
        plain.archived_pages(
            {page_id: html for page_id, _, html in edge_case_tables()["pages"]}
        ),
    )
