"""Example queries that apply each corpus operator to the tables in a directory and summarize the output.

The tables are ``documents``, ``labels`` (binary quality labels for some documents), ``benchmark`` (items to exclude
from training data) and ``pages`` (raw web pages).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from millrace.llm.decontamination import flag_contaminated
from millrace.llm.importance import select_by_labels
from millrace.llm.language import fit_languages, identify_languages
from millrace.llm.minhash import MinHash, find_near_duplicates
from millrace.llm.mixing import mix_sources
from millrace.llm.quality_rules import apply_rules
from millrace.llm.substring_dedup import remove_repeated_passages
from millrace.llm.suffix_dedup import remove_repeated_bytes
from millrace.llm.token_records import read_token_records, write_token_records
from millrace.llm.tokenizing import TextEncoder
from millrace.llm.warc import read_warc, write_warc
from millrace.sources.tables import load_table
from millrace.storage import scratch_folder

# Cycle weights 3, 1, 2 over the sources and target 1.5x the corpus size, with at most two epochs per source.
MIX_OPTIONS = {"weights": (3, 1, 2), "total_ratio": 1.5, "max_epochs": 2}
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return load_table(spark, f"{data_dir}/documents.parquet", schema, spread=True)


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, f"{data_dir}/labels.parquet", "doc_id long, quality int")


def load_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(
        spark, f"{data_dir}/benchmark.parquet", "item_id long, text string"
    )


def load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(
        spark, f"{data_dir}/pages.parquet", "page_id long, url string, html string"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    return mix_sources(documents(spark, data_dir), **MIX_OPTIONS).usage()


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, then read them back and summarize each record."""
    return round_trip_tokens(documents(spark, data_dir))


def round_trip_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Export ``docs`` to a scratch directory and read ``doc_id, start, n_tokens, ids_crc32`` back from the files."""
    spark = docs.sparkSession
    encoder = TextEncoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        by_word=True,
    )
    output_dir = scratch_folder(spark, "token-records")
    write_token_records(docs, output_dir, encoder, end_id=END_ID)
    return read_token_records(spark, output_dir).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. ``held_out`` flags the 25% of documents excluded from training."""
    docs = documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    return identify_languages(docs, fit_languages(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").cast("long").alias("n_spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigram sets have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        documents(spark, data_dir), MinHash(shingle_words=2), threshold=0.8
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with changed values."""
    flagged = flag_contaminated(
        documents(spark, data_dir), load_benchmark(spark, data_dir)
    )
    return flagged.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(item_ids)) AS n_items",
        "n_matched",
        "n_changed",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once in the corpus."""
    return remove_repeated_bytes(documents(spark, data_dir), window=200).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default quality rules. ``base_failed`` flags documents that are too short or mostly repetition."""
    return apply_rules(documents(spark, data_dir)).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed",
        "kept AND NOT base_failed AS kept",
        "concat_ws(',', failed_rules) AS failed_rules",
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to those labelled high quality, and flag those kept by importance resampling."""
    return select_by_labels(documents(spark, data_dir), load_labels(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files, then read them back and summarize each record."""
    output_dir = scratch_folder(spark, "warc")
    write_warc(load_pages(spark, data_dir), output_dir)
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 20-word passages that occur earlier in the corpus."""
    return remove_repeated_passages(documents(spark, data_dir), window=20).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )
