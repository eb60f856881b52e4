"""Pipeline from raw documents to token records: filter by quality, deduplicate, decontaminate, mix and export.

Each stage is a function of ``(spark, docs, data_dir)``, where ``data_dir`` holds the ``labels`` and ``benchmark``
tables. All but the last return only the columns of ``documents``. Every stage drops rows with a null id, accepts nulls
in ``lang``, ``source`` and ``n_chars``, processes texts of any length in full, and returns no rows for empty input.
Up to the mixing stage, rows that share an id are treated as one document.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from millrace.llm import queries
from millrace.llm.decontamination import flag_contaminated
from millrace.llm.importance import select_by_labels
from millrace.llm.minhash import MinHash, find_near_duplicates
from millrace.llm.mixing import mix_sources
from millrace.llm.tables import no_broadcast, deduplicate_by_key, checkpoint_to_parquet

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents selected by importance resampling. Null and blank texts are dropped."""
    return _filter_documents(
        docs,
        select_by_labels(docs, queries.load_labels(spark, data_dir)).filter("kept"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates. Null and blank texts never count as duplicates."""
    return _filter_documents(
        docs,
        find_near_duplicates(docs, MinHash(shingle_words=5), threshold=0.8).filter(
            "kept"
        ),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item. Null and blank texts are kept."""
    return _filter_documents(
        docs,
        flag_contaminated(docs, queries.load_benchmark(spark, data_dir)).filter(
            "NOT contaminated"
        ),
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return a row each time a document is sampled, truncated to the sampled words. Drops null and blank texts."""
    mixed_df = mix_sources(docs, **queries.MIX_OPTIONS, carry=["lang"]).documents()
    return mixed_df.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write and report on one token record per row, including duplicates. A null text yields only the end token."""
    return queries.round_trip_tokens(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing the output of each to Parquet."""
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, data_dir), name)
    return docs


def _filter_documents(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    selected_ids_df = no_broadcast(
        checkpoint_to_parquet(selected_df.select("doc_id"), "kept")
    )
    return deduplicate_by_key(docs, *DOCUMENT_COLUMNS).join(
        selected_ids_df, "doc_id", "left_semi"
    )
