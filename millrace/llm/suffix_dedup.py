"""Remove every repeated byte string of a given length from a corpus, using merged Burrows-Wheeler transforms (BWTs).

1. Winnowing filters out windows that cannot repeat and groups the rest into families by the first occurrence of their
   anchor. Identical windows share a family, as do adjacent windows of a copied passage. Each run of windows in one
   family is extracted as a segment, and identical segments are deduplicated and counted.
2. Families are packed into buckets of bounded size, and each bucket's segments are hash-partitioned into shards.
3. Each shard's suffixes are sorted once to build its BWT.
4. One task merges each bucket's BWTs, without needing the original texts. The merge gives the common prefixes of
   adjacent suffixes, and an interval of suffixes that share a full window is a repeat.
5. Large families span multiple buckets, which is necessary to handle skew. Their intervals are matched by fingerprint.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    length,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from millrace.llm.arrays import (
    to_list_array,
    bytes_of,
    lengths_to_offsets,
    positions_to_rows,
    slice_text_batches,
    find_true_runs,
)
from millrace.llm.bwt import Merge, transform
from millrace.llm.seeds import (
    chain_seeds,
    find_shared_seeds,
    span_lists,
    units_in_spans,
    with_spans,
)
from millrace.llm.tables import (
    repartition_by_keys,
    evaluate_once,
    no_broadcast,
    join_totals,
    deduplicate_by_key,
    checkpoint_to_parquet,
    with_offsets,
)

_SHARDS_SCHEMA = "bucket long, symbols binary, stretches array<struct<digest:binary,n_copies:long,is_split:boolean>>"
_INTERVALS_SCHEMA = "digest binary, skip int, n_windows int, fingerprint binary"
_RESULT_SCHEMA = "doc_id long, kept binary, n_bytes long, n_removed long, spans array<struct<start:int,end:int>>"

# Families and segments are split at multiples of this many bytes, so long documents are also spread across tasks.
_PAGE_BYTES = 1 << 14
_SLICE_BYTES = 1 << 20


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    window: int = 200,
    anchor_bytes: int = 64,
    bucket_bytes: int = 1 << 18,
    n_shards: int = 4,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a sequence of ``window`` consecutive bytes that also occurs elsewhere.

    All occurrences are removed, including overlapping ones within a text, and all are evaluated on the original input.
    Returns ``doc_id``, ``kept`` (binary, since a removal may split a character), ``n_bytes``, ``n_removed`` and
    ``spans`` (maximal removed runs as half-open ranges). The other options only affect performance: merging
    ``n_shards`` transforms uses at most about 400 times ``bucket_bytes`` of memory.

    Null and empty texts produce empty output, texts shorter than a window are unchanged, and longer identical texts
    are all emptied. Long texts are searched in full. Rows with a null id are dropped, and rows sharing an id count as
    one document rather than as repeats. Other columns are ignored. Empty input returns no rows.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    seeds = find_shared_seeds(docs, bytes_of, min(anchor_bytes, window), window)
    segments = checkpoint_to_parquet(
        _extract_segments(docs, seeds, window), "stretches"
    )
    sharded = _assign_buckets(segments, bucket_bytes).withColumn(
        "shard", pmod(xxhash64("digest"), lit(n_shards))
    )
    shards = (
        repartition_by_keys(sharded, "bucket", "shard")
        .groupBy("bucket", "shard")
        .applyInArrow(_transform_shard, _SHARDS_SCHEMA)
    )
    shards_by_bucket = repartition_by_keys(shards, "bucket").groupBy("bucket")
    intervals = checkpoint_to_parquet(
        shards_by_bucket.applyInArrow(
            lambda bucket: _merge_bucket(bucket, window), _INTERVALS_SCHEMA
        ),
        "intervals",
    )

    candidates = intervals.filter("fingerprint IS NOT NULL")
    shared_fingerprints = candidates.groupBy("fingerprint").count().filter("count > 1")
    repeats = intervals.filter("fingerprint IS NULL").unionByName(
        join_totals(candidates, shared_fingerprints, "fingerprint", "left_semi")
    )
    spans = join_totals(
        segments.select("doc_id", "first", "digest"),
        _merge_intervals(repeats),
        "digest",
    ).selectExpr(
        "doc_id",
        "first + skip AS start",
        f"first + skip + n_windows + {window - 1} AS end",
    )
    return with_spans(docs, spans).mapInArrow(_remove_spans, _RESULT_SCHEMA)


def _extract_segments(docs: DataFrame, seeds: DataFrame, window: int) -> DataFrame:
    paged_seeds = seeds.selectExpr(
        "*",
        f"xxhash64(source_id, source_at div {_PAGE_BYTES}) AS family",
        f"first div {_PAGE_BYTES} AS page",
    )
    run = struct("family", "first", "n_windows")
    runs = (
        chain_seeds(paged_seeds, "family", "page")
        .groupBy("doc_id")
        .agg(collect_list(run).alias("runs"))
    )
    return (
        docs.join(no_broadcast(checkpoint_to_parquet(runs, "runs")), "doc_id")
        .select(
            "doc_id", "runs", evaluate_once(col("text").cast("binary")).alias("text")
        )
        .select("doc_id", "text", inline("runs"))
        .selectExpr(
            "doc_id",
            "family",
            "first",
            f"substring(text, first + 1, n_windows + {window - 1}) AS content",
        )
        .withColumn("digest", unhex(sha2("content", 256)))
    )


def _assign_buckets(segments: DataFrame, bucket_bytes: int) -> DataFrame:
    """Deduplicate segments and add ``n_copies``, ``bucket`` and ``is_split`` (whether the family may span buckets)."""
    distinct_segments = segments.groupBy("family", "digest", "content").agg(
        count("*").alias("n_copies")
    )
    distinct_segments = checkpoint_to_parquet(
        distinct_segments.withColumn("n_bytes", length("content")), "distinct-stretches"
    )
    sizes = distinct_segments.select("family", "digest", "n_bytes")
    segment_offsets = checkpoint_to_parquet(
        with_offsets(sizes, ["family", "digest"], col("n_bytes")), "offsets"
    )
    families = segment_offsets.groupBy("family").agg(
        F.min("offset").alias("family_offset"),
        (F.sum("n_bytes") > bucket_bytes // 2).alias("is_split"),
    )
    buckets = join_totals(segment_offsets, families, "family").selectExpr(
        "digest",
        "is_split",
        f"IF(is_split, offset, family_offset) div {bucket_bytes} AS bucket",
    )
    return distinct_segments.join(no_broadcast(buckets), "digest")


def _transform_shard(stretches: pa.Table) -> pa.Table:
    symbols = transform(*bytes_of(stretches["content"].combine_chunks()))
    metadata = (
        stretches.select(["digest", "n_copies", "is_split"])
        .to_struct_array()
        .combine_chunks()
    )
    metadata_list = to_list_array(metadata, lengths_to_offsets([len(metadata)]))
    return pa.table(
        {
            "bucket": stretches["bucket"][:1],
            "symbols": [symbols.tobytes()],
            "stretches": metadata_list,
        }
    )


def _merge_bucket(shards: pa.Table, window: int) -> pa.Table:
    """Return each segment's runs of repeated windows, plus a fingerprinted window per interval of a split family."""
    transforms = [
        np.frombuffer(symbols, np.uint16) for symbols in shards["symbols"].to_pylist()
    ]
    segments = shards["stretches"].combine_chunks().flatten()
    merge = Merge.of(transforms, window)
    segment_indices, suffix_lengths = merge.locate()
    offsets = lengths_to_offsets(np.bincount(segment_indices))
    positions = offsets[segment_indices + 1] - 1 - suffix_lengths

    rows = merge.interleave[suffix_lengths[merge.interleave] >= window]
    is_interval_start = np.append(
        True, merge.common_prefixes(rows[:-1], rows[1:]) < window
    )
    n_copies = np.add.reduceat(
        segments.field("n_copies").to_numpy()[segment_indices[rows]],
        np.flatnonzero(is_interval_start),
    )
    is_repeat = np.zeros(len(positions), bool)
    is_repeat[positions[rows]] = n_copies[np.cumsum(is_interval_start) - 1] > 1
    starts, ends = find_true_runs(is_repeat, offsets)

    content = np.empty(len(positions), np.uint8)
    content[positions - 1] = np.concatenate(transforms) - 1
    first_rows = rows[is_interval_start]
    candidate_starts = np.sort(
        positions[
            first_rows[
                np.asarray(segments.field("is_split"))[segment_indices[first_rows]]
            ]
        ]
    )
    fingerprints = [
        xxhash.xxh3_128_digest(content[start : start + window])
        for start in candidate_starts.tolist()
    ]

    output_starts = np.concatenate([starts, candidate_starts])
    output_segment_indices = positions_to_rows(offsets, output_starts)
    return pa.table(
        {
            "digest": segments.field("digest").take(output_segment_indices),
            "skip": (output_starts - offsets[output_segment_indices]).astype(np.int32),
            "n_windows": np.concatenate(
                [ends - starts, np.ones_like(candidate_starts)]
            ).astype(np.int32),
            "fingerprint": pa.array([None] * len(starts) + fingerprints, pa.binary()),
        }
    )


def _merge_intervals(repeats: DataFrame) -> DataFrame:
    """Merge a segment's overlapping and adjacent window runs before they are joined to each of its copies."""
    window_spec = "PARTITION BY digest ORDER BY skip, n_windows"
    previous_max_end = f"max(skip + n_windows) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        repeats.selectExpr(
            "digest", "skip", "n_windows", f"skip > {previous_max_end} AS after_gap"
        )
        .selectExpr("*", f"count_if(after_gap) OVER ({window_spec}) AS run")
        .groupBy("digest", "run")
        .agg(
            expr("min(skip) AS skip"),
            expr("max(skip + n_windows) - min(skip) AS n_windows"),
        )
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        content, offsets = bytes_of(batch["text"])
        is_removed = units_in_spans(batch["spans"], offsets)
        output_offsets = lengths_to_offsets(~is_removed)[offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "kept": [
                    doc_bytes.tobytes()
                    for doc_bytes in np.split(
                        content[~is_removed], output_offsets[1:-1]
                    )
                ],
                "n_bytes": np.diff(offsets),
                "n_removed": np.diff(offsets - output_offsets),
                "spans": span_lists(is_removed, offsets),
            }
        )
