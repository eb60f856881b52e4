"""Select documents that resemble a target set using importance resampling.

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams, one to the target and one to the full corpus. A
document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and
taking the top ``k`` samples ``k`` documents without replacement, in proportion to their weights. See Xie et al.,
"Data Selection for Language Models via Importance Resampling".
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc_nulls_last,
    expr,
    lit,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)

from millrace.llm.arrays import bytes_of, change_mask, ngram_hashes, slice_text_batches
from millrace.llm.tables import (
    no_broadcast,
    deduplicate_by_key,
    checkpoint_to_parquet,
    with_offsets,
)
from millrace.llm.word_arrays import string_hashes

_SLICE_BYTES = 1 << 20
_SPACE, _PUNCTUATION, _LETTER = range(3)
# Sentinel for a token equal to the previous one. Hashing would otherwise spread such repeats across all buckets.
_REPEAT_MARKER = np.uint64(1)
# Counts within this many standard deviations of the expected value are noise. Set high because word counts are bursty.
_NOISE_DEVIATIONS = 5


def select_by_labels(
    docs: DataFrame, labels: DataFrame, *, seed: int = 0, **options
) -> DataFrame:
    """Resample the corpus, targeting documents with a quality of 1 in ``labels`` (``doc_id, quality``).

    Returns ``doc_id, n_tokens, log_weight, rank, kept``. The sample size is the estimated number of good documents in
    the corpus. The estimate is stratified by weight (above or below 1), which is far more accurate than using the
    overall positive rate of the labels. See ``importance_weights`` for the options.

    Null, empty and blank texts are never selected, duplicate texts are sampled independently, and long texts are not
    truncated. Null labels and labels for missing or blank documents are ignored, and the better of conflicting labels
    is used. With no labels, all non-blank texts are selected. Rows with a null id are dropped, and the rest are
    deduplicated by id. Other columns are ignored. Empty input returns no rows.
    """
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(int(quality = 1)) AS is_good"))
    )
    weights = importance_weights(docs, doc_labels.filter("is_good = 1"), **options)
    strata = (
        weights.filter("n_tokens > 0")
        .join(no_broadcast(doc_labels), "doc_id", "left")
        .groupBy(col("log_weight") > 0)
        .agg(expr("count(*) * coalesce(avg(is_good), 1) AS n_good"))
    )
    return gumbel_top_k(
        weights, round(sum(stratum.n_good for stratum in strata.collect())), seed
    )


def importance_weights(
    docs: DataFrame,
    target: DataFrame,
    *,
    n_buckets: int = 10_000,
    max_examples: int = 200_000,
) -> DataFrame:
    """Compute each document's ``n_tokens`` and ``log_weight``, targeting the ``doc_id`` values in ``target``.

    The corpus model is fitted on every text. The target model is fitted on up to ``max_examples`` documents, sampled
    by id hash. Only those ids are broadcast, and no text is shuffled. The log weight is 0 for texts without tokens,
    and for all texts if the target is empty.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    target_ids = (
        target.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    flagged_docs = docs.join(
        broadcast(target_ids.withColumn("is_target", lit(True))), "doc_id", "left"
    )
    return checkpoint_to_parquet(
        _compute_log_weights(docs, _fit_log_ratios(flagged_docs, n_buckets)),
        "importance",
    )


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Sample documents by weight, adding ``rank`` (the sampling order) and ``kept`` (true for the first ``k``).

    Texts without tokens rank last, and ties go to the smaller id. The result depends only on the rows and ``seed``.
    """
    perturbed = weights.withColumn(
        "key", when(col("n_tokens") > 0, col("log_weight") + _gumbel_noise(seed))
    )
    return with_offsets(
        perturbed, [desc_nulls_last("key"), "doc_id"], lit(1)
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "log_weight",
        "offset + 1 AS rank",
        f"offset < {k} AS kept",
    )


def hashed_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source row index of every unigram and bigram in ``texts``.

    A token is a run of ASCII punctuation or a run of other non-whitespace characters. ASCII letters are lowercased.
    """
    char_classes = np.full(256, _LETTER, np.uint8)
    char_classes[list(string.whitespace.encode())] = _SPACE
    char_classes[list(string.punctuation.encode())] = _PUNCTUATION
    content, offsets = bytes_of(pc.ascii_lower(texts))
    is_boundary = np.append(change_mask(char_classes[content]), True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    runs = pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, *map(pa.py_buffer, (bounds, content))],
    )
    is_token = char_classes[content[bounds[:-1]]] != _SPACE
    tokens = pc.dictionary_encode(runs.filter(is_token))

    unigrams = string_hashes(tokens.dictionary)[tokens.indices.to_numpy()]
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(bounds[:-1][is_token], offsets))
    )
    has_previous = ~change_mask(rows)
    unigrams[has_previous & ~change_mask(unigrams)] = _REPEAT_MARKER
    ngrams = np.concatenate([unigrams, ngram_hashes(unigrams, 2)[has_previous[1:]]])
    return (ngrams % n_buckets).view(np.int64), np.concatenate(
        [rows, rows[has_previous]]
    )


def _fit_log_ratios(flagged_docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Compute the log ratio of target probability to corpus probability for each bucket."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros((2, n_buckets), np.int64)
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            buckets, rows = hashed_ngrams(batch["text"], n_buckets)
            raw += np.bincount(buckets, minlength=n_buckets)
            target += np.bincount(
                buckets[np.asarray(batch["is_target"].is_valid())[rows]],
                minlength=n_buckets,
            )
        nonzero = np.flatnonzero(raw)
        yield pa.record_batch(
            {"bucket": nonzero, "raw": raw[nonzero], "target": target[nonzero]}
        )

    partial_counts = flagged_docs.select("text", "is_target").mapInArrow(
        count_ngrams, "bucket long, raw long, target long"
    )
    buckets, *totals = (
        column.to_numpy()
        for column in partial_counts.groupBy("bucket").sum("raw", "target").toArrow()
    )
    return _compare_models(
        *(np.bincount(buckets, counts, n_buckets) for counts in totals)
    )


def _compare_models(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return log ratios after shrinking target counts towards the corpus expectation, fully if the gap is just noise.

    Without shrinkage, the model would overfit a small target and penalize good texts outside it for their length.
    """
    expected = (raw + 1) / (raw + 1).sum() * target.sum()
    if not expected.any():
        return np.zeros(len(raw))
    residual = target - expected
    noise = _NOISE_DEVIATIONS**2 * np.maximum(expected, 1)
    smoothed = expected + residual * (1 - noise / np.maximum(residual**2, noise))
    return np.log(smoothed / smoothed.sum()) - np.log(expected / expected.sum())


def _compute_log_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            buckets, rows = hashed_ngrams(batch["text"], len(log_ratios))
            n_tokens = (np.bincount(rows, minlength=len(batch)) + 1) // 2
            log_weights = np.bincount(rows, log_ratios[buckets], len(batch)).astype(
                np.float64
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": n_tokens,
                    "log_weight": log_weights,
                }
            )

    return docs.mapInArrow(
        score_batches, "doc_id long, n_tokens long, log_weight double"
    )


def _gumbel_noise(seed: int) -> Column:
    """Generate Gumbel noise from a hash of the id, so that task retries are deterministic."""
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / float(
        1 << 52
    )
    return -log(-log(uniform))
