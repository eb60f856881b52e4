"""Remove passages that occur earlier in a corpus, using seed-and-extend matching.

Documents are joined on winnowed anchors, pairing each seed with its earliest occurrence. Seeds on the same diagonal are
chained, the source document's words are fetched, and each seed is extended in both directions while the words match.
Maximal repeats at least one window long are removed.

Seed windows that extend past the repeat differ from the earliest text but may still match each other. These few windows
are deduplicated by fingerprint, so the result is exact without expanding any group into pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    greatest,
    lit,
    split,
    struct,
)

from millrace.llm.arrays import (
    to_list_array,
    coverage_mask,
    flatten_lists,
    lengths_to_offsets,
    expand_ranges,
    positions_to_rows,
    slice_text_batches,
    find_true_runs,
)
from millrace.llm.seeds import (
    chain_seeds,
    find_shared_seeds,
    span_lists,
    units_in_spans,
    with_spans,
)
from millrace.llm.tables import (
    evaluate_once,
    no_broadcast,
    join_totals,
    deduplicate_by_key,
    checkpoint_to_parquet,
)
from millrace.llm.word_arrays import Words, split_words
from millrace.llm.words import extract_words

_MATCHES_SCHEMA = "doc_id long, start int, end int, fingerprint binary"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, spans array<struct<start:int,end:int>>"

# Source documents are fetched in pages of this many words, to avoid sending a whole long document to every match.
_PAGE_WORDS = 256
_SLICE_BYTES = 1 << 20
_WORDS_PER_COMPARISON = 1 << 21


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 50, anchor_words: int = 7
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` consecutive words that also starts earlier in the corpus.

    "Earlier" means in a document with a smaller id or at a lower position in the same document, and is evaluated on
    the original input. Returns ``doc_id``, ``text`` (the remaining words, joined by single spaces), ``n_words``,
    ``n_removed`` and ``spans`` (maximal removed runs as half-open word ranges). ``anchor_words`` only affects
    performance.

    Null and empty texts produce an empty string, and texts shorter than a window keep all their words. Among identical
    texts, the one with the smallest id keeps its words. Long texts are searched in full. Rows with a null id are
    dropped, and rows sharing an id count as one document rather than as repeats. Other columns are ignored. Empty
    input returns no rows.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    seeds = find_shared_seeds(docs, _word_hashes, min(anchor_words, window), window)
    chains = no_broadcast(
        checkpoint_to_parquet(
            _with_source_words(
                checkpoint_to_parquet(_build_chains(seeds), "chains"), docs, window
            ),
            "chains",
        )
    )
    matches = checkpoint_to_parquet(
        docs.join(chains, "doc_id").mapInArrow(
            partial(_extend_matches, window), _MATCHES_SCHEMA
        ),
        "repeats",
    )

    candidates = matches.filter("fingerprint IS NOT NULL")
    earliest = candidates.groupBy("fingerprint").agg(
        F.min(struct("doc_id", "start")).alias("earliest")
    )
    duplicates = join_totals(candidates, earliest, "fingerprint").filter(
        struct("doc_id", "start") != col("earliest")
    )
    repeats = matches.filter("fingerprint IS NULL").unionByName(
        duplicates.drop("earliest")
    )
    return with_spans(docs, repeats).mapInArrow(_remove_spans, _RESULT_SCHEMA)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts)
    return words.hashes(), words.offsets


def _build_chains(seeds: DataFrame) -> DataFrame:
    """Find the ``starts`` where a document may repeat ``n_windows`` source windows beginning at ``source_first``.

    Only periodic text has many starts per chain; grouping them means its first period is fetched just once.
    """
    repeated_seeds = seeds.filter("doc_id <> source_id OR at <> source_at").selectExpr(
        "*", "source_at - at AS diagonal", f"int(source_at div {_PAGE_WORDS}) AS page"
    )
    return (
        chain_seeds(repeated_seeds, "source_id", "page", "diagonal")
        .groupBy(
            "doc_id",
            "source_id",
            "page",
            (col("first") + col("diagonal")).alias("source_first"),
            "n_windows",
        )
        .agg(collect_list("first").alias("starts"))
    )


def _with_source_words(chains: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """Collect each document's ``chains`` with their aligned source words, clipped to the source's bounds."""
    page_start = greatest(col("page") * _PAGE_WORDS - window, lit(0))
    required_pages = chains.groupBy("source_id").agg(collect_set("page").alias("pages"))
    pages = (
        docs.withColumnRenamed("doc_id", "source_id")
        .join(no_broadcast(required_pages), "source_id")
        .select(
            "source_id", "pages", evaluate_once(extract_words("text")).alias("words")
        )
        .select("source_id", "words", explode("pages").alias("page"))
        .withColumn(
            "words",
            concat_ws(" ", F.slice("words", page_start + 1, _PAGE_WORDS + 2 * window)),
        )
    )
    start = greatest("source_first", lit(0))
    end = col("source_first") + col("n_windows") + window - 1
    source_words = concat_ws(
        " ", F.slice(split("words", " "), start - page_start + 1, end - start)
    )
    return (
        chains.join(no_broadcast(pages), ["source_id", "page"])
        .withColumns(
            {"source_words": source_words, "overhang": start - col("source_first")}
        )
        .groupBy("doc_id")
        .agg(
            collect_list(
                struct("starts", "n_windows", "overhang", "source_words")
            ).alias("chains")
        )
    )


def _extend_matches(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield confirmed repeats, plus a fingerprinted candidate for each seeded window not contained in a repeat."""
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        words = Words.of(batch["text"])
        chains, row_indices = flatten_lists(batch["chains"])
        starts, chain_indices = flatten_lists(chains.field("starts"))
        starts = starts.to_numpy() + words.offsets[row_indices[chain_indices]]
        is_seeded = coverage_mask(
            len(words.ids),
            starts,
            starts + chains.field("n_windows").to_numpy()[chain_indices],
        )

        is_matched = np.zeros(len(words.ids), bool)
        aligned_starts = starts + chains.field("overhang").to_numpy()[chain_indices]
        for start, end in _maximal_matches(
            words, aligned_starts, Words.of(chains.field("source_words")), chain_indices
        ):
            is_matched |= coverage_mask(
                len(words.ids), start, np.maximum(start, end - window + 1)
            )

        start, end = find_true_runs(is_matched, words.offsets)
        yield _build_match_batch(
            batch, words, start, end + window - 1, pa.nulls(len(start), pa.binary())
        )
        start = np.flatnonzero(is_seeded & ~is_matched)
        yield _build_match_batch(
            batch, words, start, start + window, _fingerprints(words, start, window)
        )


def _maximal_matches(
    words: Words, starts: np.ndarray, sources: Words, source_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Align the corresponding source with ``words`` at each start, and yield the maximal matching ranges."""
    remapped_ids = (
        pc.index_in(sources.vocabulary, words.vocabulary)
        .fill_null(-1)
        .to_numpy()[sources.ids]
    )
    lengths = sources.counts[source_indices]
    for chunk in np.array_split(
        np.arange(len(starts)), 1 + lengths.sum() // _WORDS_PER_COMPARISON
    ):
        doc_positions = expand_ranges(starts[chunk], lengths[chunk])
        source_positions = expand_ranges(
            sources.offsets[source_indices[chunk]], lengths[chunk]
        )
        start, end = find_true_runs(
            words.ids[doc_positions] == remapped_ids[source_positions],
            lengths_to_offsets(lengths[chunk]),
        )
        yield doc_positions[start], doc_positions[end - 1] + 1


def _fingerprints(words: Words, starts: np.ndarray, window: int) -> pa.Array:
    hashes = words.hashes()
    return pa.array(
        [
            xxhash.xxh3_128_digest(hashes[start : start + window])
            for start in starts.tolist()
        ],
        pa.binary(),
    )


def _build_match_batch(
    batch: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    ends: np.ndarray,
    fingerprints: pa.Array,
) -> pa.RecordBatch:
    row_indices = positions_to_rows(words.offsets, starts)
    start, end = (
        (positions - words.offsets[row_indices]).astype(np.int32)
        for positions in (starts, ends)
    )
    doc_ids = batch["doc_id"].take(row_indices)
    return pa.record_batch(
        {"doc_id": doc_ids, "start": start, "end": end, "fingerprint": fingerprints}
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        words, offsets = split_words(batch["text"])
        is_removed = units_in_spans(batch["spans"], offsets)
        output_offsets = lengths_to_offsets(~is_removed)[offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.binary_join(
                    to_list_array(words.filter(~is_removed), output_offsets),
                    pa.scalar(" ", words.type),
                ),
                "n_words": np.diff(offsets),
                "n_removed": np.diff(offsets - output_offsets),
                "spans": span_lists(is_removed, offsets),
            }
        )
