"""Winnowing fingerprints: candidate positions for shared substrings of a minimum length.

A window is a sequence of units (words or bytes) of that length. Its anchor is its n-gram with the smallest hash, the
leftmost on ties (Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting").
Identical windows therefore have the same anchor at the same offset, so a window with a unique anchor has no duplicate.
Adjacent windows usually share an anchor, so each such run of windows is stored as a single row, called a seed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct, when

from millrace.llm.arrays import (
    to_list_array,
    change_mask,
    coverage_mask,
    ngram_hashes,
    flatten_lists,
    positions_to_rows,
    slice_text_batches,
    find_true_runs,
)
from millrace.llm.tables import no_broadcast, checkpoint_to_parquet

# Returns the concatenated units of a batch of texts, and the offsets of the text boundaries.
UnitExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_SEEDS_SCHEMA = "doc_id long, anchor long, at int, first int, n_windows int, recurs boolean, is_delegate boolean"
_SLICE_BYTES = 1 << 20
_WINDOWS_PER_STEP = 1 << 16
_SEEDS_PER_BATCH = 1 << 19
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def find_shared_seeds(
    docs: DataFrame, extract_units: UnitExtractor, ngram_size: int, window_size: int
) -> DataFrame:
    """Return the seeds whose anchor occurs more than once, each joined to the anchor's earliest occurrence.

    Each row covers ``n_windows`` windows of ``doc_id`` starting at ``first``, with their anchor at position ``at``.
    The anchor first occurs in ``source_id`` at ``source_at``. Joining only to the earliest occurrence keeps the row
    count linear in the group size.
    """
    if not 1 <= ngram_size <= window_size:
        raise ValueError("An anchor must fit in a window")

    def find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            for seeds in _winnow(
                batch["doc_id"].to_numpy(),
                *extract_units(batch["text"]),
                ngram_size,
                window_size
            ):
                buffer.append(seeds)
                if sum(map(len, buffer)) >= _SEEDS_PER_BATCH:
                    yield _mark_representatives(pa.concat_batches(buffer))
                    buffer = []
        if buffer:
            yield _mark_representatives(pa.concat_batches(buffer))

    # One representative per batch is enough to detect a shared anchor, so salt the other seeds to avoid hot-key skew.
    # Sorting ensures that a retried task picks the same representatives, even if its input comes from a shuffle.
    seeds = docs.sortWithinPartitions("doc_id").mapInArrow(find_seeds, _SEEDS_SCHEMA)
    salted = seeds.withColumn("salt", when(~col("is_delegate"), col("doc_id")))
    seeds_with_counts = salted.withColumn(
        "n_met", count("*").over(Window.partitionBy("anchor", "salt"))
    )
    shared = checkpoint_to_parquet(
        seeds_with_counts.filter("recurs OR n_met > 1").select(
            "doc_id", "anchor", "at", "first", "n_windows"
        ),
        "seeds",
    )
    first_doc = shared.groupBy("anchor").agg(F.min("doc_id").alias("doc_id"))
    earliest = (
        shared.join(first_doc, ["anchor", "doc_id"], "left_semi")
        .groupBy("anchor", col("doc_id").alias("source_id"))
        .agg(F.min("at").alias("source_at"))
    )
    return shared.join(
        no_broadcast(checkpoint_to_parquet(earliest, "earliest-seeds")), "anchor"
    ).drop("anchor")


def chain_seeds(seeds: DataFrame, *group_cols: str) -> DataFrame:
    """Merge adjacent seeds per document and ``group_cols``. Returns ``doc_id, *group_cols, first, n_windows``."""
    running_window = Window.partitionBy("doc_id", *group_cols).orderBy("first")
    return (
        seeds.withColumn(
            "skipped",
            col("first") + col("n_windows") - F.sum("n_windows").over(running_window),
        )
        .groupBy("doc_id", *group_cols, "skipped")
        .agg(
            F.min("first").alias("first"),
            F.sum("n_windows").cast("int").alias("n_windows"),
        )
        .drop("skipped")
    )


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Collect ``doc_id, start, end`` rows into a ``spans`` array column on ``docs``, null if a document has none."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    return docs.join(
        no_broadcast(checkpoint_to_parquet(spans_by_doc, "spans")), "doc_id", "left"
    )


def units_in_spans(spans: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the units covered by a ``with_spans`` column. ``offsets`` gives the text boundaries."""
    bounds, row_indices = flatten_lists(spans)
    return coverage_mask(
        offsets[-1],
        *(
            offsets[row_indices] + bounds.field(name).to_numpy()
            for name in ("start", "end")
        )
    )


def span_lists(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return each text's maximal runs of true values in ``mask``, as a list of ``start, end`` spans."""
    starts, ends = find_true_runs(mask, offsets)
    text_starts = offsets[positions_to_rows(offsets, starts)]
    bounds = [
        (positions - text_starts).astype(np.int32) for positions in (starts, ends)
    ]
    return to_list_array(
        pa.StructArray.from_arrays(bounds, ["start", "end"]),
        np.searchsorted(starts, offsets),
    )


def _winnow(
    doc_ids: np.ndarray,
    units: np.ndarray,
    offsets: np.ndarray,
    ngram_size: int,
    window_size: int,
) -> Iterator[pa.RecordBatch]:
    is_window_start = coverage_mask(
        len(units),
        offsets[:-1],
        np.maximum(offsets[:-1], offsets[1:] - window_size + 1),
    )
    for chunk_start in range(0, len(units), _WINDOWS_PER_STEP):
        window_starts = np.flatnonzero(
            is_window_start[chunk_start : chunk_start + _WINDOWS_PER_STEP]
        )
        if not len(window_starts):
            continue
        hashes = ngram_hashes(
            units[chunk_start : chunk_start + _WINDOWS_PER_STEP + window_size - 1],
            ngram_size,
        )
        anchor_positions = _sliding_argmin(hashes, window_size - ngram_size + 1)[
            window_starts
        ]
        run_starts = np.flatnonzero(change_mask(anchor_positions))
        row_indices = positions_to_rows(
            offsets, chunk_start + window_starts[run_starts]
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[row_indices],
                "anchor": hashes[anchor_positions[run_starts]].view(np.int64),
                "at": (
                    chunk_start + anchor_positions[run_starts] - offsets[row_indices]
                ).astype(np.int32),
                "first": (
                    chunk_start + window_starts[run_starts] - offsets[row_indices]
                ).astype(np.int32),
                "n_windows": np.diff(run_starts, append=len(window_starts)).astype(
                    np.int32
                ),
            }
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each sliding window of ``width`` hashes. The position replaces the low
    32 bits of each hash and breaks ties."""
    keys = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        keys = np.minimum(keys[:-step], keys[step:])
        covered_width = covered_width + step
    return (keys & _POSITION_MASK).view(np.int64)


def _mark_representatives(seeds: pa.RecordBatch) -> pa.RecordBatch:
    anchors = np.unique_all(seeds["anchor"].to_numpy())
    is_representative = np.zeros(len(seeds), bool)
    is_representative[anchors.indices] = True
    is_repeated = anchors.counts[anchors.inverse_indices] > 1
    return seeds.append_column("recurs", pa.array(is_repeated)).append_column(
        "is_delegate", pa.array(is_representative)
    )
