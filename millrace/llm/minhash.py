"""Near-duplicate detection with MinHash (Broder, "On the Resemblance and Containment of Documents").

1. Compute each document's signature in one pass: the minimum shingle hash under each of many universal hash functions.
2. Deduplicate documents with identical shingle sets, keeping one representative per set.
3. Assign representatives that match on a full signature band to the same LSH bucket. A member remains a candidate
   only if its full signature is similar enough to that of another member.
4. Recompute shingles for the candidates only, verify candidate pairs on the full sets, and return the connected
   components of the verified pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, xxhash64

from millrace.llm.arrays import (
    to_list_array,
    change_mask,
    ngram_hashes,
    lengths_to_offsets,
    slice_text_batches,
)
from millrace.llm.linking import BLOCK_MEMBERS, SimilarityThreshold, link_groups
from millrace.llm.stars import star_components
from millrace.llm.tables import (
    no_broadcast,
    join_totals,
    deduplicate_by_key,
    checkpoint_to_parquet,
)
from millrace.llm.word_arrays import Words

_SLICE_BYTES = 1 << 20
_SHINGLES_PER_STEP = 512
# A pair passes the signature check unless its estimated similarity is this many standard deviations below the
# threshold.
_ESTIMATE_TOLERANCE = 5


@dataclass(frozen=True)
class MinHash:
    """Shingling and signature parameters. A pair with similarity ``s`` matches in no band with probability
    ``(1 - s ** band_rows) ** n_bands``: by default 3e-6 at 0.8 and 1e-14 at 0.9."""

    shingle_words: int = 5
    n_bands: int = 42
    band_rows: int = 6
    seed: int = 0

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

        A text shorter than one shingle is padded to form one. A text with no words has no shingles.
        """
        words = Words.of(pc.ascii_lower(texts))
        width = self.shingle_words
        shingles = ngram_hashes(
            np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0), width
        )
        starts = words.offsets[:-1] + np.arange(len(texts)) * (width - 1)
        ends = starts + np.maximum(words.counts - width + 1, words.counts > 0)
        sorted_shingles = (
            np.sort(shingles[start:end]) for start, end in zip(starts, ends)
        )
        return [hashes[change_mask(hashes)] for hashes in sorted_shingles]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature per set, using multiply-add hashes. Each value encodes its position, so a signature
        can also be compared as a set."""
        factors, addends = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, self.n_hashes), dtype=np.uint32
        )
        factors |= 1
        min_hashes = np.full(
            (len(sets), self.n_hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), _SHINGLES_PER_STEP):
                hashed = (
                    shingles[start : start + _SHINGLES_PER_STEP, None].astype(np.uint32)
                    * factors
                )
                hashed += addends
                np.minimum(row, hashed.min(axis=0), out=row)
        return (
            min_hashes % ((1 << 31) // self.n_hashes) * self.n_hashes
            + np.arange(self.n_hashes)
        ).astype(np.int32)


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    threshold: float = 0.8,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Cluster documents connected by pairs whose shingle sets have a Jaccard similarity of at least ``threshold``.
    Returns ``doc_id, n_shingles, component_id`` (the cluster's minimum id) and ``kept`` (true for that document).

    A null, empty or blank text has no shingles and matches nothing. The threshold is inclusive. Long texts are not
    truncated. Rows with a null id are dropped, and the rest are deduplicated by id. Other columns are ignored. Empty
    input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    docs = deduplicate_by_key(docs, "doc_id", "text")
    doc_signatures = checkpoint_to_parquet(
        _compute_signatures(docs, minhash), "signatures"
    )
    non_empty = doc_signatures.filter("n_shingles > 0")
    representatives = checkpoint_to_parquet(
        non_empty.groupBy("set_digest").agg(F.min("doc_id").alias("doc_id")),
        "representatives",
    )

    buckets = checkpoint_to_parquet(
        _assign_lsh_buckets(
            non_empty.join(no_broadcast(representatives), "doc_id", "left_semi"),
            minhash,
        ),
        "buckets",
    )
    signatures = doc_signatures.selectExpr(
        "doc_id", "signature AS elements", f"{minhash.n_hashes}L AS size"
    )
    signatures = checkpoint_to_parquet(
        _filter_to_members(signatures, buckets), "signatures"
    )
    candidate_edges = link_groups(
        buckets, signatures, _relax_threshold(threshold, minhash), block_members
    )
    endpoints = candidate_edges.select(
        "pivot", explode(array("doc_id", "root")).alias("doc_id")
    )
    candidates = checkpoint_to_parquet(
        endpoints.filter("doc_id > pivot").distinct(), "buckets"
    )

    exact_threshold = Fraction(threshold).limit_denominator()
    shingle_sets = checkpoint_to_parquet(
        _compute_shingles(_filter_to_members(docs, candidates), minhash), "shingles"
    )
    components = star_components(
        link_groups(
            candidates,
            shingle_sets,
            SimilarityThreshold(exact_threshold, exact_threshold),
            block_members,
        )
    )
    roots = representatives.join(components, "doc_id", "left").selectExpr(
        "set_digest", "coalesce(root, doc_id) AS root"
    )
    return doc_signatures.join(roots, "set_digest", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "doc_id = component_id AS kept",
    )


def _compute_signatures(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            shingle_sets = minhash.shingle_sets(batch["text"])
            signatures = minhash.signatures(shingle_sets).ravel()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "signature": to_list_array(
                        signatures, np.arange(len(shingle_sets) + 1) * minhash.n_hashes
                    ),
                }
            )

    return docs.mapInArrow(
        minhash_batches,
        "doc_id long, n_shingles long, set_digest binary, signature array<int>",
    )


def _compute_shingles(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            shingle_sets = minhash.shingle_sets(batch["text"])
            sizes = [len(shingles) for shingles in shingle_sets]
            elements = to_list_array(
                np.concatenate(shingle_sets).view(np.int64), lengths_to_offsets(sizes)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "elements": elements, "size": sizes}
            )

    return docs.mapInArrow(
        shingle_batches, "doc_id long, elements array<long>, size long"
    )


def _assign_lsh_buckets(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Pair each ``doc_id`` with the ``pivot`` (minimum id) of each of its LSH buckets, excluding self-pairs.

    Buckets with the same pivot are merged into one group. Near-duplicates collide in most bands and would otherwise
    be compared once per band.
    """
    bands = signatures.selectExpr(
        "*", f"explode(sequence(1, {minhash.n_hashes}, {minhash.band_rows})) AS start"
    ).select(
        "doc_id",
        xxhash64(F.slice("signature", col("start"), minhash.band_rows)).alias("band"),
    )
    pivots = bands.groupBy("band").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("n_members")
    )
    members = join_totals(bands, pivots.filter("n_members > 1"), "band").filter(
        "doc_id <> pivot"
    )
    return members.select("pivot", "doc_id").distinct()


def _filter_to_members(df: DataFrame, groups: DataFrame) -> DataFrame:
    members = groups.select(
        explode(array("pivot", "doc_id")).alias("doc_id")
    ).distinct()
    return df.join(no_broadcast(members), "doc_id", "left_semi")


def _relax_threshold(threshold: float, minhash: MinHash) -> SimilarityThreshold:
    stddev = math.sqrt(threshold * (1 - threshold) / minhash.n_hashes)
    min_match_ratio = Fraction(
        max(
            1, math.floor((threshold - _ESTIMATE_TOLERANCE * stddev) * minhash.n_hashes)
        ),
        minhash.n_hashes,
    )
    return SimilarityThreshold(
        min_jaccard=min_match_ratio / (2 - min_match_ratio), min_shared=min_match_ratio
    )
