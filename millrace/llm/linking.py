"""Link members of candidate groups by set similarity, without materializing all pairs in a group.

Each member is compared with its group's pivot, the member with the smallest id. This resolves a group of duplicates
completely. Unmatched members (``is_loose``) are not similar to the pivot but may be similar to another member. They are
compared with the rest in bounded-size tiles, where one matrix product gives all intersection sizes and only a spanning
forest is kept. Two matched members never need to be compared. Group size is not capped, and the links produce exactly
the same connected components as all similar pairs within the groups would.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    size,
    struct,
)

from millrace.llm.arrays import change_mask
from millrace.llm.stars import star_components
from millrace.llm.tables import no_broadcast, join_totals, checkpoint_to_parquet

# A tile is a pair of blocks. A block has about this many members, or fewer if their sets are large.
BLOCK_MEMBERS = 256
_BLOCK_ELEMENTS = 1 << 18
# Tiling shuffles each set once per unmatched block. Above roughly this many, it is cheaper to prune the group first.
_LARGE_GROUP_BLOCKS = 16
_MATRIX_COLUMNS = 4096
_BATCH_LINKS = 1 << 14
_MEMBER_COLUMNS = ("pivot", "doc_id", "size", "is_loose")


@dataclass(frozen=True)
class SimilarityThreshold:
    """Minimum Jaccard similarity for two sets to match. Each then shares at least ``min_shared`` of its elements."""

    min_jaccard: Fraction
    min_shared: Fraction

    def holds(
        self, overlap: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        return (
            overlap * self.min_jaccard.denominator
            >= (size_sum - overlap) * self.min_jaccard.numerator
        )


def link_groups(
    members: DataFrame,
    sets: DataFrame,
    likeness: SimilarityThreshold,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return links, per ``pivot`` group, from a ``doc_id`` to a smaller ``root`` reachable through similar pairs.

    ``members`` has one distinct ``pivot, doc_id`` row per non-pivot member. ``sets`` has ``doc_id``, its distinct
    ``elements`` and their ``size``. It is scanned several times, so pass a materialized DataFrame.
    """
    overlap = size(array_intersect("elements", "pivot_elements")).cast("long")
    classified = checkpoint_to_parquet(
        members.join(no_broadcast(sets), "doc_id")
        .join(
            no_broadcast(
                sets.selectExpr(
                    "doc_id AS pivot",
                    "elements AS pivot_elements",
                    "size AS pivot_size",
                )
            ),
            "pivot",
        )
        .withColumn(
            "is_loose", ~likeness.holds(overlap, col("size") + col("pivot_size"))
        )
        .select(*_MEMBER_COLUMNS),
        "members",
    )
    links = classified.filter("NOT is_loose").selectExpr(
        "pivot", "doc_id", "pivot AS root"
    )
    unmatched_counts = classified.filter("is_loose").groupBy("pivot").count()
    max_unmatched = unmatched_counts.agg(F.max("count")).first()[0]
    if max_unmatched is None:
        return links
    if max_unmatched > _LARGE_GROUP_BLOCKS * block_members:
        large_groups = unmatched_counts.filter(
            col("count") > _LARGE_GROUP_BLOCKS * block_members
        )
        pruned = _prune_large_groups(
            checkpoint_to_parquet(
                join_totals(classified, large_groups, "pivot", "left_semi"), "crowds"
            ),
            links,
            sets,
            likeness,
        )
        links = links.union(
            pruned.filter("doc_id <> root").select("pivot", "doc_id", "root")
        )
        classified = checkpoint_to_parquet(
            join_totals(classified, large_groups, "pivot", "left_anti").union(
                pruned.select(*_MEMBER_COLUMNS)
            ),
            "members",
        )
    return links.union(
        _links_in_tiles(_build_tiles(classified, block_members), sets, likeness)
    )


def _prune_large_groups(
    members: DataFrame, links: DataFrame, sets: DataFrame, likeness: SimilarityThreshold
) -> DataFrame:
    """Reduce the number of tiles needed for groups with many unmatched members.

    Isolated members are dropped. Of the rest, those with the most frequent ``root`` under the existing links are
    treated as matched. This handles duplicates that happen to share a bucket with a dissimilar pivot.
    """
    with_roots = checkpoint_to_parquet(
        members.join(
            no_broadcast(_find_isolated_members(members, sets, likeness)),
            "doc_id",
            "left_anti",
        )
        .join(no_broadcast(star_components(links)), "doc_id", "left")
        .withColumn("root", coalesce("root", "doc_id")),
        "crowds",
    )
    root_counts = with_roots.groupBy("pivot", "root").count()
    top_roots = root_counts.groupBy("pivot").agg(
        F.max(struct("count", "root"))["root"].alias("commonest")
    )
    return checkpoint_to_parquet(
        join_totals(with_roots, top_roots, "pivot").withColumn(
            "is_loose", expr("root <> commonest")
        ),
        "crowds",
    )


def _find_isolated_members(
    members: DataFrame, sets: DataFrame, likeness: SimilarityThreshold
) -> DataFrame:
    """Find members with too many unshared elements to be similar to any other member.

    This eliminates, in linear time, groups caused by shared boilerplate in otherwise unrelated texts.
    """
    member_sets = sets.join(no_broadcast(members), "doc_id", "left_semi")
    elements = member_sets.select(
        "doc_id", "size", explode("elements").alias("element")
    )
    doc_frequencies = elements.groupBy("element").agg(
        count("*").alias("n_holders"),
        F.min("doc_id").alias("doc_id"),
        F.min("size").alias("size"),
    )
    unshared_counts = (
        doc_frequencies.filter("n_holders = 1").groupBy("doc_id", "size").count()
    )
    ratio = likeness.min_shared
    return unshared_counts.filter(
        f"(size - count) * {ratio.denominator} < size * {ratio.numerator}"
    ).select("doc_id")


def _build_tiles(members: DataFrame, block_members: int) -> DataFrame:
    """Hash-partition each group into unmatched and matched blocks, and pair each unmatched block with all others."""
    weight = f"greatest(size, {_BLOCK_ELEMENTS // block_members})"
    block_counts = members.groupBy("pivot").agg(
        expr("count(*) AS n_members"),
        expr(f"ceil(sum(IF(is_loose, {weight}, 0)) / {_BLOCK_ELEMENTS}) AS n_loose"),
        expr(f"ceil(sum(IF(is_loose, 0, {weight})) / {_BLOCK_ELEMENTS}) AS n_settled"),
    )
    block = "IF(is_loose, pmod(xxhash64(doc_id), n_loose), n_loose + pmod(xxhash64(doc_id), n_settled))"
    return (
        join_totals(
            members, block_counts.filter("n_loose > 0 AND n_members > 1"), "pivot"
        )
        .selectExpr(
            "*",
            f"{block} AS block",
            "explode(sequence(0, n_loose + IF(is_loose, n_settled, 0) - 1)) AS other",
        )
        .filter("block <> other OR n_loose + n_settled = 1")
        .selectExpr(
            "pivot",
            "greatest(block, other) * n_loose + least(block, other) AS tile",
            "doc_id",
        )
    )


def _links_in_tiles(
    tiles: DataFrame, sets: DataFrame, likeness: SimilarityThreshold
) -> DataFrame:
    """Compute a spanning forest of the similar pairs within each tile."""
    schema = pa.schema(dict.fromkeys(["pivot", "doc_id", "root"], pa.int64()))

    def iter_links(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (pivot, _), members in groupby(_rows(batches), itemgetter(0, 1)):
            _, _, doc_ids, elements = zip(*members)
            sizes = np.array([len(doc_elements) for doc_elements in elements])
            adjacency = likeness.holds(
                _overlaps(np.concatenate(elements), sizes), sizes[:, None] + sizes
            )
            for member, root in enumerate(_find_component_roots(adjacency)):
                if member != root:
                    yield {
                        "pivot": pivot,
                        "doc_id": doc_ids[member],
                        "root": doc_ids[root],
                    }

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(list(links), schema)
            for links in batched(iter_links(batches), _BATCH_LINKS)
        )

    return (
        tiles.join(no_broadcast(sets.select("doc_id", "elements")), "doc_id")
        .repartition("pivot", "tile")
        .sortWithinPartitions("pivot", "tile", "doc_id")
        .mapInArrow(link_partition, "pivot long, doc_id long, root long")
    )


def _rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, int, np.ndarray]]:
    for batch in batches:
        elements = (
            doc_elements.values.to_numpy() for doc_elements in batch["elements"]
        )
        yield from zip(
            *(batch[name].to_pylist() for name in ("pivot", "tile", "doc_id")), elements
        )


def _overlaps(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of distinct sets from the incidence matrix of shared elements."""
    order = np.argsort(elements)
    is_first = change_mask(elements[order])
    if len(sizes) == 2:
        return np.full((2, 2), len(elements) - is_first.sum())
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    splits = np.flatnonzero(change_mask(columns // _MATRIX_COLUMNS))
    for chunk_rows, chunk_columns in zip(
        np.split(rows, splits)[1:], np.split(columns % _MATRIX_COLUMNS, splits)[1:]
    ):
        incidence = np.zeros((len(sizes), chunk_columns[-1] + 1), np.float32)
        incidence[chunk_rows, chunk_columns] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> list[int]:
    """Return the smallest index in each member's connected component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for member in range(len(roots)):
        frontier = [member] if roots[member] < 0 else []
        while len(frontier):
            roots[frontier] = member
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots.tolist()
