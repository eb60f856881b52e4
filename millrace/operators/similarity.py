"""Link sets by exact Jaccard similarity without an all-pairs comparison.

Uses the filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection". With items sorted by
ascending frequency, the first item shared by two similar sets must fall within a short prefix of both. Each set is
therefore indexed only by its rarest items, so frequent items such as ``id`` generate no candidate pairs.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from millrace.operators.skew import with_group_totals
from millrace.storage import materialize


def build_similarity_edges(
    sets: DataFrame, threshold: Fraction, *, block_rows: int = 1000
) -> DataFrame:
    """Build edges ``a, b`` between distinct ``set_id, items`` rows, preserving all-pairs connectivity at ``threshold``.

    When many near-duplicates share a rare item, enumerating their pairs takes quadratic time, so each is compared
    with one pivot instead. Sets that match the pivot are connected through it and not compared with each other.
    All remaining candidate pairs are verified in blocks of about ``block_rows``, distributed across the cluster.
    """
    postings = materialize(_build_prefix_index(sets, threshold))
    with_pivots = with_group_totals(
        postings, "item", "set_id", {"pivot": ("min", "struct(size, set_id, rest)")}
    )
    matches_pivot = _meets_threshold(
        "size(array_intersect(rest, pivot.rest))", "size", "pivot.size", threshold
    )
    flagged_postings = materialize(
        with_pivots.selectExpr(
            "item",
            "set_id",
            "size",
            "rest",
            "pivot.set_id AS pivot_id",
            f"{matches_pivot} AS covered",
        )
    )
    pivot_edges = flagged_postings.filter("covered AND set_id <> pivot_id").selectExpr(
        "set_id AS a", "pivot_id AS b"
    )
    return pivot_edges.union(
        _find_similar_pairs(flagged_postings, threshold, block_rows)
    )


def _build_prefix_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each set by every ``item`` in its prefix, with ``rest`` holding the suffix starting at that item."""
    items = sets.selectExpr("set_id", "size(items) AS size", "explode(items) AS item")
    shared_items = with_group_totals(
        items, "item", "set_id", {"n_sets": ("sum", "1")}
    ).filter("n_sets > 1")
    return (
        shared_items.groupBy("set_id", "size")
        .agg(expr("sort_array(collect_list(struct(n_sets, item))).item AS ordered"))
        .selectExpr("*", "posexplode(ordered) AS (place, item)")
        .filter(
            f"(size(ordered) - place) * {threshold.denominator} >= size * {threshold.numerator}"
        )
        .selectExpr("item", "set_id", "size", "slice(ordered, place + 1, size) AS rest")
    )


def _find_similar_pairs(
    postings: DataFrame, threshold: Fraction, block_rows: int
) -> DataFrame:
    """Match each posting against those of smaller sets, replicating it only to groups that pass the size filter."""
    group_columns = ["item", "other_size", "other_covered"]
    smaller_sets = postings.filter(
        _meets_threshold("size(rest)", "size", "size", threshold)
    ).selectExpr(
        "item",
        "set_id AS other_id",
        "size AS other_size",
        "rest AS other_rest",
        "covered AS other_covered",
    )
    blocks = with_group_totals(
        smaller_sets.withColumn("group", struct(*group_columns)),
        "group",
        "other_id",
        {"n": ("sum", "1")},
    )
    blocks = blocks.withColumn(
        "block", expr(f"pmod(hash(other_id), ceil(n / {block_rows}))")
    )
    max_overlap = "least(size(rest), other_size)"
    return (
        postings.join(blocks.select(*group_columns, "block").distinct(), "item")
        .filter(
            f"other_size <= size AND {_meets_threshold(max_overlap, 'size', 'other_size', threshold)}"
        )
        .filter("NOT (covered AND other_covered)")
        .repartition(*group_columns, "block")
        .join(blocks, [*group_columns, "block"])
        .filter("other_size < size OR other_id < set_id")
        .filter(
            _meets_threshold(
                "size(array_intersect(rest, other_rest))",
                "size",
                "other_size",
                threshold,
            )
        )
        .selectExpr("set_id AS a", "other_id AS b")
    )


def _meets_threshold(
    overlap: str, size: str, other_size: str, threshold: Fraction
) -> str:
    """Build a SQL predicate for Jaccard similarity >= ``threshold``, using exact integer arithmetic."""
    total_size = f"{size} + {other_size}"
    return f"({overlap} * {threshold.denominator + threshold.numerator} >= ({total_size}) * {threshold.numerator})"
