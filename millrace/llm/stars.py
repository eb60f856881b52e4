"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond". Each step is an aggregation with a map-side combine
and a join whose skewed keys adaptive query execution splits, so no single task has to hold all of a node's neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count

from millrace.llm.tables import join_totals, checkpoint_to_parquet


def star_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Input edges must point from a ``doc_id`` to a smaller ``root``. The smallest node itself has no output row.
    """
    edges = checkpoint_to_parquet(edges.select("doc_id", "root").distinct(), "links")
    while not _is_star_forest(edges):
        edges = checkpoint_to_parquet(_small_star(_large_star(edges)), "links")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("doc_id", "root")
    return join_totals(edges, min_neighbours, "root", "left").select(
        "doc_id", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        join_totals(edges, _smallest_neighbours(edges), "doc_id")
        .selectExpr("IF(root = smallest, doc_id, root) AS doc_id", "smallest AS root")
        .distinct()
    )


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("doc_id").agg(F.min("root").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.selectExpr(
        "stack(2, doc_id, true, root, false) AS (node, is_larger)"
    )
    return (
        endpoints.groupBy("node")
        .agg((bool_or("is_larger") & (count("*") > 1)).alias("bent"))
        .filter("bent")
        .isEmpty()
    )
