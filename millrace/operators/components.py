"""Connected components for graphs of any size, including those with long chains or giant components."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, count

from millrace.operators.skew import with_group_totals
from millrace.storage import materialize


def connected_components(edges: DataFrame, *, task_edges: int = 1_000_000) -> DataFrame:
    """Label the edge endpoints ``a`` and ``b`` with the smallest node in their component.

    Returns ``node, root``. Roots and isolated nodes are omitted because each is its own root.

    Each task first reduces its partition to a spanning forest. Large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond") then flatten the forest in a logarithmic number of iterations.
    Once at most ``task_edges`` edges remain, they are processed in a single task.
    """
    directed_edges = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    forest = materialize(
        directed_edges.mapInArrow(_spanning_forest, directed_edges.schema)
    )
    while forest.count() > task_edges:
        if _is_flat(forest):
            return forest
        forest = materialize(_small_star(materialize(_large_star(forest))))
    return materialize(
        forest.coalesce(1).mapInArrow(_spanning_forest, directed_edges.schema)
    )


def _large_star(forest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours = forest.selectExpr(
        "inline(array(struct(node, root AS other), struct(root AS node, node AS other)))"
    )
    with_roots = with_group_totals(
        neighbours, "node", "other", {"root": ("min", "least(node, other)")}
    )
    return (
        with_roots.filter("other > node").selectExpr("other AS node", "root").distinct()
    )


def _small_star(forest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_roots = with_group_totals(
        forest.toDF("node", "other"), "node", "other", {"root": ("min", "other")}
    )
    return with_roots.selectExpr(
        "IF(other = root, node, other) AS node", "root"
    ).distinct()


def _is_flat(forest: DataFrame) -> bool:
    """Return whether every child node has exactly one root and no root has a parent."""
    endpoints = forest.selectExpr(
        "inline(array(struct(node, true AS is_child), struct(root AS node, false AS is_child)))"
    )
    node_stats = endpoints.groupBy("node").agg(
        bool_or("is_child").alias("is_child"), count("*").alias("n_edges")
    )
    return node_stats.filter("is_child AND n_edges > 1").isEmpty()


def _spanning_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents = {}

    def find_root(node):
        root = node
        while root in parents:
            root = parents[root]
        while node != root:
            parents[node], node = root, parents[node]
        return root

    schema = None
    for batch in batches:
        schema = batch.schema
        for endpoints in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            min_root, max_root = sorted(map(find_root, endpoints))
            if min_root != max_root:
                parents[max_root] = min_root
    if parents:
        yield pa.record_batch(
            [list(parents), [find_root(node) for node in parents]], schema=schema
        )
