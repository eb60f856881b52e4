"""Cluster uploads by header similarity. Each cluster (family) is a candidate for a single table."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.headers import normalized_name_set
from millrace.operators.components import connected_components
from millrace.operators.similarity import build_similarity_edges
from millrace.operators.skew import with_group_totals
from millrace.storage import materialize
from millrace.uploads.schemas import get_valid_headers


def cluster_by_header_similarity(
    uploads: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Return each valid upload with its cluster's minimum ``upload_id``, upload count and distinct column name count.

    Two uploads share an edge if the Jaccard similarity of their column names is at least ``threshold``, and clusters
    are the connected components. Identical name sets are deduplicated before the similarity search.
    """
    headers = materialize(
        get_valid_headers(uploads).selectExpr(
            "upload_id", f"{normalized_name_set('header')} AS items"
        )
    )
    name_sets = materialize(
        headers.filter("size(items) > 0")
        .groupBy("items")
        .agg(F.min("upload_id").alias("set_id"))
    )
    components = connected_components(
        build_similarity_edges(name_sets, threshold)
    ).toDF("set_id", "root")
    # Both joins read directly from shuffles, so AQE can split partitions skewed by a common header.
    members = materialize(
        headers.join(name_sets, "items", "left")
        .selectExpr(
            "upload_id", "set_id", "IF(upload_id = set_id, items, NULL) AS items"
        )
        .join(components, "set_id", "left")
        .selectExpr(
            "upload_id", "coalesce(root, set_id, upload_id) AS family_id", "items"
        )
    )
    # Union each cluster's distinct column names with its uploads to compute both counts together.
    distinct_names = members.selectExpr(
        "family_id", "explode(items) AS name"
    ).distinct()
    combined_df = members.drop("items").unionByName(
        distinct_names, allowMissingColumns=True
    )
    aggregations = {
        "n_uploads": ("sum", "int(upload_id IS NOT NULL)"),
        "n_names": ("sum", "int(name IS NOT NULL)"),
    }
    counts_df = with_group_totals(
        combined_df, "family_id", "upload_id, name", aggregations
    )
    return counts_df.filter("upload_id IS NOT NULL").select(
        "upload_id", "family_id", "n_uploads", "n_names"
    )
