"""Detect schema drift between consecutive uploads of an object."""

from pyspark.sql import DataFrame

from millrace.operators.skew import with_previous_row
from millrace.storage import materialize
from millrace.uploads.schemas import infer_upload_schemas


def detect_schema_changes(uploads: DataFrame) -> DataFrame:
    """Return the columns ``added``, ``dropped`` or ``retyped`` since the previous valid upload of the same key."""
    schemas = materialize(infer_upload_schemas(uploads, "object_key", "uploaded_at"))
    return (
        with_previous_row(schemas, "object_key", ["uploaded_at", "upload_id"])
        .selectExpr(
            "*",
            "explode(array_union(map_keys(types), map_keys(previous.types))) AS column_name",
        )
        .selectExpr(
            "*",
            "previous.types[column_name] AS old_type",
            "types[column_name] AS new_type",
        )
        .filter("NOT old_type <=> new_type")
        .selectExpr(
            "upload_id",
            "column_name",
            "previous.upload_id AS previous_id",
            "CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped' ELSE 'retyped' END AS change",
            "old_type",
            "new_type",
        )
    )
