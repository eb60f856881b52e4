"""Plans for ``upload_objects``, a versioned store of ad hoc CSV files, and the types declared by their owners."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from millrace.plans import county
from millrace.storage import materialize, scratch_folder
from millrace.uploads import audits, schemas
from millrace.uploads.convert import convert_latest
from millrace.uploads.drift import detect_schema_changes
from millrace.uploads.duplicates import find_duplicates
from millrace.uploads.families import cluster_by_header_similarity
from millrace.uploads.suggestions import compute_holdout_accuracy, suggest_types

log = logging.getLogger(__name__)


def object_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's row and column counts, or the reason it cannot be loaded."""
    return schemas.get_upload_shapes(_uploads(spark, data_dir))


def csv_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each header field to a unique column name."""
    return schemas.resolve_header_names(_uploads(spark, data_dir))


def object_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, inferred type, and value and null counts for each column of every well-formed upload."""
    return schemas.profile_upload_columns(_uploads(spark, data_dir)).drop("classes")


def convert_each_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the latest version of each key to its own Parquet table and return a summary of the output."""
    return convert_latest(
        _uploads(spark, data_dir), scratch_folder(spark, "upload-tables")
    )


def inference_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns where type inference would lose leading zeros or precision."""
    return audits.find_inference_losses(_uploads(spark, data_dir))


def override_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values that would fail a strict load for each column with a declared type."""
    return audits.find_declared_type_violations(
        _uploads(spark, data_dir), county.load(spark, data_dir, "declared_types")
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added columns, removed columns and type changes between consecutive versions of a key."""
    return detect_schema_changes(_uploads(spark, data_dir))


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads with identical table contents and identify which one to keep."""
    return find_duplicates(_uploads(spark, data_dir))


def schema_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster uploads into connected components, linking headers that share at least 70% of their column names."""
    return cluster_by_header_similarity(_uploads(spark, data_dir))


def suggest_type_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a type for each column. Declarations from every fifth upload are held out to log accuracy."""
    declarations_df = county.load(spark, data_dir, "declared_types")
    is_holdout = expr("upload_id % 5 = 0")
    suggestions_df = materialize(
        suggest_types(_uploads(spark, data_dir), declarations_df, is_holdout)
    )
    log.info(
        "Type suggestions against held-out declarations: %s",
        compute_holdout_accuracy(suggestions_df, declarations_df).first(),
    )
    return suggestions_df


def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return county.load(spark, data_dir, "upload_objects", spread=True)
