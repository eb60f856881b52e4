"""Find uploads with duplicate content, regardless of how it was serialized."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.frames import with_column_evaluated_once
from millrace.functions import cells, dialect
from millrace.operators.skew import with_group_totals
from millrace.storage import materialize
from millrace.uploads.schemas import parse_valid_uploads


def find_duplicates(uploads: DataFrame) -> DataFrame:
    """Return each duplicated upload with its group's earliest upload (``keep_id``), group size and row count.

    Two uploads are duplicates if they have the same header and the same records in any order. Compression, quoting,
    line endings and the representation of missing values are ignored. Each record is hashed map-side with SHA-256,
    and an upload's fingerprint is built from sums of those hashes, so its records are never sorted or collected.
    """
    normalized_record = f"zip_with(header, {dialect.fields('record')}, (_name, _cell) -> {cells.null_if_missing('_cell')})"
    hash_sums = ", ".join(
        f"sum(bigint(conv(substr(digest, {start}, 7), 16, 10)))"
        for start in range(1, 36, 7)
    )
    parsed_df = with_column_evaluated_once(
        parse_valid_uploads(uploads, "upload_id", "uploaded_at"),
        "header_digest",
        "sha2(to_json(header), 256)",
    )
    fingerprints = materialize(
        with_column_evaluated_once(
            parsed_df.selectExpr("*", "explode(records) AS record"),
            "digest",
            f"sha2(to_json({normalized_record}), 256)",
        )
        .groupBy("upload_id", "uploaded_at", "header_digest")
        .agg(
            expr("count(*) AS n_rows"),
            expr(
                f"concat_ws(' ', header_digest, count(*), {hash_sums}) AS fingerprint"
            ),
        )
        .drop("header_digest")
    )
    aggregations = {
        "earliest": ("min", "struct(uploaded_at, upload_id)"),
        "group_size": ("sum", "1"),
    }
    duplicates = with_group_totals(
        fingerprints, "fingerprint", "upload_id", aggregations
    ).filter("group_size > 1")
    return duplicates.selectExpr(
        "upload_id", "earliest.upload_id AS keep_id", "group_size", "n_rows"
    )
