"""Row and column counts of a DataFrame."""

from pyspark.sql import DataFrame


def shape(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows`` and ``n_cols``, even for empty input. No column data is read."""
    return df.selectExpr("count(*) AS n_rows", f"{len(df.columns)}L AS n_cols")
