"""Count the values that are lost or changed in an export round trip."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from millrace.functions.cells import equals_exactly
from millrace.functions.sql import identifier, literal


def reconcile(
    source_df: DataFrame, exports: Mapping[str, DataFrame], join_key: str
) -> DataFrame:
    """Count the rows and nulls read back, and the source rows whose value changed, per export and column.

    Rows are matched on ``join_key``; rows that share a key must be exact duplicates. Equality is null-safe, NaN equals
    NaN, and numbers compare by exact value regardless of type. A missing row counts as changed in every column.
    """
    source_counts_df = _count_duplicates(source_df)
    reports = [
        _compare_export(source_counts_df, _count_duplicates(df), join_key, name)
        for name, df in exports.items()
    ]
    return reduce(DataFrame.union, reports)


def _count_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows and count them in ``_copies``, so the join stays one-to-one however often a row repeats."""
    return df.groupBy(*map(identifier, df.columns)).agg(count("*").alias("_copies"))


def _compare_export(
    source_df: DataFrame, export_df: DataFrame, join_key: str, format_name: str
) -> DataFrame:
    export_types = dict(export_df.dtypes)
    stats_exprs = []
    for name, source_type in source_df.drop("_copies").dtypes:
        source_col = identifier("before", name)
        export_col = identifier("after", name)
        is_equal = f"{source_col} <=> {export_col}"
        if (source_type, export_types[name]) == ("bigint", "double"):
            is_equal = f"coalesce({equals_exactly(source_col, export_col)}, {is_equal})"
        stats_exprs.append(
            f"""struct({literal(format_name)} AS format, {literal(name)} AS column_name,
                coalesce(sum(after._copies), 0) AS n_rows,
                coalesce(sum(IF({export_col} IS NULL, after._copies, 0)), 0) AS n_null,
                coalesce(sum(IF(after._copies IS NOT NULL AND {is_equal}, 0, before._copies)), 0) AS n_changed)"""
        )
    join_condition = expr(
        f"{identifier('before', join_key)} = {identifier('after', join_key)}"
    )
    joined_df = source_df.alias("before").join(
        export_df.alias("after"), join_condition, "full"
    )
    return joined_df.selectExpr(
        f"array({', '.join(stats_exprs)}) AS figures"
    ).selectExpr("inline(figures)")
