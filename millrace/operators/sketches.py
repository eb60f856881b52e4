"""Approximate column statistics. Only fixed-size sketches are shuffled, never raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, hll_sketch_estimate, hll_union_agg

from millrace.frames import with_column_evaluated_once
from millrace.functions import cells
from millrace.functions.sql import identifier, literal
from millrace.operators.inference import column_name_at, explode_cells
from millrace.operators.missing import null_missing, text_columns

# 2^14 HyperLogLog buckets give a standard error of 0.8%. The relative rank error of a quantile is at most 1/2,000.
_HLL_BITS = 14
_QUANTILE_ACCURACY = 2000


def estimate_distinct(df: DataFrame, period: Column) -> DataFrame:
    """Return each string column's non-missing and approximate distinct counts, per ``period`` and overall (``all``).

    The overall estimate merges the per-period sketches, so the input is scanned only once.
    """
    sketch_exprs = [
        f"""struct({literal(name)} AS column_name, count({column}) AS n_values,
            hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_HLL_BITS}) AS sketch)"""
        for name in text_columns(df)
        for column in [identifier(name)]
    ]
    return (
        null_missing(df)
        .groupBy(period.alias("period"))
        .agg(expr(f"array({', '.join(sketch_exprs)}) AS sketches"))
        .selectExpr("period", "inline(sketches)")
        .withColumn("period", expr("explode(array(period, 'all'))"))
        .groupBy("column_name", "period")
        .agg(
            F.sum("n_values").alias("n_values"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"),
        )
        .selectExpr(
            "column_name",
            "period",
            "n_values",
            "least(estimate, n_values) AS est_distinct",
        )
    )


def estimate_quantiles(
    df: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate ``percentiles`` of the finite numbers in each string column, ignoring all other values."""
    columns = text_columns(df)
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    values = explode_cells(df, columns).filter(f"NOT {cells.is_missing('cell')}")
    return (
        with_column_evaluated_once(values, "number", cells.convert("cell", "double"))
        .filter(cells.is_finite("number"))
        .groupBy("place")
        .agg(
            count("*").alias("n_numbers"),
            expr(
                f"percentile_approx(number, array({probabilities}), {_QUANTILE_ACCURACY}) AS estimates"
            ),
        )
        .selectExpr(
            column_name_at(columns),
            "n_numbers",
            "posexplode(estimates) AS (step, est_value)",
        )
        .selectExpr(
            "column_name",
            f"array({', '.join(map(str, percentiles))})[step] AS pct",
            "n_numbers",
            "est_value",
        )
    )
