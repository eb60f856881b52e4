"""A naive Bayes classifier over text features, trained and applied with aggregations and joins.

The model is a DataFrame, so it scales to any number of features. Weights are fixed-point integers, which makes
their sums, and therefore the predictions, independent of task completion order.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.functions.sql import literal, literals
from millrace.storage import materialize

_FIXED_POINT_SCALE = 1_000_000

# Pseudocount added to each feature, distributed across labels according to the class priors.
_SMOOTHING = 2


def classify_naive_bayes(
    examples: DataFrame, keys: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Train on rows with a non-null ``label`` and return a ``prediction`` and ``confidence`` for every row.

    Rows must have ``keys`` and a non-empty ``features`` array. Ties are broken by the order of ``labels``, so the
    first label is predicted when there is no training data. ``examples`` is scanned multiple times.
    """
    training = examples.filter("label IS NOT NULL")
    count_exprs = [f"count_if(label = {literal(label)})" for label in labels]
    label_counts = training.selectExpr(*count_exprs).first()
    priors = [(count + 1) / (sum(label_counts) + len(labels)) for count in label_counts]
    weight_exprs = [
        f"bigint({_FIXED_POINT_SCALE} * ln(({count_expr} / {prior!r}D + {_SMOOTHING}) / (count(*) + {_SMOOTHING})))"
        for count_expr, prior in zip(count_exprs, priors)
    ]
    model = materialize(
        training.selectExpr("label", "explode(features) AS feature")
        .groupBy("feature")
        .agg(expr(f"array({', '.join(weight_exprs)}) AS weights"))
    )
    score_exprs = [
        f"{int(_FIXED_POINT_SCALE * math.log(prior))} + coalesce(sum(weights[{index}]), 0)"
        for index, prior in enumerate(priors)
    ]
    return (
        examples.selectExpr(*keys, "explode(features) AS feature")
        .join(model, "feature", "left")
        .groupBy(*keys)
        .agg(expr(f"array({', '.join(score_exprs)}) AS scores"))
        .selectExpr("*", "array_max(scores) AS best")
        .selectExpr(
            *keys,
            f"element_at(array({literals(labels)}), int(array_position(scores, best))) AS prediction",
            f"1 / aggregate(scores, 0D, (total, score) -> total + exp((score - best) / {_FIXED_POINT_SCALE})) AS confidence",
        )
    )
