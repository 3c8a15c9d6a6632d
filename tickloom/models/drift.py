"""Drift detection and refitting for the Gaussian bar models.

Each symbol's model is stored with sufficient statistics (power sums) for its bars since the last review. These
support both drift detection and refitting, so the bars never need to be stored or reread.
"""

from pyspark.sql import DataFrame

from tickloom.functions.aliases import alias_columns
from tickloom.models.gaussian import (
    LOWER_TRIANGLE_INDICES,
    DIMENSIONS,
    MODEL_SCHEMA,
    OUTLIER_SCORE_THRESHOLD,
    RIDGE,
    sql_array,
    with_cholesky_factor,
)
from tickloom.schemas import DOUBLE, INT, schema

# Number of bars a symbol must accumulate between model reviews.
REVIEW_BARS = 60

# A model has drifted when its mean score differs from the expected score by this factor in either direction.
DRIFT_RATIO = 2.0

# Each bar's contribution to the running sums. Scores are capped so a single outlier is not mistaken for drift.
_SUM_EXPRS = {
    "bars": "1D",
    "scores": f"least(score, {OUTLIER_SCORE_THRESHOLD}D)",
    **{f"sum_{i}": f"x{i}" for i in DIMENSIONS},
    **{f"sum_{i}{j}": f"x{i} * x{j}" for i, j in LOWER_TRIANGLE_INDICES},
}

TRACKED_MODEL_SCHEMA = schema(
    MODEL_SCHEMA, model_version=INT, **dict.fromkeys(_SUM_EXPRS, DOUBLE)
)


def review_models(
    tracked_models: DataFrame, scored_bars: DataFrame, review_bars: int = REVIEW_BARS
) -> DataFrame:
    """Update the tracked models with a batch of bars scored by those models.

    When a symbol is due for review and its model is missing or has drifted, fit a new ``model_version`` to the
    bars since the last review. The running sums reset after every review, with or without a refit.
    """
    model_aggs = {name: f"max({name})" for name in ("mean", "factor", "model_version")}
    merged_stats = (
        scored_bars.selectExpr(
            "symbol", *(f"{expr} AS {name}" for name, expr in _SUM_EXPRS.items())
        )
        .groupBy("symbol")
        .agg(*alias_columns(**{name: f"sum({name})" for name in _SUM_EXPRS}))
        .unionByName(tracked_models, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            *alias_columns(
                **model_aggs, **{name: f"sum({name})" for name in _SUM_EXPRS}
            )
        )
    )
    # On the training data, each non-constant feature contributes about 1 to the mean score.
    expected_score = " + ".join(
        f"1 - {RIDGE}D / pow(factor[{LOWER_TRIANGLE_INDICES.index((i, i))}], 2)"
        for i in DIMENSIONS
    )
    has_drifted = (
        f"abs(ln((1 + scores / bars) / (1 + {expected_score}))) >= ln({DRIFT_RATIO})"
    )
    covariance = sql_array(
        f"(sum_{i}{j} - sum_{i} * sum_{j} / bars) / (bars - 1)"
        for i, j in LOWER_TRIANGLE_INDICES
    )
    reviewed_models = merged_stats.selectExpr(
        "*",
        f"bars >= {review_bars} AS is_due",
        f"IF(is_due, model_version IS NULL OR {has_drifted}, false) AS refit",
        f"IF(refit, {covariance}, NULL) AS covariance",
    )
    return with_cholesky_factor(
        reviewed_models.withColumnRenamed("factor", "old_factor")
    ).selectExpr(
        "symbol",
        f"IF(refit, {sql_array(f'sum_{i} / bars' for i in DIMENSIONS)}, mean) AS mean",
        "IF(refit, factor, old_factor) AS factor",
        "IF(refit, coalesce(model_version, 0) + 1, model_version) AS model_version",
        *(f"IF(is_due, 0, {name}) AS {name}" for name in _SUM_EXPRS),
    )
