"""A multivariate Gaussian model per symbol that scores each bar by its squared Mahalanobis distance.

Fitting is a single aggregation, and the 4x4 linear algebra is written as column expressions, so neither
fitting nor scoring collects a symbol's bars or leaves the JVM.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickloom.functions.aliases import alias_columns
from tickloom.functions.clock import timestamp_literal
from tickloom.models.holdout import get_last_date_start_micros
from tickloom.schemas import BAR_KEY, DOUBLE, STRING, TIMESTAMP, schema

FEATURES = (
    "price_change_pct",
    "(high_price - low_price) / open_price * 100",
    "ln(1D + total_volume)",
    "ln(tick_count)",
)
DIMENSIONS = range(len(FEATURES))

# Symmetric and triangular matrices are stored as packed arrays, in this index order.
LOWER_TRIANGLE_INDICES = [(i, j) for i in DIMENSIONS for j in range(i + 1)]

# Added to every variance so that a constant feature does not make the covariance matrix singular.
RIDGE = 1e-4

OUTLIER_SCORE_THRESHOLD = 25.0
MIN_TRAINING_BARS = 30

BAR_FEATURES_SCHEMA = schema(
    symbol=STRING,
    exchange=STRING,
    window_start=TIMESTAMP,
    **{f"x{i}": DOUBLE for i in DIMENSIONS},
)

# ``factor`` is the Cholesky factor of the covariance matrix.
MODEL_SCHEMA = schema(symbol=STRING, mean=ArrayType(DOUBLE), factor=ArrayType(DOUBLE))


def sql_array(exprs) -> str:
    """Combine SQL expressions into one array expression."""
    return f"array({', '.join(exprs)})"


def with_features(bars: DataFrame) -> DataFrame:
    """Select each bar's key and features ``x0`` to ``x3``: price change, price range, log volume and log tick count."""
    return bars.selectExpr(*BAR_KEY, *(f"{FEATURES[i]} AS x{i}" for i in DIMENSIONS))


def with_cholesky_factor(moments: DataFrame) -> DataFrame:
    """Replace the ``covariance`` column with the Cholesky ``factor`` of the ridge-regularised matrix."""
    element_exprs = []
    for index, (i, j) in enumerate(LOWER_TRIANGLE_INDICES):
        residual = " - ".join(
            [f"covariance[{index}]", *(f"l{i}{k} * l{j}{k}" for k in range(j))]
        )
        element_exprs.append(
            f"sqrt(greatest({residual}, 0) + {RIDGE}D) l{i}{j}"
            if i == j
            else f"({residual}) / l{j}{j} l{i}{j}"
        )
    passthrough_cols = [name for name in moments.columns if name != "covariance"]
    factor = sql_array(f"l{i}{j}" for i, j in LOWER_TRIANGLE_INDICES)
    return moments.selectExpr(*passthrough_cols, *element_exprs).selectExpr(
        *passthrough_cols, f"{factor} AS factor"
    )


def fit(features: DataFrame, min_bars: int = MIN_TRAINING_BARS) -> DataFrame:
    """Fit a model for each symbol with at least ``min_bars`` bars."""
    moments = features.groupBy("symbol").agg(
        *alias_columns(
            bars="count(*)",
            mean=sql_array(f"avg(x{i})" for i in DIMENSIONS),
            covariance=sql_array(
                f"covar_samp(x{i}, x{j})" for i, j in LOWER_TRIANGLE_INDICES
            ),
        )
    )
    return with_cholesky_factor(moments.filter(f"bars >= {min_bars}").drop("bars"))


def score(features: DataFrame, models: DataFrame) -> DataFrame:
    """Join each bar to its symbol's model and add ``score`` and ``is_outlier``. The score is null if there is no model."""
    whitened_exprs = []
    for i in DIMENSIONS:
        residual = " - ".join(
            [
                f"x{i} - mean[{i}]",
                *(
                    f"factor[{LOWER_TRIANGLE_INDICES.index((i, k))}] * z{k}"
                    for k in range(i)
                ),
            ]
        )
        whitened_exprs.append(
            f"({residual}) / factor[{LOWER_TRIANGLE_INDICES.index((i, i))}] AS z{i}"
        )
    return features.join(models, "symbol", "left").selectExpr(
        "*",
        *whitened_exprs,
        " + ".join(f"z{i} * z{i}" for i in DIMENSIONS) + " AS score",
        f"(score >= {OUTLIER_SCORE_THRESHOLD}D) IS TRUE AS is_outlier",
    )


def score_last_date_outliers(bars: DataFrame) -> DataFrame:
    """Score the bars of the last UTC date using models fitted on all earlier dates."""
    features = with_features(bars)
    is_training = F.col("window_start") < timestamp_literal(
        get_last_date_start_micros(bars)
    )
    scored = score(features.filter(~is_training), fit(features.filter(is_training)))
    return scored.selectExpr(*BAR_KEY, "score", "is_outlier")
