"""Supervised forecasting models for each listing's bars, trained with MLlib on all dates but the last."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.functions.clock import DAY, MINUTE, day_slot, to_micros, period_index
from tickloom.models.holdout import get_last_date_start_micros
from tickloom.operators.anomalies import score_history
from tickloom.operators.ordered import BAR_BLOCK_DURATION, with_bounded_window_columns
from tickloom.schemas import BAR_KEY, LISTING_KEY
from tickloom.settings import DEFAULTS, Settings
from tickloom.sources.scratch import materialize, materialize_with_metrics

# Lookback window sizes for each listing's rolling features.
SHORT_WINDOW_BARS = 5
LONG_WINDOW_BARS = 30

# Prior strength: a historical mean over this many bars has the same weight as the prior.
PRIOR_BARS = 10

# Light regularisation keeps the fit stable when features are collinear or constant.
REGULARISATION = 1e-3

# Logistic regression typically converges in a few dozen iterations. Reaching this limit is an error.
MAX_ITERATIONS = 1000

_MAX_LOG_VOLUME = "ln(pow(2, 63))"


class _TrainTestSplit(NamedTuple):
    train: DataFrame
    test: DataFrame
    examples: int
    label_sum: float
    label_varies: bool


def forecast_volumes(bars: DataFrame) -> DataFrame:
    """Predict the volume of each bar on the last date that has a previous bar, using only earlier bars.

    The model is linear in log volume. Its features combine the listing's recent volumes with its historical
    mean at that time of day.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_volume": F.lag("total_volume").over(window),
            "previous_minute": F.lag("minute").over(window),
            "short_level": _trailing_mean("label", window, SHORT_WINDOW_BARS, skip=1),
            "long_level": _trailing_mean("label", window, LONG_WINDOW_BARS, skip=1),
        }

    log_volumes = _with_minute(bars).selectExpr(
        *BAR_KEY, "minute", "total_volume", "ln(1D + total_volume) label"
    )
    windowed = with_bounded_window_columns(
        log_volumes,
        LISTING_KEY,
        "window_start",
        BAR_BLOCK_DURATION,
        build_window_columns,
        before=LONG_WINDOW_BARS,
    )
    examples = _with_daily_history(
        windowed.filter("previous_volume IS NOT NULL"), log_volumes, "label"
    )
    is_recent = f"double(minute - previous_minute <= {LONG_WINDOW_BARS})"
    features = [
        "long_level",
        is_recent,
        f"{is_recent} * (short_level - long_level)",
        f"{is_recent} * (ln(1D + previous_volume) - long_level)",
        f"{is_recent} * ({_shrinkage_mean_sql('slot', 'long_level')} - long_level)",
        f"{_shrinkage_mean_sql('slot', 'long_level')} - long_level",
        f"{_shrinkage_mean_sql('usual', 'long_level')} - long_level",
    ]
    output_cols = (*BAR_KEY, "total_volume", "previous_volume")
    split = _train_test_split(
        examples,
        features,
        [*output_cols, "long_level"],
        get_last_date_start_micros(bars),
    )
    estimator = GeneralizedLinearRegression(regParam=REGULARISATION)
    log_volume_sql = (
        _weighted_sum_sql(estimator.fit(split.train))
        if split.label_varies
        else "long_level"
    )
    return split.test.selectExpr(
        *output_cols,
        f"expm1(least(greatest({log_volume_sql}, 0), {_MAX_LOG_VOLUME})) AS predicted_volume",
    )


def warn_of_anomalies(
    bars: DataFrame, settings: Settings = DEFAULTS, horizon: int = 5
) -> DataFrame:
    """For each bar on the last date, predict the probability that its listing has an anomaly within ``horizon`` minutes.

    Uses logistic regression on the listing's recent price moves, volumes and anomalies, its trading frequency,
    and its historical anomaly rate at that time of day.
    """
    signals = {
        "flag": "double(anomaly_type IS NOT NULL)",
        "move": f"sqrt(least(abs(price_change_pct) / {settings.price_threshold}, 2))",
        "swell": f"sqrt(least(volume_ratio / {settings.volume_threshold}, 2))",
        "pace": "ln(tick_count)",
    }

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "next_anomaly": F.expr("min(IF(flag = 1, minute, NULL))").over(
                window.rowsBetween(1, horizon)
            ),
            "run_start": F.lag("minute", SHORT_WINDOW_BARS).over(window),
            **{
                f"short_{name}": _trailing_mean(name, window, SHORT_WINDOW_BARS)
                for name in signals
            },
            **{
                f"long_{name}": _trailing_mean(name, window, LONG_WINDOW_BARS)
                for name in signals
            },
        }

    scored = _with_minute(score_history(bars, settings))
    bar_signals = materialize(
        scored.select(*BAR_KEY, "minute", *alias_columns(**signals))
    )
    labelled = with_bounded_window_columns(
        bar_signals,
        LISTING_KEY,
        "window_start",
        BAR_BLOCK_DURATION,
        build_window_columns,
        before=LONG_WINDOW_BARS,
        after=horizon,
    ).selectExpr("*", f"double((next_anomaly - minute <= {horizon}) IS TRUE) AS label")
    features = [
        *(f"{prefix}{name}" for name in signals for prefix in ("", "short_", "long_")),
        f"ln(1 + least(minute - run_start, {LONG_WINDOW_BARS}))",
        f"sqrt({_shrinkage_mean_sql('usual', 'long_flag')})",
        f"sqrt({_shrinkage_mean_sql('slot', _shrinkage_mean_sql('usual', 'long_flag'))})",
    ]
    examples = _with_daily_history(labelled, bar_signals, "flag")
    split = _train_test_split(
        examples, features, BAR_KEY, get_last_date_start_micros(bars), horizon
    )
    probability_sql = f"{(split.label_sum + 1) / (split.examples + 2)!r}D"
    if split.label_varies:
        probability_sql = (
            f"1 / (1 + exp(-({_weighted_sum_sql(_fit_logistic(split.train))})))"
        )
    return split.test.selectExpr(
        *BAR_KEY, "label = 1 AS anomaly_follows", f"{probability_sql} AS probability"
    )


def _with_minute(bars: DataFrame) -> DataFrame:
    return bars.withColumn("minute", period_index("window_start", MINUTE))


def _trailing_mean(column: str, window: WindowSpec, bars: int, skip: int = 0) -> Column:
    """Return the rolling mean of a bounded column over ``bars`` rows, ending ``skip`` rows before the current row.

    Uses the difference of two running sums, because Spark re-aggregates a sliding frame for every row.
    """
    cumulative_frame, expired_frame = (
        window.rowsBetween(Window.unboundedPreceding, -offset)
        for offset in (skip, skip + bars)
    )
    total = F.sum(column)
    rolling_sum = total.over(cumulative_frame) - F.coalesce(
        total.over(expired_frame), F.lit(0)
    )
    return F.try_divide(
        rolling_sum, F.least(F.count("*").over(cumulative_frame), F.lit(bars))
    )


def _with_daily_history(
    examples: DataFrame, bars: DataFrame, value_col: str
) -> DataFrame:
    """Add the listing's ``value_col`` sum and bar count over earlier dates, for the same 15-minute slot and overall."""
    key_exprs = {
        "listing": F.struct(*LISTING_KEY),
        "slot": day_slot("window_start"),
        "day": period_index("window_start", DAY),
    }

    def sum_preceding_dates(totals: DataFrame, prefix: str, *keys: str) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy("day")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        running_sums = (
            F.sum(name).over(window).alias(f"{prefix}_{name}")
            for name in ("sum", "bars")
        )
        return totals.select(*keys, "day", *running_sums)

    slot_totals = bars.groupBy(*alias_columns(**key_exprs)).agg(
        *alias_columns(sum=f"sum({value_col})", bars="count(*)")
    )
    daily_totals = slot_totals.groupBy("listing", "day").agg(
        *alias_columns(sum="sum(sum)", bars="sum(bars)")
    )
    history = sum_preceding_dates(slot_totals, "slot", "listing", "slot").join(
        sum_preceding_dates(daily_totals, "usual", "listing"), ["listing", "day"]
    )
    return examples.withColumns(key_exprs).join(history, list(key_exprs))


def _shrinkage_mean_sql(prefix: str, prior: str) -> str:
    """Build SQL for the ``slot`` or ``usual`` mean from :func:`_with_daily_history`, shrunk towards a prior."""
    return f"((nvl({prefix}_sum, 0) + {PRIOR_BARS} * {prior}) / (nvl({prefix}_bars, 0) + {PRIOR_BARS}))"


def _train_test_split(
    examples: DataFrame,
    features: Sequence[str],
    passthrough_cols: Sequence[str],
    test_start_micros: int,
    horizon: int = 0,
) -> _TrainTestSplit:
    """Split examples by time. Training examples whose label horizon reaches the test date are dropped to avoid leakage."""
    test_start_minute = test_start_micros // to_micros(MINUTE)
    is_training = f"minute + {horizon} < {test_start_minute}"
    train_label = f"IF({is_training}, label, NULL)"
    materialized, metrics = materialize_with_metrics(
        examples.selectExpr(
            *passthrough_cols,
            "minute",
            "label",
            f"array({', '.join(features)}) AS features",
        ),
        examples=F.expr(f"count_if({is_training})"),
        label_sum=F.expr(f"coalesce(sum({train_label}), 0)"),
        label_varies=F.expr(f"(max({train_label}) > min({train_label})) IS TRUE"),
    )
    train = materialized.filter(is_training).select(
        "label", array_to_vector("features").alias("features")
    )
    return _TrainTestSplit(
        train, materialized.filter(f"minute >= {test_start_minute}"), **metrics
    )


def _fit_logistic(train: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression using line search, which converges even when the classes are separable."""
    model = LogisticRegression(regParam=REGULARISATION, maxIter=MAX_ITERATIONS).fit(
        train
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(f"The model did not converge in {MAX_ITERATIONS} passes")
    return model


def _weighted_sum_sql(
    model: GeneralizedLinearRegressionModel | LogisticRegressionModel,
) -> str:
    """Build SQL for the model's linear predictor: the intercept plus the weighted sum of ``features``."""
    terms = (
        f"{weight!r}D * features[{i}]"
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return " + ".join([f"{model.intercept!r}D", *terms])
