"""Detection of calm and turbulent market regimes with a two-state hidden Markov model.

There is one observation per minute: the mean log magnitude of all listings' returns, which is robust to a
single bad price. Each UTC date is an independent sequence, so Baum-Welch runs its forward and backward
passes on the dates in parallel and aggregates about a dozen sufficient statistics per iteration.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.functions.clock import DAY, period_index
from tickloom.operators.returns import compute_blocked_returns
from tickloom.sources.scratch import materialize_with_metrics

# A return's log magnitude is ln(1 + absolute return in basis points), so an unchanged price maps to zero.
RETURN_UNIT = 1e-4

MIN_VARIANCE = 1e-6

_SUFFICIENT_STATS = ("openings", "moves", "minutes", "totals", "squares", "likelihood")


class RegimeParams(NamedTuple):
    """HMM parameters, indexed by state. The variance is shared, so the state with the higher mean is turbulent."""

    opening: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variance: float


class SmoothingResult(NamedTuple):
    """One date's smoothed and filtered state probabilities per minute, expected transition counts and log likelihood."""

    states: np.ndarray
    forward: np.ndarray
    moves: np.ndarray
    likelihood: float


def label_regimes(bars: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Return the typical price move, turbulence probability and ``regime`` of each market minute.

    ``threshold_factor`` is the ratio of the regime's typical move to the overall typical move. Multiply a price
    threshold by it to adjust for the regime. The regime and factor use the whole day's data; ``live_probability`` uses
    only the minutes up to the current one, as a streaming job would.
    """
    daily_levels, metrics = materialize_with_metrics(
        _collect_daily_levels(bars),
        observed=F.expr("coalesce(sum(observed), 0)"),
        mean=F.expr("coalesce(try_divide(sum(total), sum(observed)), 0)"),
        mean_square=F.expr("coalesce(try_divide(sum(squares), sum(observed)), 0)"),
    )
    model, log_likelihood = (
        _initialize_params(metrics["mean"], metrics["mean_square"]),
        -np.inf,
    )
    # The likelihood is bounded and non-decreasing, so the loop terminates.
    while metrics["observed"]:
        previous_log_likelihood = log_likelihood
        model, log_likelihood = _run_baum_welch_step(daily_levels, model)
        if log_likelihood - previous_log_likelihood < tolerance * metrics["observed"]:
            break

    calm, turbulent = np.argsort(model.means)
    factors = np.exp(model.means - metrics["mean"]).tolist()

    @F.pandas_udf("chance array<double>, live array<double>")
    def compute_turbulence_probabilities(levels: pd.Series) -> pd.DataFrame:
        results = (run_forward_backward(day_levels, model) for day_levels in levels)
        return pd.DataFrame(
            {
                "chance": result.states[:, turbulent],
                "live": result.forward[:, turbulent],
            }
            for result in results
        )

    return (
        daily_levels.withColumn(
            "found", compute_turbulence_probabilities("minutes.level")
        )
        .select("minutes", "found.*")
        .selectExpr("inline(arrays_zip(minutes, chance, live))")
        .selectExpr(
            "minutes.window_start",
            f"expm1(minutes.level) * {RETURN_UNIT}D * 100 AS typical_move_pct",
            "chance AS turbulent_probability",
            "IF(chance > 0.5, 'turbulent', 'calm') AS regime",
            f"IF(chance > 0.5, {factors[turbulent]!r}D, {factors[calm]!r}D) AS threshold_factor",
            "live AS live_probability",
        )
    )


def _collect_daily_levels(bars: DataFrame) -> DataFrame:
    """Return one row per UTC date with a sorted array of up to 1,440 minutes. Minutes without returns have a null level."""
    magnitudes = compute_blocked_returns(bars).selectExpr(
        "window_start", f"log1p(abs(log_return) / {RETURN_UNIT}D) AS size"
    )
    return (
        bars.select("window_start")
        .unionByName(magnitudes, allowMissingColumns=True)
        .groupBy("window_start")
        .agg(*alias_columns(level="avg(size)"))
        .groupBy(period_index("window_start", DAY).alias("day"))
        .agg(
            *alias_columns(
                minutes="sort_array(collect_list(struct(window_start, level)))",
                observed="count(level)",
                total="sum(level)",
                squares="sum(level * level)",
            )
        )
    )


def _initialize_params(mean: float, mean_square: float) -> RegimeParams:
    """Initialize two persistent states whose means are far enough apart to explain half of the observed variance."""
    half_variance = max((mean_square - mean**2) / 2, MIN_VARIANCE)
    return RegimeParams(
        opening=np.array([0.5, 0.5]),
        transitions=np.array([[0.95, 0.05], [0.05, 0.95]]),
        means=mean + np.sqrt(half_variance) * np.array([-1.0, 1.0]),
        variance=half_variance,
    )


def run_forward_backward(levels: np.ndarray, model: RegimeParams) -> SmoothingResult:
    """Compute one date's per-minute state probabilities, expected transition counts and log likelihood.

    A NaN level is treated as a missing observation, and its regime is inferred from the surrounding minutes.
    """
    residuals = np.asarray(levels, dtype=float)[:, None] - model.means
    log_densities = np.nan_to_num(
        -0.5 * (residuals**2 / model.variance + np.log(2 * np.pi * model.variance))
    )
    max_log_densities = log_densities.max(axis=1, keepdims=True)
    densities = np.exp(log_densities - max_log_densities)

    forward = np.empty_like(densities)
    scales = np.empty(len(densities))
    prior = model.opening
    for minute, density in enumerate(densities):
        scales[minute] = prior @ density
        forward[minute] = prior * density / scales[minute]
        prior = forward[minute] @ model.transitions

    scaled_densities = densities / scales[:, None]
    backward = np.ones_like(densities)
    for minute in range(len(densities) - 1, 0, -1):
        backward[minute - 1] = model.transitions @ (
            scaled_densities[minute] * backward[minute]
        )

    transition_counts = model.transitions * (
        forward[:-1].T @ (scaled_densities * backward)[1:]
    )
    return SmoothingResult(
        np.clip(forward * backward, 0, 1),
        forward,
        transition_counts,
        np.log(scales).sum() + max_log_densities.sum(),
    )


def _compute_sufficient_stats(
    levels: np.ndarray, model: RegimeParams
) -> dict[str, np.ndarray]:
    """Compute one date's sufficient statistics for the next parameter update (the E-step)."""
    posteriors, _, transition_counts, log_likelihood = run_forward_backward(
        levels, model
    )
    is_observed = ~np.isnan(levels)
    return {
        "openings": posteriors[0],
        "moves": transition_counts.ravel(),
        "minutes": posteriors[is_observed].sum(axis=0),
        "totals": levels[is_observed] @ posteriors[is_observed],
        "squares": levels[is_observed] ** 2 @ posteriors[is_observed],
        "likelihood": np.array([log_likelihood]),
    }


def _sum_sufficient_stats(
    partial_stats: Sequence[Mapping[str, np.ndarray]],
) -> dict[str, np.ndarray]:
    return {
        name: np.sum([stats[name] for stats in partial_stats], axis=0)
        for name in _SUFFICIENT_STATS
    }


def _run_baum_welch_step(
    daily_levels: DataFrame, model: RegimeParams
) -> tuple[RegimeParams, float]:
    """Run one Baum-Welch iteration and return the updated parameters and the log likelihood of the previous ones."""

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if daily_stats := [
            _compute_sufficient_stats(levels, model)
            for batch in batches
            for levels in batch["level"]
        ]:
            yield pd.DataFrame([_sum_sufficient_stats(daily_stats)])

    partition_stats = daily_levels.select("minutes.level").mapInPandas(
        aggregate_partition,
        ", ".join(f"{name} array<double>" for name in _SUFFICIENT_STATS),
    )
    stats = _sum_sufficient_stats(partition_stats.collect())
    # Laplace smoothing keeps all initial-state and transition probabilities above zero.
    initial_counts = stats["openings"] + 1
    transition_counts = stats["moves"].reshape(2, 2) + 1
    state_counts = stats["minutes"]
    means = np.divide(
        stats["totals"], state_counts, out=model.means.copy(), where=state_counts > 0
    )
    variance = max(
        (stats["squares"] - state_counts * means**2).sum() / state_counts.sum(),
        MIN_VARIANCE,
    )
    updated_model = RegimeParams(
        initial_counts / initial_counts.sum(),
        transition_counts / transition_counts.sum(axis=1, keepdims=True),
        means,
        variance,
    )
    return updated_model, stats["likelihood"][0]
