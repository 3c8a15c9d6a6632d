"""A GARCH(1, 1) volatility model per listing, with the long-run variance fixed at the sample variance.

Given that variance ``v``, the conditional variance is ``v + alpha * excess``, where ``excess`` is the sum of earlier
``r * r - v`` terms, each discounted by ``beta`` per step. The recurrence is linear, so it can be propagated across
blocks, and each block of a listing's history evaluates the full parameter grid in a separate task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.operators.ordered import BLOCK_COL, fold_preceding_blocks
from tickloom.operators.returns import compute_blocked_returns
from tickloom.schemas import LISTING_KEY
from tickloom.sources.scratch import materialize

MIN_RETURNS = 50

# The grid search covers all multiples of 1 / GRID_STEPS with alpha + beta < 1.
GRID_STEPS = 20
BETAS = np.arange(GRID_STEPS) / GRID_STEPS
PARAM_GRID = np.array(
    [(alpha, beta) for beta in range(GRID_STEPS) for alpha in range(GRID_STEPS - beta)]
)


def fit_volatility(bars: DataFrame) -> DataFrame:
    """Return each listing's best ``alpha`` and ``beta``, their ``loss``, and the next-minute volatility forecast."""
    # A struct join key makes the join null-safe for listings without an exchange.
    blocks = materialize(
        compute_blocked_returns(bars)
        .groupBy(*LISTING_KEY, BLOCK_COL)
        .agg(
            *alias_columns(
                squares="sort_array(collect_list(struct(minute, log_return * log_return AS square))).square",
                returns="count(*)",
                total="sum(log_return * log_return)",
            )
        )
        .select(
            F.struct(*LISTING_KEY).alias("listing"),
            BLOCK_COL,
            "squares",
            "returns",
            "total",
        )
    )
    listing_window = Window.partitionBy("listing")
    initial_states = (
        blocks.select(
            "listing",
            BLOCK_COL,
            "returns",
            "total",
            _make_discounted_sums_udf()("squares").alias("discounted"),
        )
        .withColumns(
            {
                "return_count": F.sum("returns").over(listing_window),
                "all": F.sum("total").over(listing_window),
            }
        )
        .where(f"return_count >= {MIN_RETURNS} AND all > 0")
        .selectExpr("*", "all / return_count AS variance")
        .withColumn("excess", _excess_at_block_start())
        .select("listing", BLOCK_COL, "return_count", "variance", "excess")
    )
    return (
        blocks.join(initial_states, ["listing", BLOCK_COL])
        .withColumn(
            "fits", _make_score_candidates_udf()("squares", "variance", "excess")
        )
        .selectExpr("listing", BLOCK_COL, "return_count", "inline(arrays_zip(fits.*))")
        .groupBy("listing", "return_count", "alpha", "beta")
        .agg(
            *alias_columns(
                loss="sum(loss) / return_count",
                next_volatility=f"sqrt(max_by(next_variance, {BLOCK_COL}))",
            )
        )
        .groupBy("listing", "return_count")
        .agg(*alias_columns(best="min(struct(loss, alpha, beta, next_volatility))"))
        .selectExpr(
            "listing.*",
            "return_count",
            "best.alpha",
            "best.beta",
            "best.loss",
            "best.next_volatility",
        )
    )


def _make_discounted_sums_udf():
    def compute_block_sums(squares: np.ndarray) -> np.ndarray:
        return np.vander(BETAS, len(squares)) @ squares

    @F.pandas_udf("array<double>")
    def compute_discounted_sums(squares: pd.Series) -> pd.Series:
        return squares.map(compute_block_sums)

    return compute_discounted_sums


def _excess_at_block_start() -> Column:
    """Return the excess accumulated over a listing's preceding blocks, for each beta."""
    beta = f"(step / {GRID_STEPS})"
    affine_maps = F.expr(f"""transform(discounted, (sum, step) -> struct(
                pow({beta}, returns) AS decay,
                sum - variance * (1 - pow({beta}, returns)) / (1 - {beta}) AS gain))""")

    def apply_block(excesses: Column, block: Column) -> Column:
        return F.zip_with(
            excesses,
            block,
            lambda excess, affine_map: excess * affine_map["decay"]
            + affine_map["gain"],
        )

    return fold_preceding_blocks(
        ["listing"], affine_maps, F.expr(f"array_repeat(0D, {GRID_STEPS})"), apply_block
    )


def score_block(
    squares: np.ndarray, variance: float, first_excess: np.ndarray
) -> dict[str, np.ndarray]:
    """Return each candidate's total loss over one block of squared returns, and its variance after the block."""
    excess = np.column_stack(
        [first_excess, np.tile(squares - variance, (GRID_STEPS, 1))]
    )
    # Prefix scan by recursive doubling: each pass doubles the number of discounted terms summed per entry.
    stride, discount = 1, BETAS[:, None]
    while stride < excess.shape[1]:
        excess[:, stride:] += discount * excess[:, :-stride]
        stride, discount = 2 * stride, discount * discount
    alphas = PARAM_GRID[:, 0] / GRID_STEPS
    beta_indices = PARAM_GRID[:, 1]
    variances = variance + alphas[:, None] * excess[beta_indices]
    return {
        "alpha": alphas,
        "beta": BETAS[beta_indices],
        "loss": (np.log(variances[:, :-1]) + squares / variances[:, :-1]).sum(axis=1),
        "next_variance": variances[:, -1].copy(),
    }


def _make_score_candidates_udf():
    @F.pandas_udf(
        "alpha array<double>, beta array<double>, loss array<double>, next_variance array<double>"
    )
    def score_candidates(
        squares: pd.Series, variance: pd.Series, excess: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(map(score_block, squares, variance, excess))

    return score_candidates
