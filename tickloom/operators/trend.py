"""Exponential moving averages (EMAs) over each listing's full history."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import period_index
from tickloom.operators.ordered import (
    BAR_BLOCK_DURATION,
    BLOCK_COL,
    fold_preceding_blocks,
)
from tickloom.schemas import BAR_KEY, LISTING_KEY
from tickloom.sources.scratch import materialize


def compute_emas(bars: DataFrame, **spans: int) -> DataFrame:
    """Return each bar's key with one EMA of the close price per named span.

    The EMA after a block is an affine function of the EMA before it. Each block is reduced to that affine
    map, the maps are composed to find each block's initial EMA, and all blocks are then processed in parallel.
    """
    alphas = {name: 2 / (span + 1) for name, span in spans.items()}
    # One row per block. A struct join key makes the join null-safe on exchange.
    blocks = materialize(
        bars.groupBy(
            F.struct(*LISTING_KEY).alias("listing"),
            period_index("window_start", BAR_BLOCK_DURATION).alias(BLOCK_COL),
        )
        .agg(
            F.expr(
                "sort_array(collect_list(struct(window_start, close_price))) AS bars"
            )
        )
        .selectExpr(
            "listing", BLOCK_COL, "bars.window_start", "bars.close_price AS closes"
        )
    )
    affine_maps = blocks.selectExpr(
        "listing",
        BLOCK_COL,
        "closes[0] AS first_close",
        *(
            f"""struct(pow({1 - alpha}D, size(closes)) AS decay,
                       aggregate(closes, 0D, (ema, close) -> ema + (close - ema) * {alpha}D) AS gain) {name}"""
            for name, alpha in alphas.items()
        ),
    )
    first_close = F.first("first_close").over(
        Window.partitionBy("listing").orderBy(BLOCK_COL)
    )
    initial_emas = affine_maps.withColumns(
        {
            name: fold_preceding_blocks(
                ["listing"], F.col(name), first_close, _apply_affine_map
            )
            for name in alphas
        }
    )
    return (
        blocks.join(initial_emas, ["listing", BLOCK_COL])
        .withColumns(
            {
                name: _make_ema_step(alpha)("closes", name)
                for name, alpha in alphas.items()
            }
        )
        .selectExpr(
            "listing.*", f"inline(arrays_zip(window_start, {', '.join(alphas)}))"
        )
    )


def _apply_affine_map(average: Column, block: Column) -> Column:
    return average * block["decay"] + block["gain"]


def _make_ema_step(alpha: float):
    def compute_block_ema(closes: np.ndarray, initial_ema: float) -> np.ndarray:
        return (
            pd.Series(np.append(initial_ema, closes))
            .ewm(alpha=alpha, adjust=False)
            .mean()
            .to_numpy()[1:]
        )

    @F.pandas_udf("array<double>")
    def ema_udf(closes: pd.Series, initial_emas: pd.Series) -> pd.Series:
        return pd.Series(map(compute_block_ema, closes, initial_emas))

    return ema_udf


def label_trends(
    bars: DataFrame, fast: int = 12, slow: int = 26, band: float = 0.001
) -> DataFrame:
    """Label each bar ``up``, ``down`` or ``flat`` by comparing its fast EMA with a band around the slow EMA."""
    return compute_emas(bars, ema_fast=fast, ema_slow=slow).selectExpr(
        *BAR_KEY,
        "ema_fast",
        "ema_slow",
        f"""CASE WHEN ema_fast > {1 + band}D * ema_slow THEN 'up'
                 WHEN ema_fast < {1 - band}D * ema_slow THEN 'down'
                 ELSE 'flat' END AS trend""",
    )
