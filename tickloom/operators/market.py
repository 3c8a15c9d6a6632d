"""Market-wide analytics: top movers, breadth, intraday activity, data coverage and betas."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.functions.clock import DAY, day_slot, period_index, utc_date
from tickloom.functions.numbers import PRICE_DECIMALS, percent_change
from tickloom.operators.anomalies import is_price_move
from tickloom.operators.bars import aggregate_daily_bars
from tickloom.operators.joins import lookup_side
from tickloom.operators.ranking import compute_exact_medians, get_top_n_per_group
from tickloom.operators.returns import MIN_RETURNS
from tickloom.schemas import LISTING_KEY
from tickloom.settings import DEFAULTS, Settings
from tickloom.sources.scratch import materialize

# Approximate relative floating-point error left after subtracting one return from a minute's sum.
_CANCELLATION_TOLERANCE = 1e-13


def rank_top_movers(bars: DataFrame, limit: int = 10) -> DataFrame:
    """Rank the top ``gainers``, ``losers`` and ``most_active`` listings for each date."""
    rounded_change_sql = f"round(change_pct, {PRICE_DECIMALS})"
    candidates_df = (
        aggregate_daily_bars(bars)
        .withColumn("change_pct", percent_change("close_price", "open_price"))
        .selectExpr(
            "*",
            f"""stack(3, 'gainers', change_pct > 0, {rounded_change_sql},
                         'losers', change_pct < 0, -{rounded_change_sql},
                         'most_active', true, double(tick_count)) AS (board, qualifies, merit)""",
        )
        .filter("qualifies")
    )
    return get_top_n_per_group(
        candidates_df,
        ["trade_date", "board"],
        [F.desc("merit"), *LISTING_KEY],
        limit,
        "rank_no",
    ).selectExpr(
        "trade_date",
        "board",
        "rank_no",
        *LISTING_KEY,
        "change_pct",
        "total_volume",
        "tick_count",
    )


def compute_market_breadth(
    bars: DataFrame,
    settings: Settings = DEFAULTS,
    min_anomalies: int = 3,
    min_share: float = 0.25,
) -> DataFrame:
    """Count advancing and declining stocks per exchange and minute, and flag market-wide price shocks."""
    breadth_df = bars.groupBy("exchange", "window_start").agg(
        *alias_columns(
            advancing="count_if(price_change > 0)",
            declining="count_if(price_change < 0)",
            unchanged="count_if(price_change = 0)",
            price_anomalies=F.count_if(is_price_move(settings)),
            bars="count(*)",
        )
    )
    daily_window = Window.partitionBy(
        "exchange", period_index("window_start", DAY)
    ).orderBy("window_start")
    return breadth_df.withColumn(
        "advance_decline_line", F.expr("sum(advancing - declining)").over(daily_window)
    ).selectExpr(
        "exchange",
        "window_start",
        "advancing",
        "declining",
        "unchanged",
        "advance_decline_line",
        "price_anomalies",
        f"price_anomalies >= {min_anomalies} AND price_anomalies >= {min_share}D * bars AS is_market_wide",
    )


def aggregate_slot_activity(bars: DataFrame) -> DataFrame:
    """Aggregate each symbol's volume, tick count and volume share by 15-minute time-of-day slot."""
    return (
        bars.groupBy("symbol", day_slot("window_start").alias("slot"))
        .agg(
            *alias_columns(
                total_volume="sum(total_volume)", tick_count="sum(tick_count)"
            )
        )
        .selectExpr(
            "*",
            "try_divide(total_volume, sum(total_volume) OVER (PARTITION BY symbol)) volume_share",
        )
    )


def compute_volume_profiles(bars: DataFrame) -> DataFrame:
    """Extend :func:`aggregate_slot_activity` with the exact median bar volume per symbol and slot."""
    slotted_df = bars.withColumn("slot", day_slot("window_start"))
    medians_df = compute_exact_medians(
        slotted_df, ["symbol", "slot"], "total_volume", "median_bar_volume"
    )
    return (
        aggregate_slot_activity(bars)
        .join(medians_df, ["symbol", "slot"])
        .selectExpr(
            "symbol",
            "slot",
            "total_volume",
            "tick_count",
            "median_bar_volume",
            "volume_share",
        )
    )


def compute_daily_coverage(bars: DataFrame) -> DataFrame:
    """Compute coverage, missing minutes and the longest gap for each listing and trading date since its first bar.

    A market minute is one in which any listing has a bar. Numbering these minutes lets gaps be computed
    as differences between consecutive bars, without generating a row for each missing minute.
    """
    calendar_df = lookup_side(
        bars.select("window_start")
        .distinct()
        .withColumn("trade_date", utc_date("window_start"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY trade_date ORDER BY window_start) AS minute_no",
        )
    )
    trade_dates_df = calendar_df.groupBy("trade_date").agg(
        *alias_columns(market_minutes="count(*)")
    )
    daily_window = Window.partitionBy(*LISTING_KEY, "trade_date").orderBy("minute_no")
    daily_stats_df = (
        bars.join(calendar_df, "window_start")
        .withColumn("previous_no", F.lag("minute_no", default=0).over(daily_window))
        .groupBy(*LISTING_KEY, "trade_date")
        .agg(
            *alias_columns(
                bars="count(*)",
                inner_gap="max(minute_no - previous_no - 1)",
                last_no="max(minute_no)",
            )
        )
        .withColumnRenamed("trade_date", "traded_on")
    )
    next_trade_date = F.lead("traded_on").over(
        Window.partitionBy(*LISTING_KEY).orderBy("traded_on")
    )
    return (
        daily_stats_df.withColumn("idle_until", F.date_sub(next_trade_date, 1))
        .withColumn("last_date", trade_dates_df.selectExpr("max(trade_date)").scalar())
        .selectExpr(
            "*",
            "explode(sequence(0, date_diff(nvl(idle_until, last_date), traded_on))) AS days_idle",
        )
        .selectExpr(
            "*",
            "date_add(traded_on, days_idle) AS trade_date",
            "IF(days_idle = 0, bars, 0) bar_count",
        )
        .join(trade_dates_df, "trade_date")
        .selectExpr(
            *LISTING_KEY,
            "trade_date",
            "bar_count",
            "market_minutes - bar_count AS missing_minutes",
            "bar_count / market_minutes AS coverage",
            "IF(days_idle = 0, greatest(inner_gap, market_minutes - last_no), market_minutes) AS longest_gap",
        )
    )


def compute_betas(returns: DataFrame) -> DataFrame:
    """Compute each symbol's beta and correlation against the mean return of all other symbols.

    The leave-one-out mean is derived from the minute's total minus the symbol's return, avoiding a pairwise join.
    """
    returns = materialize(returns)
    minute_totals_df = returns.groupBy("minute").agg(
        *alias_columns(total="sum(log_return)", stocks="count(*)")
    )
    moments_df = (
        returns.join(lookup_side(minute_totals_df.filter("stocks > 1")), "minute")
        .selectExpr(
            "symbol",
            "log_return AS own",
            "(total - log_return) / (stocks - 1) AS others",
        )
        .groupBy("symbol")
        .agg(
            *alias_columns(
                return_count="count(*)",
                covariance="covar_pop(own, others)",
                own_variance="var_pop(own)",
                others_variance="var_pop(others)",
                own_varies="max(own) > min(own)",
                others_vary=f"max(others) - min(others) > {_CANCELLATION_TOLERANCE} * max(abs(own) + abs(others))",
            )
        )
    )
    return moments_df.filter(f"return_count >= {MIN_RETURNS}").selectExpr(
        "symbol",
        "return_count",
        "IF(others_vary, IF(own_varies, covariance / others_variance, 0), NULL) AS beta",
        "IF(others_vary AND own_varies, covariance / sqrt(own_variance * others_variance), NULL) correlation",
    )
