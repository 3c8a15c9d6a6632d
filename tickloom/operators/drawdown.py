"""Maximum drawdown per listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.functions.clock import period_index
from tickloom.operators.ordered import BAR_BLOCK_DURATION, with_running_totals
from tickloom.schemas import LISTING_KEY


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute the maximum percent drawdown of each listing's close, with its peak, trough and recovery times.

    A drawdown period (``spell``) starts after each bar at the running peak and ends with the bar that regains it.
    Aggregating by period finds the trough and recovery together, without a second pass over the bars.
    """
    close_prices = bars.selectExpr(
        *LISTING_KEY, "close_price", "unix_micros(window_start) AS at"
    )
    running_peaks = with_running_totals(
        close_prices,
        LISTING_KEY,
        block=period_index("timestamp_micros(at)", BAR_BLOCK_DURATION),
        position=F.col("at"),
        totals={
            "first_visit": (
                F.max,
                F.expr("struct(close_price AS peak, -at AS earliness)"),
            ),
            "last_visit": (F.max, F.expr("struct(close_price AS peak, at)")),
        },
        behind=1,
    )
    drawdown_periods = (
        running_peaks.selectExpr(
            *LISTING_KEY,
            "at",
            "last_visit.at AS spell",
            "-first_visit.earliness AS peak_at",
            "greatest((first_visit.peak - close_price) / first_visit.peak * 100, 0) AS fall",
        )
        .groupBy(*LISTING_KEY, "spell", "peak_at")
        .agg(
            *alias_columns(
                trough="max(struct(fall, -at AS earliness))",
                recovered_at="min(IF(fall = 0, at, NULL))",
            )
        )
    )
    time_exprs = {
        "peak_at": "peak_at",
        "trough_at": "-trough.earliness",
        "recovered_at": "recovered_at",
    }
    return (
        drawdown_periods.groupBy(*LISTING_KEY)
        .agg(*alias_columns(worst="max(struct(trough, peak_at, recovered_at))"))
        .selectExpr(*LISTING_KEY, "worst.*")
        .selectExpr(
            *LISTING_KEY,
            "trough.fall AS drawdown_pct",
            *(
                f"IF(trough.fall > 0, timestamp_micros({expr}), NULL) AS {name}"
                for name, expr in time_exprs.items()
            ),
        )
    )
