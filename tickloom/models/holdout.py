"""The holdout split shared by all supervised models: train on earlier dates, test on the last."""

from pyspark.sql import DataFrame

from tickloom.functions.clock import DAY, to_micros


def get_last_date_start_micros(bars: DataFrame) -> int:
    """Return the start of the last UTC date in epoch microseconds, or 0 if ``bars`` is empty."""
    latest_micros = bars.selectExpr("unix_micros(max(window_start))").first()[0] or 0
    return latest_micros - latest_micros % to_micros(DAY)
