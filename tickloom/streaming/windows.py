"""Streaming jobs that use Spark's built-in watermarked state and append each result exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom.operators import activity, price_checks
from tickloom.operators.cleaning import in_real_time, with_shifted_watermark
from tickloom.settings import DEFAULTS, Settings
from tickloom.sources.tables import read_table_or_empty
from tickloom.streaming.runner import Runner

# Session windows shuffle by symbol alone. With this setting each task first merges sessions locally, so a
# hot symbol shuffles a few partial sessions instead of all its ticks.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


class _AppendModeJob:
    schema: StructType

    def __init__(self, spark: SparkSession, path: str, settings: Settings = DEFAULTS):
        self._spark = spark
        self._path = path
        self._settings = settings

    def read(self) -> DataFrame:
        """Return the rows appended so far."""
        return read_table_or_empty(self._spark, self._path, self.schema)


class SlidingActivity(_AppendModeJob):
    """Per-symbol trading activity over five-minute windows that slide every minute, emitted as each window closes."""

    schema = activity.ACTIVITY_WINDOW_SCHEMA

    def start(self, ticks: DataFrame, runner: Runner) -> StreamingQuery:
        windows = activity.aggregate_sliding_activity(
            with_shifted_watermark(ticks, self._settings)
        )
        return runner.append(in_real_time(windows, self._settings), self._path)


class TradingBursts(_AppendModeJob):
    """Bursts of rapid trading, each emitted once its session window closes."""

    schema = activity.BURST_SCHEMA

    def start(self, ticks: DataFrame, runner: Runner) -> StreamingQuery:
        bursts = activity.detect_trading_bursts(
            with_shifted_watermark(ticks, self._settings)
        )
        return runner.append(
            in_real_time(bursts, self._settings),
            self._path,
            settings=_LOCAL_SESSION_MERGE_CONF,
        )


class QuoteCheck(_AppendModeJob):
    """Ticks that are inconsistent with the vendor quote for the same minute, regardless of which arrives first."""

    schema = price_checks.QUOTE_MISMATCH_SCHEMA

    def start(
        self, ticks: DataFrame, runner: Runner, quotes: DataFrame
    ) -> StreamingQuery:
        return runner.append(
            price_checks.find_quote_mismatches(ticks, quotes, self._settings),
            self._path,
        )
