"""Run the stages downstream of bronze one backlog at a time, tracking each stage's input row count."""

from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.schemas import BAR_SCHEMA, LANDED_TICK_SCHEMA, TICK_SCHEMA
from tickloom.session import configured, listing_defaults
from tickloom.sources.files import Folder, get_input_files
from tickloom.sources.sinks import Table
from tickloom.sources.tables import read_files, read_table_or_empty, stream_table
from tickloom.streaming import stages
from tickloom.streaming.runner import Runner, cached

FOLLOWED_TABLES = {
    "bronze": LANDED_TICK_SCHEMA,
    "silver": TICK_SCHEMA,
    "bars": BAR_SCHEMA,
}


class _SinglePassRunner(Runner):
    """Caches each micro-batch so that its rows are counted once, even if the stage runs several actions on it."""

    def for_each_delivery(
        self,
        rows: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        outputs: Sequence[Table],
        mode: str = "append",
    ) -> StreamingQuery:
        def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                process_batch(batch_df, batch_id)

        return super().for_each_delivery(rows, process_cached_batch, outputs, mode)


class MeteredStages:
    """Runs the stages from bronze to anomalies under ``root``. ``consumed`` counts the rows read per source table."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._read_back: dict[
            tuple[str, str], dict[frozenset[str], tuple[int, int]]
        ] = {}
        self.consumed: Counter[str] = Counter()

    def path(self, table: str) -> str:
        return f"{self._root}/{table}"

    def read(self, table: str) -> DataFrame:
        """Read the current rows of a table in :data:`FOLLOWED_TABLES`."""
        return read_table_or_empty(
            self._spark, self.path(table), FOLLOWED_TABLES[table]
        )

    def totals(self, table: str, column: str) -> tuple[int, int]:
        """Return the row count and the sum of ``column`` over the table's active files.

        Files are immutable, so totals cached by an earlier call are reused as long as all their files remain active.
        """
        table_dir = Folder(self._spark, self.path(table))
        active_files = frozenset(
            table_dir.relative_names(get_input_files(self.read(table)))
        )
        subtotals = {
            files: sums
            for files, sums in self._read_back.get((table, column), {}).items()
            if files <= active_files
        }
        if uncached_files := active_files.difference(*subtotals):
            df = read_files(table_dir, uncached_files, FOLLOWED_TABLES[table])
            subtotals[uncached_files] = df.selectExpr(
                "count(*)", f"nvl(sum({column}), 0)"
            ).first()
        self._read_back[table, column] = subtotals
        return sum(count for count, _ in subtotals.values()), sum(
            total for _, total in subtotals.values()
        )

    def land(self, ticks: DataFrame) -> None:
        """Append a stream's backlog to bronze, with one partition per ``ingested_at`` value."""
        partitioned_df = ticks.withColumn("landing", F.unix_micros("ingested_at"))
        self._runner("bronze").append(
            partitioned_df, self.path("bronze"), ["landing"]
        ).awaitTermination()

    def catch_up(self) -> None:
        """Resume each stage from its checkpoint, upstream first, and run it until its backlog is processed."""
        self._drain(stages.start_silver, "bronze", "silver")
        self._drain(stages.start_bars, "silver", "bars")
        self._drain(
            partial(stages.start_anomalies, history_paths=[self.path("bars")]),
            "bars",
            "anomalies",
        )

    def _drain(
        self,
        start: Callable[[DataFrame, Runner, str], StreamingQuery],
        source: str,
        output: str,
    ) -> None:
        Folder(self._spark, self.path(source)).create()
        source_df = stream_table(
            self._spark, self.path(source), FOLLOWED_TABLES[source]
        )
        observed_df = source_df.observe("received", F.count("*").alias("rows"))
        # The file stream source lists files using the live session config, not the query's copy of it.
        with configured(self._spark, listing_defaults(self._spark)):
            query = start(observed_df, self._runner(output), self.path(output))
            query.awaitTermination()
        for progress in query.recentProgress:
            self.consumed[source] += sum(
                metrics["rows"] for metrics in progress.observedMetrics.values()
            )

    def _runner(self, table: str) -> Runner:
        # Only the anomaly stage evaluates a micro-batch more than once.
        runner_cls = _SinglePassRunner if table == "anomalies" else Runner
        return runner_cls(f"{self._root}/checkpoints/{table}", every=None)
