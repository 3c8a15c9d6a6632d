"""Replay stored rows into a streaming job, one UTC date at a time."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import utc_date
from tickloom.session import configured
from tickloom.sources.files import Folder
from tickloom.sources.sinks import FILTERABLE_TIMESTAMPS
from tickloom.sources.tables import stream_table

DELIVERY_DATE = "delivery_date"


class DailyReplay:
    """Partitions rows into daily batches by a non-null timestamp and moves them to an inbox directory in order.

    Partitioning takes one pass and no shuffle. Each batch is moved by a single rename, so the job sees all
    its files atomically. The inbox is a table partitioned by date on the ``partition`` column.
    """

    def __init__(
        self, rows: DataFrame, time: str, base_dir: str, partition: str = DELIVERY_DATE
    ):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._partition = partition
        self._waiting = Folder(self._spark, f"{base_dir}/waiting")
        self.inbox = Folder(self._spark, f"{base_dir}/inbox")
        self.inbox.create()
        with configured(self._spark, FILTERABLE_TIMESTAMPS):
            rows.withColumn(partition, utc_date(time)).write.parquet(
                self._waiting.path, partitionBy=partition
            )

    def stream(self) -> DataFrame:
        """Read the inbox as a streaming DataFrame."""
        return stream_table(self._spark, self.inbox.path, self._schema)

    def land(self) -> Iterator[str]:
        """Move pending batches to the inbox one at a time, yielding each destination path."""
        for date in sorted(self._waiting.values(self._partition)):
            partition_dir = self.inbox / f"{self._partition}={date}"
            (self._waiting / f"{self._partition}={date}").move_to(partition_dir)
            yield partition_dir.path

    def feed(
        self, query: StreamingQuery, after_each: Callable[[int], object] | None = None
    ) -> None:
        """Deliver batches to a running query, waiting for each to be processed, then stop the query.

        ``after_each`` is called after each batch with the number of batches delivered so far.
        """
        try:
            for batch_count, _ in enumerate(self.land(), 1):
                query.processAllAvailable()
                if after_each:
                    after_each(batch_count)
        finally:
            query.stop()
