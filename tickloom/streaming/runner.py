"""Helpers for running streaming queries, including checkpoint and trigger configuration."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.functions.clock import SECOND, to_interval_string
from tickloom.session import configured, is_local, local_defaults, unset
from tickloom.sources.files import Folder
from tickloom.sources.sinks import FILTERABLE_TIMESTAMPS, Table

POLL_INTERVAL = 10 * SECOND

# On a cluster, state may outgrow the heap: all keys in a backlog are held until its micro-batch completes.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Callback that receives a micro-batch's id and the number of rows written.
BatchReporter = Callable[[int, int], None]


def make_count_logger(label: str) -> BatchReporter:
    """Return a reporter that logs each micro-batch's row count to the ``tickloom`` logger."""
    return lambda batch_id, rows: logging.getLogger("tickloom").info(
        "Delivery %d: %d %s", batch_id, rows, label
    )


@dataclass(frozen=True)
class Runner:
    """Starts a single streaming query.

    Attributes:
        checkpoint: Directory for the query's offsets and state. Reusing it resumes the query.
        every: Trigger interval. ``None`` processes all available input and then stops the query.
    """

    checkpoint: str
    every: timedelta | None = POLL_INTERVAL

    def append(
        self,
        rows: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Append a stream to a Parquet table with exactly-once semantics."""
        self._require_own_output(Folder(rows.sparkSession, path) / "_spark_metadata")
        writer = rows.writeStream.format("parquet").option("path", path)
        return self._start(
            rows,
            writer.partitionBy(*partition_by) if partition_by else writer,
            settings,
        )

    def for_each_delivery(
        self,
        rows: DataFrame,
        batch_handler: Callable[[DataFrame, int], object],
        outputs: Sequence[Table],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``batch_handler`` with each micro-batch and its id, to write the ``outputs`` under that id.

        The handler must write the last table in ``outputs`` last. A micro-batch that is replayed after a failure
        is skipped if that table already contains it.
        """
        for table in outputs:
            self._require_own_output(table.root, f"{table.counter}=[0-9]*")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if outputs[-1].has(batch_id):
                # Upstream stateful operators commit their state only when their output is consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                batch_handler(batch_df, batch_id)

        return self._start(
            rows, rows.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def merge_each_delivery(
        self,
        rows: DataFrame,
        merge_batch: Callable[[DataFrame], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``merge_batch`` with each micro-batch. It must be idempotent, since a failure can cause a replay."""
        return self._start(
            rows,
            rows.writeStream.outputMode(mode).foreachBatch(
                lambda batch_df, _: merge_batch(batch_df)
            ),
        )

    def _require_own_output(self, output_dir: Folder, batch_glob: str = "*") -> None:
        """Reject existing output if the checkpoint is new: ids restart at zero, so batches would look like replays."""
        if not (
            Folder(output_dir.spark, self.checkpoint) / "offsets"
        ).exists() and output_dir.names(batch_glob):
            raise ValueError(
                f"{output_dir.path} was not written with checkpoint {self.checkpoint}"
            )

    def _start(
        self,
        rows: DataFrame,
        writer: DataStreamWriter,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        spark = rows.sparkSession
        trigger = (
            {"availableNow": True}
            if self.every is None
            else {"processingTime": to_interval_string(self.every)}
        )
        defaults = (
            local_defaults(spark)
            if is_local(spark)
            else unset(spark, ROCKSDB_STATE_STORE_CONF)
        )
        # A query copies the session configuration when it starts.
        with configured(
            spark, {**FILTERABLE_TIMESTAMPS, **defaults, **(settings or {})}
        ):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def start_in_order(
    start_fns: Sequence[Callable[[], StreamingQuery]], drain: bool
) -> list[StreamingQuery]:
    """Start dependent queries, upstream first. With ``drain``, wait for each to finish before starting the next."""
    queries = []
    try:
        for start_fn in start_fns:
            queries.append(start_fn())
            if drain:
                queries[-1].awaitTermination()
    except BaseException:
        for query in queries:
            query.stop()
        raise
    return queries


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist a DataFrame that a micro-batch writes to several sinks. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
