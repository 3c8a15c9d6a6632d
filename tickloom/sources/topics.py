"""Topics of keyed binary records, backed by Kafka or, when there is no broker, by a directory.

Both implementations accept ``key`` and ``value`` records and return a stream with
:data:`~tickloom.schemas.MESSAGE_SCHEMA`.
"""

from dataclasses import dataclass
from itertools import accumulate
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.ranking import with_global_row_number
from tickloom.schemas import LONG, MESSAGE_SCHEMA, schema
from tickloom.sources.files import Folder
from tickloom.sources.sinks import AppendTable

# Name and partition count of the tick topic.
DEFAULT_TOPIC = "stock_ticks"
DEFAULT_PARTITIONS = 3

StartingOffsets = Literal["earliest", "latest"]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package that matches the Spark version."""

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC

    def writer_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}

    def reader_options(
        self, starting_offsets: StartingOffsets = "latest"
    ) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
        }

    def publish(self, records: DataFrame, *order_by: str) -> None:
        """Publish records, sorted by ``order_by`` within each key.

        Kafka preserves order only per producer, so all records for a key are sent by one task. Without
        ``order_by`` there is no shuffle and each task sends its own records.
        """
        if order_by:
            records = records.repartition("key").sortWithinPartitions(*order_by)
        records.select("key", "value").write.format("kafka").options(
            **self.writer_options()
        ).save()

    def subscribe(
        self, checkpoint: str, starting_offsets: StartingOffsets = "latest"
    ) -> DataFrame:
        """Stream the topic's messages. The connector itself stores the starting offsets in the checkpoint."""
        return from_kafka_records(
            self.spark.readStream.format("kafka").load(
                **self.reader_options(starting_offsets)
            )
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to :data:`~tickloom.schemas.MESSAGE_SCHEMA`."""
    return records.selectExpr(
        "key",
        "value",
        "timestamp AS received_at",
        "bigint(partition) AS partition_no",
        "offset AS offset_no",
    )


class FolderTopic:
    """A Parquet-backed topic with one directory per published batch and one subdirectory per partition.

    A key always maps to the same partition. Within a partition, ``offset_no`` starts at zero and increases
    in publish order, without gaps.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitions: int = DEFAULT_PARTITIONS
    ):
        self.spark = spark
        self.partitions = partitions
        self._log = AppendTable(spark, path, MESSAGE_SCHEMA)

    def publish(self, records: DataFrame, *order_by: str) -> None:
        """Append records sorted by ``order_by``. A range sort spreads even one topic partition over many tasks."""
        partitioned_df = records.withColumn(
            "partition_no", F.pmod(F.xxhash64("key"), F.lit(self.partitions))
        )
        ranked_df = with_global_row_number(
            partitioned_df,
            ["partition_no", *order_by, F.xxhash64("key", "value")],
            "_rank",
        )
        row_counts = dict(ranked_df.groupBy("partition_no").count().collect())
        end_offsets = self._end_offsets(set(row_counts))
        first_ranks = accumulate(
            (row_counts.get(partition, 0) for partition in range(self.partitions)),
            initial=1,
        )
        offset_deltas = ", ".join(
            f"{end_offsets.get(partition, 0) - first_rank}L"
            for partition, first_rank in enumerate(first_ranks)
        )
        metadata_columns = {
            "received_at": F.current_timestamp(),
            "offset_no": F.expr(f"_rank + array({offset_deltas})[partition_no]"),
        }
        self._log.append(
            ranked_df.withColumns(metadata_columns), partition_by=["partition_no"]
        )

    def _end_offsets(self, partitions: set[int]) -> dict[int, int]:
        """Return the next offset for each of the non-empty ``partitions``, reading only its latest batch."""
        paths = []
        for batch_id in reversed(self._log.numbers()):
            if not partitions:
                break
            batch_partitions = partitions & set(
                map(int, self._log.folder(batch_id).values("partition_no"))
            )
            paths += [
                f"{self._log.folder(batch_id).path}/partition_no={partition}"
                for partition in batch_partitions
            ]
            partitions = partitions - batch_partitions
        if not paths:
            return {}
        latest_df = (
            self.spark.read.schema(MESSAGE_SCHEMA)
            .option("basePath", self._log.root.path)
            .parquet(*paths)
        )
        return dict(
            latest_df.groupBy("partition_no").agg(F.max("offset_no") + 1).collect()
        )

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self._log.read()

    def subscribe(
        self, checkpoint: str, starting_offsets: StartingOffsets = "latest"
    ) -> DataFrame:
        """Stream the topic's messages. ``starting_offsets`` applies only the first time a checkpoint is used."""
        self._log.root.create()
        subscription_dir = Folder(self.spark, checkpoint) / "subscription"
        if not subscription_dir.values("after"):
            skipped_batch_ids = (
                self._log.numbers() if starting_offsets == "latest" else []
            )
            (subscription_dir / f"after={max(skipped_batch_ids, default=-1)}").create()
        reader = self.spark.readStream.schema(schema(MESSAGE_SCHEMA, batch_id=LONG))
        return (
            reader.parquet(self._log.root.path)
            .filter(F.col("batch_id") > int(subscription_dir.values("after")[0]))
            .selectExpr(*MESSAGE_SCHEMA.names)
        )


Topic = KafkaTopic | FolderTopic
