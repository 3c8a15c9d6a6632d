"""Jobs that publish ticks to a topic."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame

from tickloom.functions.aliases import alias_columns
from tickloom.functions.clock import timestamp_literal, to_micros, period_index
from tickloom.operators.codec import encode_ticks
from tickloom.operators.quotes import (
    get_latest_quotes,
    quotes_to_ticks,
    get_rejected_quotes,
)
from tickloom.schemas import MESSAGE_SCHEMA
from tickloom.sources.replay import DailyReplay
from tickloom.sources.scratch import materialize
from tickloom.sources.sinks import AppendTable
from tickloom.sources.tables import read_table
from tickloom.sources.topics import Topic
from tickloom.streaming.runner import Runner


def publish_quotes(
    quotes: DataFrame, watchlists: DataFrame, topic: Topic, skipped_path: str
) -> DataFrame:
    """Publish the latest quote for each watchlist ticker once, and return the published ticks.

    An invalid quote skips only its own ticker. It is appended, with the rejection reason, to the table at
    ``skipped_path``.
    """
    latest_quotes = materialize(get_latest_quotes(quotes, watchlists))
    ticks = quotes_to_ticks(latest_quotes)
    rejected_quotes = get_rejected_quotes(latest_quotes)
    topic.publish(encode_ticks(ticks))
    if skipped_count := AppendTable(
        topic.spark, skipped_path, rejected_quotes.schema
    ).append(rejected_quotes):
        logging.getLogger("tickloom").warning(
            "Skipped %d tickers, listed in %s", skipped_count, skipped_path
        )
    return ticks


def replay_ticks(
    ticks: DataFrame, topic: Topic, slices: timedelta | None = None
) -> None:
    """Publish stored ticks in event-time order within each symbol.

    A broker preserves per-key ordering only for records sent by a single task. Set ``slices`` to publish in
    consecutive event-time slices of that duration, which bounds the size of that task.
    """
    if slices is None:
        topic.publish(encode_ticks(ticks, keep=["event_time"]), "event_time")
        return
    for (slice_index,) in sorted(
        ticks.select(period_index("event_time", slices)).distinct().collect()
    ):
        start, end = (
            timestamp_literal(index * to_micros(slices))
            for index in (slice_index, slice_index + 1)
        )
        replay_ticks(
            ticks.filter((start <= ticks.event_time) & (ticks.event_time < end)), topic
        )


def check_resumption(messages: DataFrame, topic: Topic, work_dir: str) -> DataFrame:
    """Replay stored messages through an otherwise idle topic, and reconcile published and received records per key.

    A subscriber starts at the latest offset and stops. The messages are then published one date at a time,
    and after each date the subscriber resumes from its checkpointed offsets. ``work_dir`` must be a new directory.
    """
    runner = Runner(f"{work_dir}/checkpoint", every=None)

    def consume_backlog() -> None:
        runner.append(
            topic.subscribe(runner.checkpoint, "latest"), f"{work_dir}/received"
        ).awaitTermination()

    consume_backlog()
    for batch_path in DailyReplay(
        messages, "received_at", f"{work_dir}/deliveries"
    ).land():
        topic.publish(read_table(topic.spark, batch_path, MESSAGE_SCHEMA))
        consume_backlog()

    def hash_payloads(records: DataFrame, sign: int) -> DataFrame:
        key_expr = "make_valid_utf8(string(key)) AS record_key"
        return records.selectExpr(
            key_expr, f"{sign} AS side", "bigint(hash(value)) AS digest"
        )

    aggregates = alias_columns(
        published="count_if(side > 0)",
        received="count_if(side < 0)",
        payloads_match="sum(side * digest) = 0",
    )
    received = read_table(topic.spark, f"{work_dir}/received", MESSAGE_SCHEMA)
    return (
        hash_payloads(messages, 1)
        .unionByName(hash_payloads(received, -1))
        .groupBy("record_key")
        .agg(*aggregates)
    )
