"""Helpers for running a streaming job to completion over stored data."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.sources.replay import DailyReplay
from tickloom.streaming.runner import Runner

QueryStarter = Callable[[DataFrame, Runner], StreamingQuery]


def process_backlog(
    start_query: QueryStarter, stream: DataFrame, work_dir: str
) -> None:
    """Process the stream's entire backlog as one batch and wait for the query to terminate."""
    start_query(stream, Runner(f"{work_dir}/checkpoint", every=None)).awaitTermination()


def replay_by_date(
    start_query: QueryStarter, df: DataFrame, time_col: str, work_dir: str
) -> None:
    """Replay ``df`` into a streaming job, one batch per UTC date of ``time_col``, in date order."""
    run_replay(
        start_query, DailyReplay(df, time_col, f"{work_dir}/deliveries"), work_dir
    )


def run_replay(start_query: QueryStarter, replay: DailyReplay, work_dir: str) -> None:
    """Run a streaming job over a replay, delivering each batch as soon as the previous one is processed."""
    replay.feed(
        start_query(
            replay.stream(), Runner(f"{work_dir}/checkpoint", every=timedelta(0))
        )
    )
