"""The command line: one subcommand for each job."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom import catalog
from tickloom.functions.clock import HOUR, to_micros
from tickloom.jobs import backfill, compaction, housekeeping, publishing, reporting
from tickloom.jobs.dashboard import Dashboard
from tickloom.operators.views import DEFAULT_ROW_LIMIT
from tickloom.schemas import (
    BAR_SCHEMA,
    LANDED_TICK_SCHEMA,
    MESSAGE_SCHEMA,
    QUOTE_SCHEMA,
    TICK_SCHEMA,
    WATCHLIST_SCHEMA,
)
from tickloom.session import build_session
from tickloom.settings import DEFAULTS, Settings
from tickloom.sources.scratch import new_scratch_path
from tickloom.sources.sinks import replace_table
from tickloom.sources.tables import read_stored_columns, read_table, stream_table
from tickloom.sources.topics import (
    DEFAULT_PARTITIONS,
    DEFAULT_TOPIC,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from tickloom.streaming import monitors, upserts, windows
from tickloom.streaming.handover import BatchToStreamCutover
from tickloom.streaming.medallion import LAYER_SCHEMAS, MedallionPipeline
from tickloom.streaming.runner import POLL_INTERVAL, Runner

Options = argparse.Namespace
Parser = argparse.ArgumentParser

# The streams that can follow a table, each with the schema of that table.
STREAM_CONSUMERS = {
    "corrections": (upserts.CorrectedTicks, LANDED_TICK_SCHEMA),
    "late-ticks": (partial(monitors.LateTickRouter, columns=TICK_SCHEMA), TICK_SCHEMA),
    "hot-symbols": (upserts.HotSymbols, TICK_SCHEMA),
    "price-board": (upserts.PriceBoard, TICK_SCHEMA),
    "live-bars": (upserts.LiveBars, TICK_SCHEMA),
    "activity": (windows.SlidingActivity, TICK_SCHEMA),
    "bursts": (windows.TradingBursts, TICK_SCHEMA),
    "silences": (monitors.SilenceMonitor, TICK_SCHEMA),
    "quote-revisions": (upserts.QuoteRevisions, QUOTE_SCHEMA),
    "baselines": (upserts.BaselineSnapshots, BAR_SCHEMA),
    "notifications": (monitors.AnomalyNotifier, BAR_SCHEMA),
    "adaptive-scores": (monitors.AdaptiveScorer, BAR_SCHEMA),
}


def publish(spark: SparkSession, options: Options) -> None:
    """Publish the newest quote of every watched ticker, once or at an interval."""
    topic = _resolve_topic(spark, options)
    for _ in _poll_loop(options.repeat):
        quotes = read_table(spark, options.quotes, QUOTE_SCHEMA)
        watchlists = read_table(spark, options.watchlists, WATCHLIST_SCHEMA)
        publishing.publish_quotes(quotes, watchlists, topic, options.skipped)


def replay(spark: SparkSession, options: Options) -> None:
    """Publish stored ticks, each symbol's in event-time order."""
    slices = HOUR if options.servers else None
    publishing.replay_ticks(
        read_table(spark, options.ticks, TICK_SCHEMA),
        _resolve_topic(spark, options),
        slices,
    )


def check_topic(spark: SparkSession, options: Options) -> None:
    """Send stored messages through an idle topic, and fail if a resuming subscriber gets anything else."""
    messages = read_table(spark, options.messages, MESSAGE_SCHEMA)
    keys = publishing.check_resumption(
        messages, _resolve_topic(spark, options), new_scratch_path(spark, "topic-check")
    )
    if faulty := keys.filter("published != received OR NOT payloads_match").count():
        raise SystemExit(f"The records of {faulty} keys were lost, repeated or altered")


def stream(spark: SparkSession, options: Options) -> None:
    """Run the stages from the topic to the anomaly table, all together or one alone."""
    medallion = MedallionPipeline(
        spark,
        options.root,
        _settings(options),
        options.every,
        options.history,
        options.show,
    )
    if options.stage in ("all", "bronze"):
        messages = _resolve_topic(spark, options).subscribe(
            medallion.checkpoint("bronze"), options.start
        )
        queries = (
            medallion.start(messages)
            if options.stage == "all"
            else [medallion.start_bronze(messages)]
        )
    else:
        queries = [getattr(medallion, f"start_{options.stage}")()]
    _await_queries(queries)


def handover(spark: SparkSession, options: Options) -> None:
    """Build silver and bars in batch from the bronze rows that landed up to a time, and stream the rest."""
    _await_queries(
        BatchToStreamCutover(
            spark,
            options.bronze,
            options.root,
            options.at,
            _settings(options),
            options.every,
        ).start()
    )


def follow(spark: SparkSession, options: Options) -> None:
    """Keep a live table or an alert table up to date from a growing table."""
    job, schema = STREAM_CONSUMERS[options.job]
    if missing := set(schema.names) - set(
        read_stored_columns(spark, options.input, schema).columns
    ):
        raise SystemExit(
            f"{options.input} lacks columns that {options.job} needs: {', '.join(sorted(missing))}"
        )
    rows = stream_table(spark, options.input, schema)
    _await_queries(
        [
            job(spark, options.output).start(
                rows, Runner(options.checkpoint, options.every)
            )
        ]
    )


def check_quotes(spark: SparkSession, options: Options) -> None:
    """Join the tick and quote streams, and append the ticks that the vendor contradicts."""
    ticks = stream_table(spark, options.ticks, TICK_SCHEMA)
    quotes = stream_table(spark, options.quotes, QUOTE_SCHEMA)
    runner = Runner(options.checkpoint, options.every)
    _await_queries(
        [windows.QuoteCheck(spark, options.output).start(ticks, runner, quotes)]
    )


def rebuild(spark: SparkSession, options: Options) -> None:
    """Rebuild silver, bars and anomalies from all of bronze in one batch."""
    bronze, arrival = backfill.read_bronze(spark, options.bronze)
    backfill.rebuild(bronze, options.output, _settings(options), arrival)


def quarantine(spark: SparkSession, options: Options) -> None:
    """Split bronze into valid ticks and rejected ones with their reasons."""
    bronze, _ = backfill.read_bronze(spark, options.bronze)
    housekeeping.quarantine(bronze, options.output)


def dead_letters(spark: SparkSession, options: Options) -> None:
    """Set aside the stored topic messages that cannot be fully parsed."""
    housekeeping.write_dead_letters(
        read_table(spark, options.messages, MESSAGE_SCHEMA), options.output
    )


def archive(spark: SparkSession, options: Options) -> None:
    """Rewrite bronze into one folder per event date, and check it against control totals."""
    bronze, _ = backfill.read_bronze(spark, options.bronze)
    totals = housekeeping.BronzeArchive(spark, options.output, bronze.schema).write(
        bronze
    )
    totals.orderBy("event_date").show(truncate=False)


def compact(spark: SparkSession, options: Options) -> None:
    """Merge the small files of a table that a stream appends to. Its streams may keep running."""
    done = compaction.compact(spark, options.table, options.target_mb << 20)
    print(
        f"{done.files_before} files before, {done.files_after} after, {done.table_bytes} bytes"
    )


def report(spark: SparkSession, options: Options) -> None:
    """Write and print the report over the bar and anomaly tables."""
    bars, anomalies = reporting.read_gold(spark, options.bars, options.anomalies)
    _show_tables(
        reporting.write_report(bars, anomalies, options.output), DEFAULT_ROW_LIMIT
    )


def dashboard(spark: SparkSession, options: Options) -> None:
    """Print one selection's dashboard panels, or with --output store the tables behind the dashboard."""
    gold = (options.bars, options.anomalies)
    selection = (options.symbol, options.limit)
    stored = Dashboard(spark, *gold, options.output) if options.output else None
    for _ in _poll_loop(options.repeat):
        if stored:
            stored.refresh(*selection)
        else:
            _show_tables(
                reporting.build_dashboard_page(
                    *reporting.read_gold(spark, *gold), *selection
                ),
                options.limit,
            )


def live_dashboard(spark: SparkSession, options: Options) -> None:
    """Keep the tables behind the dashboard current for every selection, reading only the newly landed records."""
    stored = Dashboard(spark, options.bars, options.anomalies, options.output)
    for _ in _poll_loop(options.every):
        stored.refresh()


def query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query over a market data folder, and print or store its result."""
    result = catalog.get_queries()[options.name](spark, options.data)
    if options.output:
        replace_table(result, options.output)
    else:
        _show_tables({options.name: result}, options.limit)


def _poll_loop(pause: timedelta | None) -> Iterator[None]:
    """Yield once, and with a ``pause`` again after each one."""
    yield
    while pause is not None:
        time.sleep(pause.total_seconds())
        yield


def _show_tables(tables: dict, limit: int) -> None:
    for title, rows in tables.items():
        print(f"-- {title}")
        rows.show(limit, truncate=False)


def _await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait until all queries have ended. If one fails or the wait is interrupted, stop the others."""
    try:
        while not all([running.awaitTermination(1) for running in queries]):
            pass
    finally:
        for running in queries:
            running.stop()


def _resolve_topic(spark: SparkSession, options: Options) -> Topic:
    if options.servers:
        return KafkaTopic(spark, options.servers, options.topic)
    if options.topic_folder:
        return FolderTopic(spark, options.topic_folder, options.partitions)
    raise SystemExit("Name the topic with --servers or --topic-folder")


def _settings(options: Options) -> Settings:
    return Settings(
        options.bar_width,
        options.lateness,
        options.price_threshold,
        options.volume_threshold,
    )


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _epoch_micros(text: str) -> int:
    moment = datetime.fromisoformat(text)
    return to_micros(
        moment.replace(tzinfo=moment.tzinfo or UTC) - datetime.fromtimestamp(0, UTC)
    )


def _topic_options(parser: Parser) -> None:
    place = parser.add_mutually_exclusive_group()
    place.add_argument("--servers", help="Kafka bootstrap servers")
    place.add_argument("--topic-folder", help="a folder that stands in for the topic")
    parser.add_argument(
        "--topic", default=DEFAULT_TOPIC, help="name of the Kafka topic"
    )
    parser.add_argument(
        "--partitions", type=int, default=DEFAULT_PARTITIONS, help="of a folder topic"
    )


def _trigger_options(parser: Parser) -> None:
    parser.add_argument(
        "--every",
        type=_seconds,
        metavar="SECONDS",
        help="how often to poll (default 10)",
    )
    parser.add_argument(
        "--drain",
        dest="every",
        action="store_const",
        const=None,
        help="work off the backlog and end",
    )
    parser.set_defaults(every=POLL_INTERVAL)


def _repeat_option(parser: Parser) -> None:
    parser.add_argument(
        "--repeat",
        type=_seconds,
        metavar="SECONDS",
        help="run again after each such pause",
    )


def _rule_options(parser: Parser) -> None:
    parser.add_argument(
        "--bar-width", type=_seconds, default=DEFAULTS.bar_width, metavar="SECONDS"
    )
    parser.add_argument(
        "--lateness", type=_seconds, default=DEFAULTS.lateness, metavar="SECONDS"
    )
    parser.add_argument(
        "--price-threshold",
        type=float,
        default=DEFAULTS.price_threshold,
        metavar="PERCENT",
    )
    parser.add_argument(
        "--volume-threshold",
        type=float,
        default=DEFAULTS.volume_threshold,
        metavar="RATIO",
    )


def _result_options(parser: Parser) -> None:
    parser.add_argument(
        "--output", metavar="PATH", help="store the result here instead of printing it"
    )
    parser.add_argument(
        "--limit", type=int, default=DEFAULT_ROW_LIMIT, help="rows per table"
    )


def build_parser() -> Parser:
    parser = Parser(
        prog="tickloom", description="Market-tick ingestion and analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, paths: str, *groups: Callable[[Parser], None]) -> Parser:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for path in paths.split():
            sub.add_argument(f"--{path}", required=True, metavar="PATH")
        for add_options in groups:
            add_options(sub)
        return sub

    command(publish, "quotes watchlists skipped", _topic_options, _repeat_option)
    command(replay, "ticks", _topic_options)
    command(check_topic, "messages", _topic_options)

    sub = command(stream, "root", _topic_options, _trigger_options, _rule_options)
    sub.add_argument("stage", choices=["all", *LAYER_SCHEMAS])
    sub.add_argument(
        "--start",
        choices=["latest", "earliest"],
        default="latest",
        help="for a new checkpoint",
    )
    sub.add_argument(
        "--history",
        action="append",
        default=[],
        metavar="PATH",
        help="a table of older bars",
    )
    sub.add_argument(
        "--show", action="store_true", help="print each delivery's anomalies"
    )
    sub = command(handover, "bronze root", _trigger_options, _rule_options)
    sub.add_argument(
        "--at",
        type=_epoch_micros,
        required=True,
        metavar="TIME",
        help="ISO-8601; UTC without an offset",
    )
    command(follow, "input output checkpoint", _trigger_options).add_argument(
        "job", choices=STREAM_CONSUMERS
    )
    command(check_quotes, "ticks quotes output checkpoint", _trigger_options)

    command(rebuild, "bronze output", _rule_options)
    command(quarantine, "bronze output")
    command(dead_letters, "messages output")
    command(archive, "bronze output")
    sub = command(compact, "table")
    sub.add_argument(
        "--target-mb",
        type=int,
        default=compaction.TARGET_BYTES >> 20,
        help="size of a merged file",
    )
    command(report, "bars anomalies output")
    sub = command(dashboard, "bars anomalies", _result_options, _repeat_option)
    sub.add_argument("--symbol", help="one symbol instead of the whole market")
    command(live_dashboard, "bars anomalies output", _trigger_options)

    known = catalog.get_queries()
    sub = command(query, "data", _result_options)
    sub.add_argument("name", choices=known, metavar="NAME")
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(known[name]).splitlines()[0]}"
        for name in sorted(known)
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    options.run(
        SparkSession.getActiveSession() or build_session(options.master), options
    )
