"""Table maintenance for corrections, late-arriving ticks and incremental daily loads."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.backfill import RepairableBars, mark_late
from tickloom.jobs.compaction import CompactionResult, compact
from tickloom.jobs.housekeeping import BronzeArchive
from tickloom.jobs.restatement import RestatableGold
from tickloom.plans import shared_sql as sql
from tickloom.plans.runs import replay_by_date
from tickloom.schemas import DATE, LONG, STRING, schema
from tickloom.session import (
    run_concurrently,
    configured,
    listing_defaults,
    local_defaults,
)
from tickloom.sources.replay import DailyReplay
from tickloom.sources.scratch import materialize, new_scratch_path
from tickloom.sources.sinks import FILTERABLE_TIMESTAMPS
from tickloom.sources.tables import load, table_path
from tickloom.streaming.handover import BatchToStreamCutover, median_ingestion_time
from tickloom.streaming.metered import MeteredStages
from tickloom.streaming.upserts import BaselineSnapshots, CorrectedTicks


def silver_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ticks and their corrections one ingestion date at a time, keeping ticks from both exchanges."""
    scratch_dir = new_scratch_path(spark, "corrections")
    ticks = CorrectedTicks(spark, f"{scratch_dir}/ticks")
    replay_by_date(
        ticks.start, load(spark, data_dir, "bronze_ticks"), "ingested_at", scratch_dir
    )
    return ticks.read()


SILVER_CORRECTIONS_UPSERT_SQL = f"""
SELECT {sql.TICK_COLUMNS}, arrival_no, min(arrival_no) OVER tick AS first_arrival_no
FROM bronze_ticks WHERE {sql.IS_VALID}
WINDOW tick AS (PARTITION BY symbol, exchange, event_time)
QUALIFY arrival_no = max(arrival_no) OVER tick
"""


def late_tick_bar_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bars from on-time ticks, merge in late ticks, and return the updated or inserted bars."""
    ticks = materialize(mark_late(load(spark, data_dir, "bronze_ticks")))
    bars = RepairableBars(spark, new_scratch_path(spark, "bar-repair"))
    bars.store_timely(ticks)
    bars.repair(ticks.filter("is_late"))
    return bars.repairs()


LATE_TICK_BAR_REPAIR_SQL = f"""
SELECT symbol, exchange, date_trunc('minute', event_time) AS window_start,
       CASE WHEN bool_and(is_late) THEN 'inserted' ELSE 'updated' END AS action,
       arg_min(price, event_time) AS open_price, max(price) AS high_price, min(price) AS low_price,
       arg_max(price, event_time) AS close_price, sum(volume)::BIGINT AS total_volume, count(*) AS tick_count,
       count(*) FILTER (is_late) AS late_ticks,
       arg_max(price, event_time) FILTER (NOT is_late) AS old_close_price
FROM (SELECT *, ingested_at > event_time + INTERVAL 10 MINUTE AS is_late
      FROM {sql.deduplicated_ticks_sql("bronze_ticks")})
GROUP BY symbol, exchange, window_start HAVING late_ticks > 0
"""


def anomaly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bars and anomalies from on-time ticks, merge in late ticks, and return the restated anomalies."""
    ticks = materialize(mark_late(load(spark, data_dir, "bronze_ticks")))
    gold = RestatableGold(spark, new_scratch_path(spark, "restatement"))
    gold.store_timely(ticks)
    gold.restate(ticks.filter("is_late"))
    return gold.restatements()


ANOMALY_RESTATEMENT_SQL = f"""
WITH kept AS (
    SELECT *, ingested_at > event_time + INTERVAL 10 MINUTE AS is_late FROM {sql.deduplicated_ticks_sql("bronze_ticks")}),
timely AS (SELECT * FROM kept WHERE NOT is_late),
sides AS (
    SELECT symbol, exchange, window_start, anomaly_type AS was, avg_volume AS old
    FROM {sql.scored_history_sql(sql.minute_bars_sql("timely"))}
    UNION ALL BY NAME
    SELECT symbol, exchange, window_start, anomaly_type AS now, avg_volume AS new
    FROM {sql.scored_history_sql(sql.minute_bars_sql("kept"))}
    UNION ALL BY NAME
    SELECT symbol, exchange, date_trunc('minute', event_time) AS window_start, is_late FROM kept WHERE is_late)
SELECT symbol, exchange, window_start,
       CASE WHEN max(was) IS NULL THEN 'raised' WHEN max(now) IS NULL THEN 'retracted'
            ELSE 'reclassified' END AS action,
       max(was) AS old_type, max(now) AS new_type, count(is_late) AS late_ticks,
       max(old) AS old_avg_volume, max(new) AS new_avg_volume
FROM sides GROUP BY symbol, exchange, window_start HAVING old_type IS DISTINCT FROM new_type
"""


def backfill_stream_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the first half of bronze in batch, stream the rest into the same tables, and return the bars."""
    cutover_time = median_ingestion_time(load(spark, data_dir, "bronze_ticks"))
    cutover = BatchToStreamCutover(
        spark,
        table_path(data_dir, "bronze_ticks"),
        new_scratch_path(spark, "handover"),
        cutover_time,
        every=None,
    )
    cutover.start()
    return cutover.bars.read().drop("avg_price", "price_change", "price_change_pct")


BACKFILL_STREAM_HANDOVER_SQL = f"""
WITH marked AS (
    SELECT *, 2 * (rank() OVER (ORDER BY ingested_at) - 1) < count(*) OVER () AS is_history FROM bronze_ticks),
cutoff AS (
    SELECT date_trunc('millisecond', max(event_time)) - INTERVAL 10 MINUTE FROM marked
    WHERE is_history AND {sql.IS_VALID}),
timely AS (SELECT * FROM marked WHERE is_history OR coalesce(event_time > (FROM cutoff), true)),
kept AS {sql.deduplicated_ticks_sql("timely", "is_history DESC, arrival_no")}
SELECT symbol, exchange, date_trunc('minute', event_time) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end,
       arg_min(price, event_time) AS open_price, max(price) AS high_price, min(price) AS low_price,
       arg_max(price, event_time) AS close_price, sum(volume)::BIGINT AS total_volume, count(*) AS tick_count,
       count(*) FILTER (is_history) AS backfilled_ticks
FROM kept GROUP BY symbol, exchange, window_start
HAVING window_end <= (SELECT max(event_time) FROM kept) - INTERVAL 10 MINUTE
"""


def incremental_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily snapshots of each symbol's volume baseline, updated incrementally from new bars."""
    scratch_dir = new_scratch_path(spark, "baselines")
    snapshots = BaselineSnapshots(spark, f"{scratch_dir}/snapshots")
    volumes = load(spark, data_dir, "minute_bars").select(
        "symbol", "window_start", "total_volume"
    )
    replay_by_date(snapshots.start, volumes, "window_start", scratch_dir)
    return snapshots.read()


INCREMENTAL_VOLUME_BASELINE_SQL = """
SELECT snapshot_date, symbol, count(*) AS bar_count, sum(total_volume)::BIGINT AS volume_sum,
       volume_sum / bar_count AS avg_volume
FROM (SELECT DISTINCT window_start::DATE AS snapshot_date FROM minute_bars)
JOIN minute_bars ON window_start::DATE <= snapshot_date
GROUP BY snapshot_date, symbol
"""


def archive_bronze_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive bronze partitioned by event date and return control totals to verify that no data was lost."""
    return BronzeArchive(spark, new_scratch_path(spark, "archive")).write(
        load(spark, data_dir, "bronze_ticks")
    )


ARCHIVE_BRONZE_BY_DATE_SQL = """
SELECT event_time::DATE AS event_date, count(*) AS row_count, count(DISTINCT symbol) AS symbols,
       coalesce(sum(volume), 0)::BIGINT AS volume_sum,
       min(arrival_no) AS first_arrival_no, max(arrival_no) AS last_arrival_no
FROM bronze_ticks GROUP BY event_date
"""


def compact_stream_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bronze through the stages, compact their tables after each date, and return control totals."""
    scratch_dir = new_scratch_path(spark, "compaction")
    # Range partitioning keeps ticks ingested together in one file, but can still split a very large batch.
    ticks = load(spark, data_dir, "bronze_ticks").repartitionByRange(
        F.xxhash64("ingested_at"), "arrival_no"
    )
    stages = MeteredStages(spark, scratch_dir)
    report_rows = []
    volume_columns = {"bronze": "volume", "silver": "volume", "bars": "total_volume"}

    def compact_and_count(delivery_date: date, table: str) -> tuple:
        compaction_result = compact(spark, stages.path(table))
        totals = stages.totals(table, volume_columns[table])
        return delivery_date, table, *totals, stages.consumed[table], *compaction_result

    # The compactions run concurrently in a shared session, so apply the config once for all of them.
    with configured(
        spark, FILTERABLE_TIMESTAMPS | listing_defaults(spark) | local_defaults(spark)
    ):
        replay = DailyReplay(ticks, "ingested_at", f"{scratch_dir}/deliveries")
        for partition_dir in replay.land():
            delivery_date = date.fromisoformat(partition_dir.rpartition("=")[2])
            stages.land(replay.stream())
            stages.catch_up()
            report_rows += run_concurrently(
                spark,
                *(
                    partial(compact_and_count, delivery_date, table)
                    for table in volume_columns
                ),
            )
    metric_fields = dict.fromkeys(
        ("row_count", "volume_sum", "rows_consumed", *CompactionResult._fields), LONG
    )
    return spark.createDataFrame(
        report_rows, schema(delivery_date=DATE, table_name=STRING, **metric_fields)
    )


# Covers only the compaction report columns that are independent of the physical file layout.
STREAM_TABLE_TOTALS_SQL = f"""
WITH bronze AS (SELECT *, ingested_at::DATE AS day FROM bronze_ticks),
days AS (
    SELECT day, date_trunc('millisecond', max(max(event_time) FILTER ({sql.IS_VALID})) OVER (ORDER BY day))
                - INTERVAL 10 MINUTE AS closed_to
    FROM bronze GROUP BY day),
cutoffs AS (SELECT day, lag(closed_to) OVER (ORDER BY day) AS cutoff FROM days),
timely AS (SELECT * FROM bronze JOIN cutoffs USING (day) WHERE cutoff IS NULL OR event_time > cutoff),
silver AS {sql.deduplicated_ticks_sql("timely", "day, arrival_no")},
added AS (
    SELECT day, 'bronze' AS table_name, 1 AS n, volume FROM bronze
    UNION ALL SELECT day, 'silver', 1, volume FROM silver
    UNION ALL SELECT (SELECT min(day) FROM days WHERE closed_to >= window_end), 'bars', 1, total_volume
              FROM {sql.minute_bars_sql("silver")}
    UNION ALL SELECT day, unnest(['bronze', 'silver', 'bars']), 0, 0 FROM days)
SELECT day AS delivery_date, table_name, (sum(sum(n)) OVER so_far)::BIGINT AS row_count,
       (sum(sum(volume)) OVER so_far)::BIGINT AS volume_sum, row_count AS rows_consumed
FROM added WHERE day IS NOT NULL GROUP BY day, table_name WINDOW so_far AS (PARTITION BY table_name ORDER BY day)
"""
