"""Restate stored anomalies after late ticks change bars and the baselines of subsequent bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.functions.clock import shift_timestamp, utc_date
from tickloom.jobs.backfill import RepairableBars
from tickloom.operators.anomalies import classify_bars, flagged, score_history
from tickloom.operators.bars import with_price_change
from tickloom.operators.baselines import (
    aggregate_volume_totals,
    with_restated_baselines,
)
from tickloom.operators.joins import lookup_side
from tickloom.schemas import (
    ANOMALY_SCHEMA,
    BAR_KEY,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    schema,
)
from tickloom.settings import DEFAULTS, Settings
from tickloom.sources.scratch import materialize
from tickloom.sources.sinks import (
    AppendTable,
    Partitioning,
    UpsertTable,
    latest_by,
    upsert_rows,
)

RESTATEMENT = schema(
    symbol=STRING,
    exchange=STRING,
    window_start=TIMESTAMP,
    action=STRING,
    old_type=STRING,
    new_type=STRING,
    late_ticks=LONG,
    old_avg_volume=DOUBLE,
    new_avg_volume=DOUBLE,
)


class RestatableGold:
    """Manages the ``bars``, ``anomalies`` and ``restatements`` gold tables under one folder.

    Input ticks must come from :func:`~tickloom.jobs.backfill.mark_late`.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        self._settings = settings
        self.bars = RepairableBars(spark, f"{folder}/bars", settings)
        partitioning = Partitioning("trade_date", utc_date("window_start"))
        self._anomalies = UpsertTable(
            spark,
            f"{folder}/anomalies",
            ANOMALY_SCHEMA,
            partitioning,
            latest_by(*BAR_KEY),
        )
        self._log = AppendTable(spark, f"{folder}/restatements", RESTATEMENT)

    def store_timely(self, ticks: DataFrame) -> None:
        """Write the bars and anomalies for on-time ticks."""
        self.bars.store_timely(ticks)
        self._anomalies.upsert(flagged(self._scored(self.bars.read())))

    def restate(self, ticks: DataFrame) -> None:
        """Merge late ticks into the bars, rescore the affected symbols, and log each change of anomaly type.

        The bars are committed last, so a failed restatement can be completed by retrying it. Rerunning a completed
        restatement is a no-op.
        """
        repair = materialize(self.bars.prepare(ticks))
        candidates = materialize(self._candidates(repair.filter("late_time IS NULL")))
        stored_bars = candidates.filter("NOT is_repaired")
        repaired_bars = candidates.filter("is_repaired")
        old_df = self._classified(stored_bars, "old_avg_volume")
        new_df = materialize(
            self._classified(
                upsert_rows(stored_bars, repaired_bars, BAR_KEY), "new_avg_volume"
            )
        )
        changes = materialize(_changes(old_df, new_df))
        self._log.append(changes, self.bars.version())
        # A row with a null anomaly type is a tombstone that soft-deletes the anomaly.
        tombstones = changes.filter("new_type IS NULL").select(*BAR_KEY)
        self._anomalies.upsert(
            flagged(new_df)
            .subtract(flagged(old_df))
            .unionByName(tombstones, allowMissingColumns=True)
        )
        self.bars.commit(repair)

    def anomalies(self) -> DataFrame:
        """Return the current anomalies, excluding tombstones."""
        return self._anomalies.read().filter("anomaly_type IS NOT NULL")

    def restatements(self) -> DataFrame:
        """Return the audit log of ``raised``, ``retracted`` and ``reclassified`` anomalies."""
        return self._log.read()

    def _candidates(self, repaired_bars: DataFrame) -> DataFrame:
        """Return the repaired bars, plus stored bars that are anomalous under their old or new baseline.

        Bars before their symbol's first repaired minute cannot change, so only their totals are needed.
        """
        repair_starts = lookup_side(
            repaired_bars.groupBy("symbol").agg(
                *alias_columns(first_repaired="min(window_start)")
            )
        )
        columns = (*BAR_KEY, "open_price", "close_price", "total_volume", "late_ticks")
        is_settled = "window_start < first_repaired AS is_settled"
        stored_bars = materialize(
            self.bars.read()
            .join(repair_starts, "symbol")
            .selectExpr(*columns, is_settled)
        )
        prior_totals = aggregate_volume_totals(stored_bars.filter("is_settled"))
        bars = with_restated_baselines(
            stored_bars.filter("NOT is_settled").select(*columns),
            repaired_bars,
            prior_totals,
        )
        old_df = self._classified(bars, "old_avg_volume").selectExpr(
            *bars.columns, "anomaly_type AS old_type"
        )
        new_df = self._classified(old_df, "new_avg_volume")
        return new_df.filter(
            "is_repaired OR old_type IS NOT NULL OR anomaly_type IS NOT NULL"
        ).select(*bars.columns)

    def _classified(self, bars: DataFrame, baseline_col: str) -> DataFrame:
        return classify_bars(
            self._whole(bars).withColumn("avg_volume", F.col(baseline_col)),
            self._settings,
        )

    def _scored(self, bars: DataFrame) -> DataFrame:
        # Scoring needs only the percent change. Derive the other columns afterwards to keep them out of the shuffle.
        return self._whole(score_history(with_price_change(bars), self._settings))

    def _whole(self, bars: DataFrame) -> DataFrame:
        return with_price_change(bars).withColumn(
            "window_end", shift_timestamp("window_start", self._settings.bar_width)
        )


def _changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    join_key = F.struct(*BAR_KEY).alias("key")
    action = "CASE WHEN old_type IS NULL THEN 'raised' WHEN new_type IS NULL THEN 'retracted' ELSE 'reclassified' END"
    # A bar inserted by the repair has no previous baseline.
    old_baseline = "IF(is_repaired AND old_volume IS NULL, NULL, old_avg_volume)"
    return (
        new_df.select(
            join_key,
            "late_ticks",
            "new_avg_volume",
            *alias_columns(new_type="anomaly_type", old_avg_volume=old_baseline),
        )
        .join(
            old_df.select(join_key, *alias_columns(old_type="anomaly_type")),
            "key",
            "left",
        )
        .filter("old_type IS DISTINCT FROM new_type")
        .selectExpr("key.*", "*", f"{action} AS action")
    )
