"""Approximate aggregations using bounded-size sketches that can be merged across tasks, days and batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.functions.clock import HOUR, period_start, utc_date
from tickloom.operators.ranking import get_top_n
from tickloom.schemas import LONG, STRING, schema

# A percentile's rank error is at most the row count divided by this value.
PERCENTILE_ACCURACY = 2000

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14

# Counts are underestimated by at most 1 / (counters + 1) of all ticks, or 0.25%.
HOT_SYMBOL_COUNTERS = 400

SYMBOL_COUNTER_SCHEMA = schema(symbol=STRING, estimated_ticks=LONG, total_ticks=LONG)

# Maps each distinct count to its key columns. Keys with a null in any column are not counted.
_DISTINCT_COUNT_COLUMNS = {
    "event_ids": ["event_id"],
    "symbols": ["symbol"],
    "tick_keys": ["symbol", "event_time"],
}


def estimate_volume_percentiles(ticks: DataFrame) -> DataFrame:
    """Return the tick count and approximate median, 95th and 99th percentile volume per symbol."""
    percentiles_sql = (
        f"percentile_approx(volume, array(0.5, 0.95, 0.99), {PERCENTILE_ACCURACY})"
    )
    estimates = ticks.groupBy("symbol").agg(
        *alias_columns(tick_count="count(*)", p=percentiles_sql)
    )
    # The sketch stores doubles, which lose precision above 2^53. Map those estimates back to an observed volume.
    large_volumes = ticks.filter(f"volume >= {2**53}").select("symbol", "volume")
    indexed_names = enumerate(("p50", "p95", "p99"))
    corrected_percentiles = {
        name: f"nvl(min(IF(double(volume) = double(p[{i}]), volume, NULL)), min(p[{i}]))"
        for i, name in indexed_names
    }
    return (
        estimates.join(large_volumes.distinct(), "symbol", "left")
        .groupBy("symbol", "tick_count")
        .agg(*alias_columns(**corrected_percentiles))
    )


def estimate_arrival_delays(bronze: DataFrame) -> DataFrame:
    """Estimate each feed's ingestion latency per ingestion hour and overall (null ``ingest_hour``)."""
    delays = bronze.filter("event_time IS NOT NULL").select(
        "source",
        period_start("ingested_at", HOUR).alias("ingest_hour"),
        F.expr("unix_micros(ingested_at) - unix_micros(event_time) AS delay"),
    )
    percentiles_sql = (
        f"percentile_approx(delay, array(0.5, 0.99), {PERCENTILE_ACCURACY})"
    )
    return (
        delays.groupingSets(
            [["source", "ingest_hour"], ["source"]], "source", "ingest_hour"
        )
        .agg(
            *alias_columns(
                tick_count="count(*)", max_delay_us="max(delay)", p=percentiles_sql
            )
        )
        .selectExpr(
            "source",
            "ingest_hour",
            "tick_count",
            "max_delay_us",
            "p[0] AS p50_us",
            "p[1] AS p99_us",
        )
    )


def build_daily_distinct_sketches(bronze: DataFrame) -> DataFrame:
    """Count rows and build HyperLogLog sketches of event IDs, symbols and tick keys per ingestion date."""

    def build_sketch_sql(columns: list[str]) -> str:
        # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
        not_null_sql = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        return f"hll_sketch_agg(IF({not_null_sql}, xxhash64({', '.join(columns)}), NULL), {HLL_PRECISION})"

    sketches = {
        name: build_sketch_sql(columns)
        for name, columns in _DISTINCT_COUNT_COLUMNS.items()
    }
    by_date = bronze.groupBy(utc_date("ingested_at").alias("ingest_date"))
    return by_date.agg(*alias_columns(row_count="count(*)", **sketches))


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per date and overall (null date) from :func:`build_daily_distinct_sketches`."""
    daily = sketches.selectExpr(
        "ingest_date",
        "row_count",
        *(f"hll_sketch_estimate({name}) AS {name}" for name in _DISTINCT_COUNT_COLUMNS),
    )
    overall = sketches.selectExpr(
        "date(NULL) AS ingest_date",
        "coalesce(sum(row_count), 0) AS row_count",
        *(
            f"hll_sketch_estimate(hll_union_agg({name})) AS {name}"
            for name in _DISTINCT_COUNT_COLUMNS
        ),
    )
    return daily.unionByName(overall)


def merge_symbol_counters(
    counters: DataFrame, ticks: DataFrame, num_counters: int = HOT_SYMBOL_COUNTERS
) -> DataFrame:
    """Merge ticks into a Misra-Gries summary with ``num_counters`` counters.

    The largest count that does not fit is subtracted from all merged counts (Agarwal et al., "Mergeable
    summaries", PODS 2012). Its counter is kept at zero, so the summary always has a row to store the total.
    """
    combined = (
        ticks.filter("symbol IS NOT NULL")
        .selectExpr("symbol", "1L AS estimated_ticks", "1L AS new_ticks")
        .unionByName(counters, allowMissingColumns=True)
    )
    # The rollup computes the grand total in the same pass; that row has a null symbol and sorts first.
    counts = combined.rollup("symbol").agg(
        *alias_columns(
            ticks="sum(estimated_ticks)",
            seen="count(new_ticks) + coalesce(max(total_ticks), 0)",
        )
    )
    return (
        get_top_n(counts, [F.desc("ticks"), "symbol"], num_counters + 2)
        .selectExpr(
            "symbol",
            f"ticks - max(IF(row_no = {num_counters + 2}, ticks, 0)) OVER () AS estimated_ticks",
            "max(seen) OVER () AS total_ticks",
        )
        .filter("symbol IS NOT NULL")
    )


def hot_symbols(
    counters: DataFrame,
    min_share: float = 0.02,
    num_counters: int = HOT_SYMBOL_COUNTERS,
) -> DataFrame:
    """Return tracked symbols that may account for at least ``min_share`` of all ticks, with no false negatives."""
    return counters.filter(
        f"estimated_ticks >= {min_share - 1 / (num_counters + 1)}D * total_ticks"
    )
