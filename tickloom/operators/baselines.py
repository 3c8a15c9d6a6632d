"""Per-symbol baselines of average volume per bar, across all exchanges. Minutes without a bar are excluded."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.functions.clock import DAY, period_index
from tickloom.functions.numbers import log_bucket
from tickloom.operators.joins import lookup_side
from tickloom.operators.ordered import with_running_totals
from tickloom.operators.ranking import get_top_n_per_group
from tickloom.settings import DEFAULTS, Settings
from tickloom.sources.scratch import materialize, materialize_with_metrics

# Maximum number of a symbol's distinct volumes (levels) packed into one row during spike removal.
LEVELS_PER_CHUNK = 1 << 16

# The first level below the cutoff is the highest remaining volume. If it is still a spike, another round follows.
_WALK_DOWN = """aggregate(levels, walk, (state, level) -> IF(
    state.kept.is_spike AND level.total_volume < state.spike_from,
    struct(level.spike_from AS spike_from, state.rounds + int(level.is_spike) AS rounds, level AS kept),
    state))"""


def aggregate_volume_totals(
    bars: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Compute ``bar_count`` and ``volume_sum`` per symbol, including the ``earlier`` totals if provided."""
    partial_totals = bars.selectExpr(
        "symbol", "1L AS bar_count", "total_volume AS volume_sum"
    )
    if earlier is not None:
        partial_totals = partial_totals.unionByName(
            earlier.selectExpr(*partial_totals.columns)
        )
    return partial_totals.groupBy("symbol").agg(
        *alias_columns(bar_count="sum(bar_count)", volume_sum="sum(volume_sum)")
    )


def with_avg_volume(totals: DataFrame) -> DataFrame:
    """Add the ``avg_volume`` baseline computed from the volume totals."""
    return totals.selectExpr("*", "volume_sum / bar_count AS avg_volume")


def with_baseline(bars: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``avg_volume`` from static historical totals; null for a symbol without history."""
    return bars.join(
        with_avg_volume(totals).selectExpr("symbol", "avg_volume"), "symbol", "left"
    )


def with_running_baseline(
    bars: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Add ``avg_volume`` over the symbol's strictly earlier minutes; null if there are none.

    ``earlier`` holds the historical totals that precede all of ``bars``.
    """
    if earlier is not None:
        earlier = earlier.selectExpr(
            "symbol", "volume_sum AS _volume", "bar_count AS _bars"
        )
    running_totals = with_running_totals(
        bars,
        ["symbol"],
        block=period_index("window_start", DAY),
        position=F.unix_micros("window_start"),
        totals={"_volume": (F.sum, F.col("total_volume")), "_bars": (F.sum, F.lit(1))},
        behind=1,
        opening=earlier,
    )
    return running_totals.selectExpr(*bars.columns, "_volume / _bars AS avg_volume")


def with_restated_baselines(
    stored_bars: DataFrame, repaired_bars: DataFrame, earlier: DataFrame
) -> DataFrame:
    """Union stored and repaired bars and compute pre- and post-repair running baselines, shuffling the bars once.

    Adds ``is_repaired``, ``old_avg_volume`` and ``new_avg_volume``. In ``repaired_bars``, ``old_volume`` is the volume
    of the stored bar being replaced, or null. ``earlier`` holds the historical totals that precede both inputs.
    """
    bars = stored_bars.selectExpr("*", "false AS is_repaired").unionByName(
        repaired_bars.selectExpr(
            *stored_bars.columns, "true AS is_repaired", "old_volume"
        ),
        allowMissingColumns=True,
    )
    increment_exprs = {
        "_volume": "IF(is_repaired, 0, total_volume)",
        "_bars": "int(NOT is_repaired)",
        "_added_volume": "IF(is_repaired, total_volume - nvl(old_volume, 0), 0)",
        "_added_bars": "int(is_repaired AND old_volume IS NULL)",
    }
    running_totals = with_running_totals(
        bars,
        ["symbol"],
        # A bar can appear twice (stored and repaired), so use blocks shorter than the usual day.
        block=period_index("window_start", DAY / 4),
        position=F.unix_micros("window_start"),
        totals={name: (F.sum, F.expr(expr)) for name, expr in increment_exprs.items()},
        behind=1,
        opening=earlier.selectExpr(
            "symbol", "volume_sum AS _volume", "bar_count AS _bars"
        ),
    )
    return running_totals.selectExpr(
        *bars.columns,
        "try_divide(_volume, _bars) AS old_avg_volume",
        "(_volume + nvl(_added_volume, 0)) / (_bars + nvl(_added_bars, 0)) AS new_avg_volume",
    )


def compute_spike_free_baselines(
    bars: DataFrame, settings: Settings = DEFAULTS, chunk_size: int = LEVELS_PER_CHUNK
) -> DataFrame:
    """Compute each symbol's mean volume before and after iteratively removing volume spikes.

    Each round removes the bars at or above a multiple of the remaining bars' mean, which always leaves
    all bars below some cutoff. Running totals over the distinct volumes (levels) therefore allow a single
    descending pass instead of one scan of the bars per round. Levels are processed one chunk at a time,
    skipping chunks that a round removes entirely.
    """
    if settings.volume_threshold <= 1:
        raise ValueError("A volume threshold of 1 or less would remove every bar")
    chunks = materialize(
        _build_volume_level_chunks(bars, settings.volume_threshold, chunk_size)
    )
    initial_state_sql = "struct(double('Infinity') AS spike_from, 0 AS rounds, levels[0] AS kept) AS walk"
    candidates = chunks.selectExpr("*", "levels[0] AS raw", initial_state_sql)
    converged_dfs = []
    while True:
        top_chunks = get_top_n_per_group(
            candidates, ["symbol"], [F.desc("least_volume")], 1
        )
        state_df, metrics = materialize_with_metrics(
            top_chunks.selectExpr("symbol", "raw", f"{_WALK_DOWN} AS walk"),
            unfinished=F.expr("count_if(walk.kept.is_spike)"),
        )
        converged_dfs.append(state_df.filter("NOT walk.kept.is_spike"))
        if not metrics["unfinished"]:
            break
        unconverged_df = lookup_side(state_df.filter("walk.kept.is_spike"))
        candidates = chunks.join(unconverged_df, "symbol").filter(
            "least_volume < walk.spike_from"
        )
    return reduce(DataFrame.unionByName, converged_dfs).selectExpr(
        "symbol",
        "raw.volume_sum / raw.bar_count AS raw_avg_volume",
        "walk.kept.volume_sum / walk.kept.bar_count AS clean_avg_volume",
        "walk.kept.bar_count AS kept_bars",
        "raw.bar_count - walk.kept.bar_count AS removed_bars",
        "walk.rounds",
    )


def _build_volume_level_chunks(
    bars: DataFrame, volume_threshold: float, chunk_size: int
) -> DataFrame:
    """Chunk each symbol's distinct volumes into descending arrays, with cumulative statistics for each volume."""
    levels = with_running_totals(
        bars.groupBy("symbol", "total_volume").count(),
        ["symbol"],
        block=log_bucket("total_volume"),
        position=F.col("total_volume"),
        totals={
            "level_no": (F.sum, F.lit(1)),
            "bar_count": (F.sum, F.col("count")),
            "volume_sum": (F.sum, F.expr("count * total_volume")),
        },
    ).selectExpr(
        "*",
        f"{volume_threshold}D * (volume_sum / bar_count) AS spike_from",
        "volume_sum > 0 AND total_volume >= spike_from AS is_spike",
    )
    level_sql = "struct(total_volume, bar_count, volume_sum, spike_from, is_spike)"
    return levels.groupBy(
        "symbol", F.expr(f"(level_no - 1) div {chunk_size} AS chunk_no")
    ).agg(
        *alias_columns(
            least_volume="min(total_volume)",
            levels=f"sort_array(collect_list({level_sql}), false)",
        )
    )
