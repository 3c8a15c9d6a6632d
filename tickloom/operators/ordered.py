"""Skew-resistant window operations that avoid sorting a key's full history in one task.

A plain ``Window.partitionBy("symbol")`` sends all rows of a hot symbol to a single task. These operators
split each key's rows into blocks, usually by time, evaluate the window within each block, and pass only
the required data across block boundaries. The results match those of the plain window.

- :func:`with_running_totals` for unbounded preceding frames;
- :func:`with_bounded_window_columns` for bounded row frames;
- :func:`assign_overlapping_blocks` for bounded time-range frames;
- :func:`fold_preceding_blocks` for recurrences.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.functions.clock import to_micros, period_index

BLOCK_COL = "_block"
IS_ORIGINAL_COL = "_own"
_POSITION_COL = "_position"

# A listing has at most one bar per minute, so each of its blocks has at most 40,320 rows.
BAR_BLOCK_DURATION = timedelta(days=28)
# Ticks are much more frequent than bars, so their blocks are shorter.
TICK_BLOCK_DURATION = timedelta(minutes=10)

RunningTotalSpec = tuple[Callable[[str], Column], Column]


def preceding_blocks_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over all of a key's preceding blocks. Expects one summary row per key and block."""
    return (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    position: Column,
    totals: Mapping[str, RunningTotalSpec],
    behind: int = 0,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Add cumulative aggregates per key, up to and including the current row's position minus ``behind``.

    Args:
        block: Assigns a key's rows to blocks. Must be non-decreasing in ``position``.
        position: A non-null integer sort key. Tied rows get the same totals.
        totals: Maps each output column to ``F.sum``, ``F.min`` or ``F.max`` and the value to aggregate.
        behind: 0 to include the current row and its ties, 1 for strictly earlier rows. Preceding blocks
            are always included in full.
        opening: Initial totals per key, from any history that precedes all rows of ``df``.
    """
    blocked_df = df.withColumns(
        {
            BLOCK_COL: block,
            _POSITION_COL: position,
            **{name: value for name, (_, value) in totals.items()},
        }
    )
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in totals.items()}

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {name: agg_expr.over(window) for name, agg_expr in agg_exprs.items()}

    block_totals_df = blocked_df.groupBy(*keys, BLOCK_COL).agg(
        *alias_columns(**agg_exprs)
    )
    if opening is not None:
        block_totals_df = block_totals_df.unionByName(opening, allowMissingColumns=True)
    # Seed each block with one row holding the totals of all preceding blocks. Its null position sorts first.
    seed_df = block_totals_df.withColumns(aggregate_over(preceding_blocks_window(keys)))
    block_window = Window.partitionBy(*keys, BLOCK_COL).orderBy(_POSITION_COL)
    return (
        blocked_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumns(
            aggregate_over(
                block_window.rangeBetween(Window.unboundedPreceding, -behind)
            )
        )
        .filter(f"{_POSITION_COL} IS NOT NULL")
        .drop(BLOCK_COL, _POSITION_COL)
    )


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    block: timedelta,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    before: int,
    after: int = 0,
) -> DataFrame:
    """Add window ``columns`` whose frames span at most ``before`` preceding and ``after`` following rows.

    Interior rows are computed within their block. Rows near a block boundary are computed by a second
    window, which reads only the ``before + after`` rows at each end of every block.
    ``time_col`` must be unique within a key.
    """
    block_window = Window.partitionBy(*keys, BLOCK_COL).orderBy(time_col)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    blocked_df = df.withColumn(BLOCK_COL, period_index(time_col, block)).withColumns(
        {
            "_row": F.row_number().over(block_window),
            "_rows": F.count("*").over(full_block_window),
        }
    )
    frame_span = before + after
    is_boundary_row = f"(_row <= {before} OR _row > _rows - {after})"
    interior_df = blocked_df.withColumns(dict(columns(block_window))).filter(
        f"NOT {is_boundary_row}"
    )
    boundary_df = (
        blocked_df.filter(f"_row <= {frame_span} OR _row > _rows - {frame_span}")
        .withColumns(dict(columns(Window.partitionBy(*keys).orderBy(time_col))))
        .filter(is_boundary_row)
    )
    return interior_df.unionByName(boundary_df).drop(BLOCK_COL, "_row", "_rows")


def assign_overlapping_blocks(
    df: DataFrame,
    time_col: str,
    block: timedelta,
    look_back: timedelta = timedelta(0),
    look_ahead: timedelta = timedelta(0),
) -> DataFrame:
    """Add :data:`BLOCK_COL` and replicate each row into the other blocks whose window frames can include it.

    :data:`IS_ORIGINAL_COL` is false for the replicas; filter them out after evaluating the window.
    """
    first_block = period_index(
        f"timestamp_micros(unix_micros({time_col}) - {to_micros(look_ahead)}L)", block
    )
    last_block = period_index(
        f"timestamp_micros(unix_micros({time_col}) + {to_micros(look_back)}L)", block
    )
    replicated_df = df.withColumn(
        BLOCK_COL, F.explode(F.sequence(first_block, last_block))
    )
    return replicated_df.withColumn(
        IS_ORIGINAL_COL, F.col(BLOCK_COL) == period_index(time_col, block)
    )


def fold_preceding_blocks(
    keys: Sequence[str],
    summary: Column,
    initial_state: Column,
    merge: Callable[[Column, Column], Column],
) -> Column:
    """Return the state of a recurrence at the start of each block. Expects one row per key and block.

    ``merge(state, summary)`` advances the state by one full block.
    """
    return F.aggregate(
        F.collect_list(summary).over(preceding_blocks_window(keys)),
        initial_state,
        merge,
    )
