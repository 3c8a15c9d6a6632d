"""Top-N selection, global row numbers and exact medians, without shuffling an entire group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import log_bucket
from tickloom.operators.joins import lookup_side
from tickloom.operators.ordered import BLOCK_COL, preceding_blocks_window
from tickloom.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def get_top_n(
    df: DataFrame, order_by: SortOrder, limit: int, rank_col: str = "row_no"
) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1. Each task keeps only its local top ``limit`` rows."""
    _validate_limit(limit)
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    limit: int,
    rank_col: str = "row_no",
) -> DataFrame:
    """Return the top ``limit`` rows per key, numbered from 1. The limit is applied per input partition first."""
    _validate_limit(limit)

    def apply_group_limit(df: DataFrame, *group_cols: str) -> DataFrame:
        ranked_df = df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
        return ranked_df.filter(f"{rank_col} <= {limit}")

    # Spark applies the per-partition limit automatically, but only up to windowGroupLimitThreshold.
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = apply_group_limit(
            df.withColumn("_task", F.spark_partition_id()), *keys, "_task"
        ).drop("_task", rank_col)
    return apply_group_limit(df, *keys)


def _validate_limit(limit: int) -> None:
    if limit < 1:
        raise ValueError(f"The row limit must be positive, got {limit}")


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based global row number by range partitioning and offsetting each partition's local row numbers."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn(BLOCK_COL, F.spark_partition_id())
    )
    row_counts = dict(partitioned_df.groupBy(BLOCK_COL).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{BLOCK_COL}]"
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(BLOCK_COL).orderBy(*order_by)
    )
    return partitioned_df.withColumn(
        output_col, partition_offset + local_row_number
    ).drop(BLOCK_COL)


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of a non-negative ``value_col``, grouped by non-null ``keys``.

    A log-scale histogram locates the one or two buckets containing each group's middle values. Only the
    distinct values in those buckets are sorted.
    """
    bucketed_df = df.withColumn(BLOCK_COL, log_bucket(value_col))
    contains_median = "_below <= _size div 2 AND _below + count > (_size - 1) div 2"
    median_buckets_df = (
        bucketed_df.groupBy(*keys, BLOCK_COL)
        .count()
        .withColumns(
            {
                "_below": F.coalesce(
                    F.sum("count").over(preceding_blocks_window(keys)), F.lit(0)
                ),
                "_size": F.sum("count").over(Window.partitionBy(*keys)),
            }
        )
        .filter(contains_median)
        .drop("count")
    )
    preceding_window = (
        Window.partitionBy(*keys, BLOCK_COL)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_df.join(lookup_side(median_buckets_df), [*keys, BLOCK_COL])
        .groupBy(*median_buckets_df.columns, value_col)
        .count()
        .withColumn(
            "_below",
            F.col("_below")
            + F.coalesce(F.sum("count").over(preceding_window), F.lit(0)),
        )
        .filter(contains_median)
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(output_col))
    )
