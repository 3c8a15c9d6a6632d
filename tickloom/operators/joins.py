"""Join helpers: size-based broadcast joins and salted joins for skewed keys."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from tickloom.session import SHUFFLE_PARTITIONS_CONF
from tickloom.sources.scratch import materialize, materialize_with_metrics

BROADCAST_BYTES = 64 << 20

# A join key is salted when its output row count (left rows * right rows) exceeds this threshold.
ROWS_PER_SALT = 1 << 18


def lookup_side(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and mark it for broadcast if it is at most 64 MB.

    Spark cannot estimate the size of an aggregate in advance. By the time adaptive query execution (AQE)
    finds it small enough, the large side has already been shuffled. Measuring first avoids that shuffle.
    """
    return prepare_lookup_with_metrics(rows)[0]


def prepare_lookup_with_metrics(
    rows: DataFrame, /, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`lookup_side`, but also return aggregate metrics computed in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        rows, size=estimate_size_in_bytes(rows.schema), **metric_exprs
    )
    return broadcast_if_small(materialized_df, metrics.pop("size")), metrics


def broadcast_if_small(rows: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint if the measured ``size`` in bytes is at most :data:`BROADCAST_BYTES`."""
    return F.broadcast(rows) if size <= BROADCAST_BYTES else rows


def estimate_size_in_bytes(schema: StructType) -> Column:
    """Return an aggregate expression for an upper bound on the total in-memory size of the schema's columns."""

    def build_size_sql(column: str, data_type: DataType) -> str:
        if isinstance(data_type, StructType):
            return " + ".join(
                [
                    "16",
                    *(
                        build_size_sql(f"{column}.{field.name}", field.dataType)
                        for field in data_type
                    ),
                ]
            )
        if isinstance(data_type, (StringType, BinaryType)):
            return f"16 + coalesce(octet_length({column}), 0)"
        if isinstance(data_type, AtomicType):
            return "8"
        raise TypeError(
            f"Cannot bound the size of {column}, which is {data_type.simpleString()}"
        )

    return F.expr(
        f"coalesce(sum(16L + {' + '.join(build_size_sql(f.name, f.dataType) for f in schema)}), 0)"
    )


def salted_join(
    rows: DataFrame, right_df: DataFrame, on: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner join on skewed keys, salting ``rows`` by a hash of ``spread_by`` and replicating ``right_df`` per salt.

    AQE splits join partitions by input size, so it misses keys that have few rows on each side but
    produce a large join output.
    """
    salted_df, replicated_df = salt_join_inputs(rows, right_df, on, spread_by)
    # Force a sort-merge join: Spark's size estimate ignores the replication and could trigger a broadcast.
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"]).drop("_salt")


def salt_join_inputs(
    rows: DataFrame, right_df: DataFrame, on: Sequence[str], spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both join inputs. A key's salt count scales with its output size; small keys get one salt."""
    num_partitions = int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF))
    join_keys = list(on)
    rows = materialize(rows)
    right_df = materialize(right_df)
    salt_count_sql = f"least(ceil(double(count_if(_dealt)) * count_if(NOT _dealt) / {ROWS_PER_SALT}), count_if(_dealt), {num_partitions})"
    skewed_keys_df = lookup_side(
        rows.selectExpr(*join_keys, "true AS _dealt")
        .union(right_df.selectExpr(*join_keys, "false"))
        .groupBy(*join_keys)
        .agg(F.expr(f"int({salt_count_sql}) AS _salts"))
        .filter("_salts > 1")
    )

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        return df.join(skewed_keys_df, join_keys, "left").selectExpr(
            *df.columns, f"{salt_sql} AS _salt"
        )

    salted_df = with_salt(rows, f"int(pmod(xxhash64({spread_by}), nvl(_salts, 1)))")
    return salted_df.repartition(num_partitions, *join_keys, "_salt"), with_salt(
        right_df, "explode(sequence(0, nvl(_salts, 1) - 1))"
    )
