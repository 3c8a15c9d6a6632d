"""Maintenance jobs for the raw layers: quarantine, dead letters and archiving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.aliases import alias_columns
from tickloom.functions.clock import utc_date
from tickloom.operators.cleaning import get_rejected_ticks, valid_ticks
from tickloom.operators.codec import dead_letters
from tickloom.schemas import LANDED_TICK_SCHEMA
from tickloom.settings import DEFAULTS, Settings
from tickloom.sources.sinks import Partitioning, PlainTable, TableFolder, replace_table
from tickloom.sources.tables import read_table_or_empty


class ArchiveMismatchError(RuntimeError):
    """Raised when the archived rows do not match the source rows."""


def quarantine(
    bronze: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Split bronze into the ``valid`` and ``quarantine`` tables. Each row is written to exactly one."""
    tables = TableFolder(bronze.sparkSession, output_dir)
    return tables.replace(
        valid=valid_ticks(bronze, settings),
        quarantine=get_rejected_ticks(bronze, settings),
    )


def write_dead_letters(messages: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``dead_letters`` table with the unparseable messages, preserving their raw bytes."""
    return replace_table(dead_letters(messages), f"{output_dir}/dead_letters")


class BronzeArchive:
    """An archive of bronze rows partitioned by UTC event date. Null event times get their own partition."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = LANDED_TICK_SCHEMA
    ):
        self._schema = schema
        self._table = PlainTable(
            spark, path, Partitioning("event_date", utc_date("event_time"))
        )

    def write(self, bronze: DataFrame) -> DataFrame:
        """Overwrite the date partitions present in ``bronze`` and return the control totals of the written data.

        Raises:
            ArchiveMismatchError: If those totals, which include a checksum of all columns, differ from the
                source totals. The archive is then left unchanged.
        """
        expected_totals = compute_control_totals(bronze)
        actual_totals = []

        def validate_totals(written_df: DataFrame) -> None:
            # Safe to collect: each side has only one row per date.
            actual_totals.extend(compute_control_totals(written_df).collect())
            if mismatches := set(actual_totals) ^ set(expected_totals.collect()):
                raise ArchiveMismatchError(
                    f"Control totals differ: {sorted(map(str, mismatches))}"
                )

        self._table.replace(bronze, check=validate_totals)
        return bronze.sparkSession.createDataFrame(
            actual_totals, expected_totals.schema
        ).drop("checksum")

    def read(self) -> DataFrame:
        return read_table_or_empty(
            self._table.root.spark, self._table.root.path, self._schema
        )


def compute_control_totals(bronze: DataFrame) -> DataFrame:
    """Compute control totals per event date to detect missing, extra or modified rows."""
    aggregates = {
        "row_count": "count(*)",
        "symbols": "count(DISTINCT symbol)",
        "volume_sum": "nvl(sum(volume), 0)",
    }
    if "arrival_no" in bronze.columns:
        aggregates |= {
            "first_arrival_no": "min(arrival_no)",
            "last_arrival_no": "max(arrival_no)",
        }
    checksum = F.sum(F.hash(*bronze.columns))
    return bronze.groupBy(utc_date("event_time").alias("event_date")).agg(
        *alias_columns(**aggregates, checksum=checksum)
    )
