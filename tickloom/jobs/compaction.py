"""Compaction of the small files that short trigger intervals produce in a streaming table.

After compaction, batch readers use the compacted files. The original files are left in place, so the streaming
writer and downstream streaming readers can keep running, regardless of their lag.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.session import configured
from tickloom.sources.files import Folder
from tickloom.sources.merges import (
    list_active_files,
    is_merged,
    next_merge_folder,
    publish_merge,
)
from tickloom.sources.scratch import observed
from tickloom.sources.sinks import (
    FILTERABLE_TIMESTAMPS,
    is_mutable_table,
    new_staging_folder,
)
from tickloom.sources.tables import get_file_sizes, read_files

TARGET_BYTES = 128 << 20


class CompactionMismatchError(RuntimeError):
    """Raised when the compacted files do not contain the same rows as their source files."""


class CompactionResult(NamedTuple):
    """Active data file counts before and after compaction, and the resulting table size in bytes."""

    files_before: int
    files_after: int
    table_bytes: int


def compact(
    spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES
) -> CompactionResult:
    """Compact the small files of an append-only table into files of about ``target_bytes``.

    A file is small if it is under half of ``target_bytes``. All columns are preserved, including partition columns.
    This is a no-op unless a small file has been added since the last compaction. Do not run concurrent compactions
    on the same table.

    Raises:
        CompactionMismatchError: If the compacted files differ from the originals in row count or in a checksum
            of all columns. Readers then continue to use the existing files.
    """
    if target_bytes < 1:
        raise ValueError("target_bytes must be positive")
    table = Folder(spark, path)
    if is_mutable_table(table):
        raise ValueError(
            f"{path} is replaced or upserted; only a table that grows by appending can be compacted"
        )
    merge_folder = next_merge_folder(table)
    sizes_before = _get_file_sizes(table)
    small_files = {
        name: size for name, size in sizes_before.items() if 2 * size < target_bytes
    }
    if len(small_files) < 2 or all(map(is_merged, small_files)):
        return CompactionResult(
            len(sizes_before), len(sizes_before), sum(sizes_before.values())
        )

    source_df = read_files(table, small_files)
    staging_folder = new_staging_folder(table)
    observed_df, observation = observed(source_df, **_control_total_exprs())
    with configured(spark, FILTERABLE_TIMESTAMPS):
        observed_df.repartition(
            max(sum(small_files.values()) // target_bytes, 1)
        ).write.parquet(staging_folder.path)
    actual_totals = _totals(_read_staged(staging_folder, source_df.schema))
    # Observed metrics double-count retried tasks and may be missing for empty input, so fall back to a source rescan.
    if not (
        actual_totals["rows"] and actual_totals == observation.get
    ) and actual_totals != (expected_totals := _totals(source_df)):
        staging_folder.discard()
        raise CompactionMismatchError(
            f"The merged files of {path} have {actual_totals} instead of {expected_totals}"
        )
    sizes_after = [
        size for name, size in sizes_before.items() if name not in small_files
    ]
    sizes_after += staging_folder.file_sizes(staging_folder.names("*.parquet")).values()
    publish_merge(table, staging_folder, small_files, merge_folder)
    return CompactionResult(len(sizes_before), len(sizes_after), sum(sizes_after))


def _get_file_sizes(table: Folder) -> dict[str, int]:
    source_sizes = get_file_sizes(table) if table.exists() else {}
    active_files = list_active_files(table, source_sizes)
    sizes = dict(
        zip(table.relative_names(source_sizes), source_sizes.values())
    ) | table.file_sizes(filter(is_merged, active_files))
    return {name: sizes[name] for name in active_files}


def _read_staged(staging_folder: Folder, schema: StructType) -> DataFrame:
    return staging_folder.spark.read.schema(schema).parquet(
        *(f"{staging_folder.path}/{name}" for name in staging_folder.names("*.parquet"))
    )


def _control_total_exprs() -> dict[str, Column]:
    return {
        "rows": F.expr("count(*)"),
        "checksum": F.expr("sum(CAST(xxhash64(*) AS decimal(20)))"),
    }


def _totals(rows: DataFrame) -> dict[str, object]:
    return (
        rows.agg(
            *(
                aggregate.alias(name)
                for name, aggregate in _control_total_exprs().items()
            )
        )
        .first()
        .asDict()
    )
