"""Parquet sinks that are safe to retry.

Spark writes to a hidden staging directory, and the files are then renamed into place. A table supports one writer at
a time and, like Spark checkpoints, requires storage with atomic renames. Data from earlier runs is never deleted.

Batch jobs write a :class:`PlainTable`. Streaming tables instead use a numbered directory per write, so a replayed
micro-batch can detect that it has already been committed.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.schemas import LONG, schema
from tickloom.session import run_concurrently, configured
from tickloom.sources.files import Folder
from tickloom.sources.scratch import observed
from tickloom.sources.tables import empty_table, read_table, read_table_or_empty

# Parquet predicate pushdown does not work on timestamps in the default INT96 format.
FILTERABLE_TIMESTAMPS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# How many of its own superseded versions a run retains, so that in-flight reads can finish.
RETAINED_VERSIONS = 30

# A partition is compacted once it has more than this many writes.
UNFOLDED_WRITES = 32

# Salt buckets per partition when rebalancing. Adaptive execution coalesces or splits them by size.
PARTITION_SPREAD = 8

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VISIBLE = "[!_.]*"
_PLAIN_TABLE_MARK = "_table"


class Partitioning(NamedTuple):
    """A table's partition column ``name`` and the expression for its ``value``, such as a row's date."""

    name: str
    value: Column

    def folder_value(self) -> Column:
        return F.coalesce(self.value.cast("string"), F.lit(_NULL_PARTITION))

    def regroup(self, rows: DataFrame) -> DataFrame:
        """Add the partition column and rebalance, so that not every task writes a file for every partition."""
        salted_df = rows.selectExpr(
            "*", f"pmod(xxhash64(*), {PARTITION_SPREAD}) AS _spread"
        )
        return (
            salted_df.withColumn(self.name, self.folder_value())
            .hint("rebalance", self.name, "_spread")
            .drop("_spread")
        )


class StagedWrite(NamedTuple):
    """The staging directory and row count of an uncommitted write."""

    folder: Folder
    rows: int


def new_staging_folder(root: Folder) -> Folder:
    """Return a unique staging directory under ``root`` that is hidden from readers."""
    return root / f"_staged-{uuid.uuid4().hex}"


def _stage(
    root: Folder, rows: DataFrame, partition_by: Sequence[str] = ()
) -> StagedWrite:
    staging_dir = new_staging_folder(root)
    observed_df, observation = observed(rows, rows=F.expr("count(*)"))
    with configured(rows.sparkSession, FILTERABLE_TIMESTAMPS):
        observed_df.write.parquet(
            staging_dir.path, partitionBy=list(partition_by) or None
        )
    return StagedWrite(staging_dir, observation.get["rows"])


class PlainTable:
    """A standard Parquet directory that a job overwrites in full or by partition.

    Overwritten files move to a ``_replaced`` directory, which is hidden from readers and can be expired by its owner.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ):
        self.root = Folder(spark, path)
        self._partitioning = partitioning
        self._own_entries: set[str] = set()
        self._own_replaced: list[Folder] = []

    def replace(
        self, rows: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Overwrite the table, or only the partitions present in ``rows`` if it is partitioned, and return it.

        ``check`` validates the staged data. If it raises, the table is left unchanged.
        """
        spark = self.root.spark
        marker = self.root / _PLAIN_TABLE_MARK
        existing_entries = self.root.names(_VISIBLE)
        if existing_entries and not marker.exists():
            raise ValueError(
                f"{self.root.path} holds files that this library did not write"
            )
        partitioning = self._partitioning
        staging_dir = (
            _stage(self.root, partitioning.regroup(rows), [partitioning.name])
            if partitioning
            else _stage(self.root, rows)
        ).folder
        if check:
            check(read_table(spark, staging_dir.path, rows.schema))

        new_entries = staging_dir.names(_VISIBLE)
        marker.create()
        self._set_aside(
            set(existing_entries).intersection(new_entries)
            if partitioning
            else set(existing_entries)
        )
        for name in new_entries:
            (staging_dir / name).move_to(self.root / name)
        staging_dir.discard()
        self._own_entries.update(new_entries)
        return read_table(spark, self.root.path, rows.schema)

    def _set_aside(self, names: set[str]) -> None:
        if not names:
            return
        archive_dir = self.root / f"_replaced/{uuid.uuid4().hex}"
        archive_dir.create()
        for name in names:
            (self.root / name).move_to(archive_dir / name)
        if names <= self._own_entries:
            self._own_replaced.append(archive_dir)
        self._own_entries -= names
        if len(self._own_replaced) > RETAINED_VERSIONS:
            self._own_replaced.pop(0).discard()


class TableFolder:
    """A directory of plain tables, each in a subdirectory named after the table."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._tables: dict[str, PlainTable] = {}

    def replace(self, **dataframes: DataFrame) -> dict[str, DataFrame]:
        """Overwrite the named tables concurrently and return them as read back from storage."""
        for name in dataframes.keys() - self._tables.keys():
            self._tables[name] = PlainTable(self._spark, f"{self._path}/{name}")
        write_tasks = (
            partial(self._tables[name].replace, df) for name, df in dataframes.items()
        )
        with configured(self._spark, FILTERABLE_TIMESTAMPS):
            return dict(zip(dataframes, run_concurrently(self._spark, *write_tasks)))


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the plain table at ``path`` with ``rows`` and return it as read back from storage."""
    return PlainTable(rows.sparkSession, path).replace(rows)


class Table:
    """A table with one immutable directory per commit, named ``<counter>=<commit_id>``."""

    counter = "version"

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.root = Folder(spark, path)

    def numbers(self) -> list[int]:
        """Return the IDs of all commits, oldest first."""
        return sorted(int(value) for value in self.root.values(self.counter))

    def has(self, commit_id: int) -> bool:
        """Return whether the given commit exists."""
        return self.folder(commit_id).exists()

    def folder(self, commit_id: int | None = None) -> Folder:
        """Return the directory of a commit, by default the latest. It does not exist until the write is committed."""
        commit_id = max(self.numbers(), default=0) if commit_id is None else commit_id
        return self.root / f"{self.counter}={commit_id}"

    def stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> StagedWrite:
        """Write the schema and partition columns of ``rows`` to a hidden staging directory."""
        return _stage(
            self.root,
            rows.selectExpr(*dict.fromkeys([*self.schema.names, *partition_by])),
            partition_by,
        )

    def publish(self, staged: StagedWrite, commit_id: int | None = None) -> None:
        """Commit a staged write, by default under the next commit ID."""
        staged.folder.move_to(self.folder(self._or_next(commit_id)))

    def next_number(self) -> int:
        """Return the ID that follows the latest commit."""
        return max(self.numbers(), default=-1) + 1

    def _or_next(self, commit_id: int | None) -> int:
        return self.next_number() if commit_id is None else commit_id


class AppendTable(Table):
    """An append-only table with one directory per micro-batch, readable by any Parquet reader or file stream."""

    counter = "batch_id"

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> int:
        """Append a micro-batch and return the number of rows added, or 0 if it is empty or already committed."""
        if batch_id is not None and self.has(batch_id):
            return 0
        staged = self.stage(rows, partition_by)
        self.publish(staged, batch_id)
        return staged.rows

    def publish(self, staged: StagedWrite, commit_id: int | None = None) -> None:
        if staged.rows:
            super().publish(staged, commit_id)
        else:
            staged.folder.discard()

    def read(self) -> DataFrame:
        """Read all committed micro-batches."""
        return read_table_or_empty(self.spark, self.root.path, self.schema)

    def read_delivery(self, batch_id: int | None = None) -> DataFrame:
        """Read one micro-batch, by default the latest."""
        return read_table_or_empty(self.spark, self.folder(batch_id).path, self.schema)


class SnapshotTable(Table):
    """Streaming state stored as full snapshots. The latest version is the current state."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema)
        self._own_versions: list[int] = []

    def publish(self, staged: StagedWrite, commit_id: int | None = None) -> None:
        """Commit a version. Past the retention limit, delete the oldest version written by this instance."""
        commit_id = self._or_next(commit_id)
        super().publish(staged, commit_id)
        self._own_versions.append(commit_id)
        if len(self._own_versions) > RETAINED_VERSIONS + 1:
            self.folder(self._own_versions.pop(0)).discard()

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Write ``rows`` as a new snapshot."""
        self.publish(self.stage(rows), version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read one version, by default the latest."""
        return read_table_or_empty(self.spark, self.folder(version).path, self.schema)


class UpsertTable(Table):
    """A merge-on-read table in which each write stores only the changed rows.

    On read, ``resolve`` merges a partition's rows, each tagged with its ``version``, into the current records.
    Partitions that accumulate many writes are compacted. Versions that this instance wrote and that compaction has
    superseded are deleted at its next compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning,
        resolve: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self._partitioning = partitioning
        self._resolve = resolve
        self._live_writes: dict[str, list[int]] = defaultdict(list)
        self._listed_up_to = -1
        self._own_writes: set[int] = set()

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert rows. Keys must be unique within ``updates_df``, and a row's key must determine its partition."""
        self._write(updates_df, folds=False)
        if partitions_to_compact := [
            name
            for name, versions in self._partitions().items()
            if len(versions) > UNFOLDED_WRITES
        ]:
            for version in self._own_writes.difference(*self._live_writes.values()):
                self.folder(version).discard()
                self._own_writes.remove(version)
            self._write(self._read(partitions_to_compact), folds=True)

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._read(self._partitions())

    def matching(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the current rows that match ``rows`` on ``keys``, reading only the relevant partitions."""
        existing_partitions = self._partitions()
        requested_partitions = (
            rows.select(self._partitioning.folder_value()).distinct().collect()
            if existing_partitions
            else []
        )
        return _join_on_keys(
            self._read(
                name for name, in requested_partitions if name in existing_partitions
            ),
            rows,
            keys,
            "left_semi",
        )

    def _write(self, rows: DataFrame, folds: bool) -> None:
        staged = self.stage(self._partitioning.regroup(rows), [self._partitioning.name])
        if folds:
            (staged.folder / "_folded").create()
        if staged.rows:
            version = self.next_number()
            self.publish(staged, version)
            self._own_writes.add(version)
        else:
            staged.folder.discard()

    def _partitions(self) -> dict[str, list[int]]:
        """Map each partition to its active versions. Each version directory is listed only once."""
        for version in (
            commit_id for commit_id in self.numbers() if commit_id > self._listed_up_to
        ):
            version_dir = self.folder(version)
            is_compacted = (version_dir / "_folded").exists()
            for name in version_dir.values(self._partitioning.name):
                self._live_writes[name] = (
                    [version] if is_compacted else [*self._live_writes[name], version]
                )
            self._listed_up_to = version
        return self._live_writes

    def _read(self, partitions: Iterable[str]) -> DataFrame:
        single_version_paths, multi_version_paths = [], []
        for name in partitions:
            versions = self._live_writes[name]
            paths = (
                f"{self.root.path}/version={version}/{self._partitioning.name}={name}"
                for version in versions
            )
            (multi_version_paths if len(versions) > 1 else single_version_paths).extend(
                paths
            )

        def scan(paths: list[str]) -> DataFrame:
            read_schema = schema(self.schema, version=LONG)
            if not paths:
                return empty_table(self.spark, read_schema)
            return self.spark.read.schema(read_schema).load(
                paths, "parquet", basePath=self.root.path
            )[read_schema.names]

        return (
            scan(single_version_paths)
            .drop("version")
            .unionByName(
                self._resolve(scan(multi_version_paths)).select(*self.schema.names)
            )
        )


def is_mutable_table(root: Folder) -> bool:
    """Return whether writes to the table can replace existing data, as opposed to only appending."""
    return (root / _PLAIN_TABLE_MARK).exists() or bool(root.values(Table.counter))


def latest_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return an :class:`UpsertTable` resolver that keeps the latest version of each key."""

    def resolve(rows: DataFrame) -> DataFrame:
        latest_record = F.max_by(F.struct(*rows.drop(*keys).columns), "version").alias(
            "_last"
        )
        return rows.groupBy(*keys).agg(latest_record).select(*keys, "_last.*")

    return resolve


def _join_on_keys(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_key = F.struct(*keys)
    return rows.join(
        other_df.select(join_key.alias("_key")), join_key == F.col("_key"), how
    )


def upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``existing_df`` with ``updates_df`` upserted on ``keys``. Key comparison is null-safe."""
    return _join_on_keys(existing_df, updates_df, keys, "left_anti").unionByName(
        updates_df.selectExpr(*existing_df.columns)
    )


def write_batch(
    batch_id: int, outputs: Mapping[AppendTable | SnapshotTable, DataFrame]
) -> dict[Table, int]:
    """Write one micro-batch to several tables concurrently and return the number of rows written to each.

    Writes are committed in the given order, so the last table contains the batch only if all of them do.
    Tables that committed the batch before a failure are skipped on retry.
    """
    pending_tables = [table for table in outputs if not table.has(batch_id)]
    spark = next(iter(outputs)).spark
    with configured(spark, FILTERABLE_TIMESTAMPS):
        staged_writes = run_concurrently(
            spark, *(partial(table.stage, outputs[table]) for table in pending_tables)
        )
    for table, staged in zip(pending_tables, staged_writes):
        table.publish(staged, batch_id)
    return dict.fromkeys(outputs, 0) | {
        table: staged.rows for table, staged in zip(pending_tables, staged_writes)
    }
