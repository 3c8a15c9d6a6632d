"""Small serving tables that let dashboard pages load without scanning the bar table."""

import json
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.operators import views
from tickloom.schemas import ANOMALY_SCHEMA, BAR_SCHEMA, STRING, schema
from tickloom.session import run_concurrently, configured
from tickloom.sources.sinks import (
    FILTERABLE_TIMESTAMPS,
    SnapshotTable,
    StagedWrite,
    TableFolder,
    new_staging_folder,
)
from tickloom.sources.tables import (
    empty_table,
    read_landed,
    read_stored_columns,
    read_table,
)


class Dashboard:
    """Incrementally maintains the dashboard's serving tables under ``output_dir``.

    Each refresh atomically checkpoints the latest rows, the counts and the list of processed gold files. The next
    refresh reads only new files, even after a restart. It runs a full refresh if a processed file has been removed
    (e.g. by a backfill) or if the symbol, limit or source columns have changed.
    """

    def __init__(
        self, spark: SparkSession, bars_path: str, anomalies_path: str, output_dir: str
    ):
        self._spark = spark
        self._gold = {
            "bars": (bars_path, BAR_SCHEMA),
            "anomalies": (anomalies_path, ANOMALY_SCHEMA),
        }
        self._tables = TableFolder(spark, output_dir)
        self._progress = SnapshotTable(spark, f"{output_dir}/progress", StructType())

    def refresh(
        self, symbol: str | None = None, limit: int = views.DEFAULT_ROW_LIMIT
    ) -> dict[str, DataFrame]:
        """Write and return the serving tables for ``symbol``, or for every selection if it is None."""
        state = self._catch_up(symbol, limit)
        summary = views.build_summary_per_selection(state["bars"], state["counts"])
        selection_filter = (
            F.lit(True) if symbol is None else F.col("selection") == symbol
        )
        tables = self._tables.replace(
            newest_bars=state["bars"].filter(selection_filter),
            newest_anomalies=state["anomalies"].filter(selection_filter),
            summary=summary.filter(selection_filter).drop("bar_count"),
            tiles=views.build_tiles_per_selection(summary).filter(selection_filter),
            symbols=state["counts"].select("symbol").dropna(),
        )
        return tables | {"symbols": tables["symbols"].orderBy("symbol")}

    def tiles(self) -> DataFrame:
        """Update the checkpointed state and return the tiles for every selection without writing the serving tables."""
        state = self._catch_up(None, 1)
        return views.build_tiles_per_selection(
            views.build_summary_per_selection(state["bars"], state["counts"])
        )

    def _catch_up(self, symbol: str | None, limit: int) -> dict[str, DataFrame]:
        # Track the original files, as a streaming reader does, so compaction does not trigger a full refresh.
        gold_tables = {
            name: read_stored_columns(self._spark, *table_spec, read_landed)
            for name, table_spec in self._gold.items()
        }
        files_by_table = {
            name: set(df.inputFiles()) for name, df in gold_tables.items()
        }
        all_files = set().union(*files_by_table.values())
        view_config = [symbol, limit, *(df.columns for df in gold_tables.values())]

        checkpoint_folder = self._progress.folder()
        manifest = (
            json.loads((checkpoint_folder / "sources.json").read_text())
            if checkpoint_folder.exists()
            else {"view": None, "files": []}
        )
        can_resume = manifest["view"] == view_config and all_files.issuperset(
            manifest["files"]
        )
        if can_resume:
            gold_tables = {
                name: self._read_files(
                    files_by_table[name].difference(manifest["files"]),
                    gold_tables[name].schema,
                )
                for name in gold_tables
            }

        def read_previous_state(name: str, columns: StructType) -> DataFrame:
            if can_resume:
                return read_table(self._spark, (checkpoint_folder / name).path, columns)
            return empty_table(self._spark, columns)

        state = {
            "counts": views.aggregate_symbol_counts(
                *gold_tables.values(),
                read_previous_state("counts", views.SYMBOL_COUNTS_SCHEMA),
            )
        }
        for name, df in gold_tables.items():
            previous_df = (
                read_previous_state(name, schema(df.schema, selection=STRING))
                .filter("selection IS NOT NULL")
                .drop("selection")
            )
            state[name] = views.get_latest_per_selection(
                views.filter_by_symbol(df, symbol).unionByName(previous_df), limit
            )
        return self._save(state, {"view": view_config, "files": sorted(all_files)})

    def _read_files(self, files: set[str], columns: StructType) -> DataFrame:
        if not files:
            return empty_table(self._spark, columns)
        return self._spark.read.schema(columns).parquet(*map(unquote, files))

    def _save(
        self, state: dict[str, DataFrame], manifest: dict
    ) -> dict[str, DataFrame]:
        staging_folder = new_staging_folder(self._progress.root)
        write_tasks = (
            partial(df.write.parquet, (staging_folder / name).path)
            for name, df in state.items()
        )
        with configured(self._spark, FILTERABLE_TIMESTAMPS):
            run_concurrently(self._spark, *write_tasks)
        (staging_folder / "sources.json").write_text(json.dumps(manifest))
        self._progress.publish(StagedWrite(staging_folder, len(state)))
        checkpoint_folder = self._progress.folder()
        return {
            name: read_table(self._spark, (checkpoint_folder / name).path, df.schema)
            for name, df in state.items()
        }
