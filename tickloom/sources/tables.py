"""Batch and streaming readers for Parquet tables with explicit schemas."""

from collections.abc import Callable, Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.schemas import MARKET_TABLE_SCHEMAS
from tickloom.session import configured, listing_defaults
from tickloom.sources.files import Folder, get_input_files
from tickloom.sources.merges import MERGED_DIR, list_active_files, is_merged

Reader = Callable[[SparkSession, str, StructType], DataFrame]


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from query plans."""
    return (
        spark.range(0)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .filter("false")
    )


def read_landed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory from its original, uncompacted files."""
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def get_file_sizes(table: Folder) -> dict[str, int]:
    """Map the URI of each original file in a table to its size in bytes. Sizes are fetched on the executors."""
    files_df = (
        _listing_reader(table)
        .load(table.path, "binaryFile")
        .select(F.input_file_name(), "length")
    )
    return dict(
        files_df.coalesce(table.spark.sparkContext.defaultParallelism).collect()
    )


def _listing_reader(table: Folder) -> DataFrameReader:
    """Return a reader that skips partition discovery when a streaming metadata log lists the files."""
    return table.spark.read.option(
        "recursiveFileLookup", (table / "_spark_metadata").exists()
    )


def read_files(
    table: Folder, names: Collection[str], schema: StructType | None = None
) -> DataFrame:
    """Read one or more original or compacted files of a table. Without ``schema``, merge the file schemas."""
    dfs = []
    for is_compacted, options in ((False, {"basePath": table.path}), (True, {})):
        if paths := [
            f"{table.path}/{name}" for name in names if is_merged(name) == is_compacted
        ]:
            with configured(table.spark, listing_defaults(table.spark)):
                dfs.append(
                    table.spark.read.load(
                        paths, "parquet", schema, mergeSchema=True, **options
                    )
                )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory, using compacted files where available."""
    table = Folder(spark, path)
    if table.is_file() or not (table / MERGED_DIR).exists():
        return read_landed(spark, path, schema)
    original_files = get_input_files(
        _listing_reader(table).load(path, "parquet", schema)
    )
    return read_files(
        table, list_active_files(table, original_files), schema
    ).selectExpr(*schema.names)


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Like :func:`read_table`, but return an empty DataFrame if the table does not exist. Other errors propagate."""
    return (
        read_table(spark, path, schema)
        if Folder(spark, path).exists()
        else empty_table(spark, schema)
    )


def read_stored_columns(
    spark: SparkSession, path: str, schema: StructType, read: Reader = read_table
) -> DataFrame:
    """Like :func:`read_table_or_empty`, but omit schema columns that are missing from the files."""
    if not (
        Folder(spark, path).exists() and read_landed(spark, path, schema).inputFiles()
    ):
        return empty_table(spark, schema)
    stored_columns = spark.read.parquet(path).columns
    return read(
        spark,
        path,
        StructType([field for field in schema if field.name in stored_columns]),
    )


def stream_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table as a stream. The first micro-batch holds the entire backlog, so none of it is late."""
    if Folder(spark, path).is_file():
        # The file stream source requires a directory or a glob pattern.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return spark.readStream.schema(schema).parquet(path, recursiveFileLookup=True)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a market data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a market data directory."""
    return read_table(spark, table_path(data_dir, name), MARKET_TABLE_SCHEMAS[name])


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a market data directory as a stream."""
    return stream_table(spark, table_path(data_dir, name), MARKET_TABLE_SCHEMAS[name])


def preview(df: DataFrame, title: str, limit: int = 20) -> None:
    """Print the schema and the first rows of a DataFrame, untruncated."""
    print(f"-- {title}")
    df.printSchema()
    df.show(limit, truncate=False)
