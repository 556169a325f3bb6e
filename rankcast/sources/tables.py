"""Read input tables, always using their declared schemas."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankcast.schemas import TABLE_SCHEMAS
from rankcast.sources.csv_files import read_csv
from rankcast.sources.files import StoragePath


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    path = table_path(data_dir, name)
    StoragePath(spark, path).require(name)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def load(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet or CSV file or directory using the schema of table ``name``."""
    if is_csv(StoragePath(spark, path).require(name)):
        return read_csv(spark, path, TABLE_SCHEMAS[name])
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def is_csv(location: StoragePath) -> bool:
    """Return whether the file, or any file in the directory, has a CSV extension."""
    return location.count("*.csv", "*.csv.gz") > 0


def read_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or single file as a stream using the schema of table ``name``."""
    location = StoragePath(spark, path).require(name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files more than a week older than the latest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if location.is_file():
        # The file source requires a directory or a glob, so match a single file with a glob.
        parent, _, file_name = str(location).rpartition("/")
        return reader.parquet(f"{parent}/{{{file_name}}}")
    return reader.parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input so expensive work uses all cores. Large inputs are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if _cores_per_partition(df) > 1 else df


def parallelize_scan(df: DataFrame, key: str) -> DataFrame:
    """Parallelize a small table without a shuffle, using one scan per hash bucket of ``key``."""
    n_buckets = _cores_per_partition(df)
    bucket_dfs = (
        df.where(f"pmod(hash({key}), {n_buckets}) = {n}") for n in range(n_buckets)
    )
    return (
        reduce(lambda acc, bucket_df: acc.union(bucket_df), bucket_dfs)
        if n_buckets > 1
        else df
    )


def _cores_per_partition(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism // max(
        df.rdd.getNumPartitions(), 1
    )
