"""Read and write the UTF-8 CSV directories, with headers, that pass data between stages."""

import fnmatch
import json
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from rankcast.errors import RankcastError
from rankcast.functions.csv_text import as_field
from rankcast.functions.text import null_if_missing
from rankcast.sources.files import StoragePath

# Multiline CSV files are not splittable, so cap each file at a size one task can read.
ROWS_PER_FILE = 1_000_000

_OUTPUT_PATTERNS = ("part-*.csv", "_SUCCESS", "_temporary", ".*.crc")
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV output at ``path``, writing strings as is and arrays and structs as JSON.

    To prevent accidental overwrites, raise if the path contains anything but previous CSV output.
    """
    _require_replaceable(StoragePath(df.sparkSession, path))
    json_cols = {
        field.name: F.to_json(field.name) for field in df.schema if _is_nested(field)
    }
    flat_df = df.withColumns(json_cols) if json_cols else df
    flat_df.write.mode("overwrite").options(
        **_DIALECT, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def write_csv_lines(lines_df: DataFrame, headers: Sequence[str], path: str) -> None:
    """Like ``write_csv``, but write a preformatted ``line`` column, with a header in every file."""
    spark = lines_df.sparkSession
    target = StoragePath(lines_df.sparkSession, path)
    _require_replaceable(target)
    fields = F.transform(
        F.from_json(F.lit(json.dumps(list(headers))), "array<string>"), as_field
    )
    (header_line,) = (
        spark.range(1, numPartitions=1).select(F.array_join(fields, ",")).first()
    )
    # The lower 33 bits of the ID are the row number within the partition.
    is_file_start = F.monotonically_increasing_id() % (1 << 33) % ROWS_PER_FILE == 0
    text_df = lines_df.select(
        F.concat_ws("\n", F.when(is_file_start, header_line), "line")
    )
    writer = text_df.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.text(path, compression="none")
    for name in fnmatch.filter(target.names(), "part-*.txt"):
        part_file = StoragePath(spark, f"{path}/{name}")
        part_file.fill_if_empty(f"{header_line}\n".encode())
        part_file.rename(f"{name.removesuffix('.txt')}.csv")


def read_csv(
    spark: SparkSession, path: str, schema: str | StructType, verbatim: bool = False
) -> DataFrame:
    """Read a CSV file or directory whose header matches ``schema``.

    Empty strings and missing-value tokens such as ``N/A`` become null unless ``verbatim`` is set.
    """
    StoragePath(spark, path).require("CSV table")
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    csv_fields = [
        StructField(f.name, StringType()) if _is_nested(f) else f for f in target_schema
    ]
    # Use a nullValue that never occurs in the data, so only unquoted empty fields are read as null.
    reader = spark.read.options(
        **_DIALECT,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=uuid4().hex,
    )
    df = reader.schema(StructType(csv_fields)).csv(path)
    return df.select(*(_restore_column(field, verbatim) for field in target_schema))


def csv_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Return the CSV header at ``path``, read as data so Spark does not rename duplicates."""
    first_row = (
        spark.read.options(**_DIALECT).csv(path, header=False, multiLine=True).first()
    )
    return tuple(name or "" for name in first_row or ())


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line into ``text``, with ``file_path``, ``block`` and ``line`` as sort keys."""
    return spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line",
        "value AS text",
    )


def materialize_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV and read it back to avoid recomputation."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema, verbatim=True)


def _require_replaceable(target: StoragePath) -> None:
    if target.count("*") > target.count(*_OUTPUT_PATTERNS):
        raise RankcastError(
            f"Not overwriting {target}: it holds more than an earlier CSV output"
        )


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType | StructType)


def _restore_column(field: StructField, verbatim: bool) -> Column | str:
    if _is_nested(field):
        return F.from_json(field.name, field.dataType).alias(field.name)
    if isinstance(field.dataType, StringType) and not verbatim:
        return null_if_missing(F.col(field.name)).alias(field.name)
    return field.name
