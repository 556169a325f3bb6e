"""Read and prepare the tables of a text corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.sources.files import StoragePath
from rankcast.sources.tables import repartition_if_small, table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name``, such as ``documents``, from a directory of Parquet tables."""
    path = table_path(data_dir, name)
    StoragePath(spark, path).require(name)
    return spark.read.parquet(path)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and replacing null texts with ``''``."""
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    return repartition_if_small(
        valid_docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    )
