"""Pipeline that converts raw documents into packed training sequences.

Filters out toxic documents and those with no identified language, keeps one document per
near-duplicate group, removes repeated substrings, then tokenizes and packs the remaining text.
Each stage takes a SparkSession, the previous stage's documents and the input table directory.

    spark-submit corpus_pipeline.py <input directory> <output directory>
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.llm.language import drop_unidentified
from rankcast.llm.queries import language_model, packing_manifest, toxicity_model
from rankcast.llm.simhash import drop_near_duplicates
from rankcast.llm.substrings import remove_repeats
from rankcast.llm.tables import read_corpus_table
from rankcast.llm.toxicity import drop_toxic
from rankcast.session import build_session
from rankcast.sources.tables import repartition_if_small
from rankcast.sources.workspace import materialize_steps, short_lived_shuffles


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels. Keep null and empty texts."""
    return drop_toxic(repartition_if_small(docs), toxicity_model(spark, docs, sf_dir))


def in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with no confident match to a corpus language, including those without letters."""
    return drop_unidentified(repartition_if_small(docs), language_model(docs))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings, drop documents left blank and recompute ``n_chars``."""
    deduplicated_df = remove_repeats(docs).filter(F.col("text").rlike(r"\S"))
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document chunks with their token ids and positions in the packed sequences."""
    return packing_manifest(docs, with_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("language_id", in_known_languages),
    ("simhash_near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    The result is empty if the input is empty or a stage filters out every row.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    with short_lived_shuffles(spark):
        for _, stage in STAGES:
            docs = materialize_steps(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
