"""Deduplicate paragraphs and passages in documents, keeping only the first occurrence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankcast.llm.paragraphs import paragraph_clusters
from rankcast.llm.passages import repeated_passages
from rankcast.llm.spans import SPAN_COLUMNS, remove_spans
from rankcast.llm.tables import select_texts
from rankcast.sources.workspace import short_lived_shuffles

# Passage length, and the minimum number of duplicate words in a document before any are removed.
MIN_WORDS = 50
# Shorter duplicates within original text are common phrases, headings and sign-offs, and are kept.
BOILERPLATE_WORDS = 25
SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8


def repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    boilerplate_words: int = BOILERPLATE_WORDS,
) -> DataFrame:
    """Return the duplicate spans to remove, as ``doc_id``, ``first_word`` and ``n_words``.

    Lines of any length are clustered if their shingles reach the Jaccard ``similarity`` threshold.
    All but the first in a cluster, by ``doc_id`` and then position, are duplicates. So are any
    ``min_words`` consecutive words that also occur in a document with a lower id. Adjacent
    duplicates are merged into one span. Spans of at least ``boilerplate_words`` are returned if
    they total at least ``min_words`` in their document. Matching ignores whitespace and ASCII case.
    """
    texts = select_texts(docs)
    with short_lived_shuffles(docs.sparkSession):
        clusters = paragraph_clusters(texts, 1, shingle_words, similarity)
        passages = repeated_passages(texts, min_words)
    duplicates = (
        clusters.filter("struct(doc_id, first_word) != first")
        .select(*SPAN_COLUMNS)
        .union(passages)
    )
    long_spans = _merge_spans(duplicates).filter(
        F.col("n_words") >= min(boilerplate_words, min_words)
    )
    with_total = long_spans.withColumn(
        "total", F.sum("n_words").over(Window.partitionBy("doc_id"))
    )
    return with_total.filter(F.col("total") >= min_words).select(*SPAN_COLUMNS)


def remove_repeats(docs: DataFrame, **settings) -> DataFrame:
    """Remove the ``repeated_spans`` for these settings from ``text``, keeping all rows and columns.

    A text may end up empty. Null texts, short texts and rows with a null id are unchanged.
    Duplicate rows count as one document, so they produce identical output.
    """
    cleaned = remove_spans(docs, repeated_spans(docs, **settings))
    return cleaned.select(
        F.col("doc").withField("text", F.col("text")).alias("doc")
    ).select("doc.*")


def removal_report(docs: DataFrame, **settings) -> DataFrame:
    """Report ``doc_id``, the ``text`` after ``remove_repeats``, ``removed_chars`` and ``cuts``."""
    removed_chars = "aggregate(cuts, 0L, (total, cut) -> total + cut.end - cut.start) AS removed_chars"
    cleaned = remove_spans(
        docs.select("doc_id", "text"), repeated_spans(docs, **settings)
    )
    return cleaned.selectExpr(
        "doc.doc_id", "text", removed_chars, "size(cuts) AS n_cuts", "cuts"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans."""
    window = Window.partitionBy("doc_id").orderBy("first_word", "n_words")
    end = F.col("first_word") + F.col("n_words")
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("first_word") > max_previous_end)
        .withColumn("stretch", F.count_if("after_gap").over(window))
        .groupBy("doc_id", "stretch")
        .agg(F.min("first_word").alias("first_word"), F.max(end).alias("end"))
        .selectExpr("doc_id", "first_word", "end - first_word AS n_words")
    )
