"""Predefined queries over the ``documents``, ``labels``, ``pages`` and ``warc_records`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.llm.language import LanguageModel
from rankcast.llm.merkle import fingerprint_documents
from rankcast.llm.packing import PackingSettings, pack_documents
from rankcast.llm.pieces import encode_documents
from rankcast.llm.quality import evaluate_quality
from rankcast.llm.revisits import resolve_revisits
from rankcast.llm.simhash import near_duplicate_groups
from rankcast.llm.substrings import removal_report
from rankcast.llm.tables import read_corpus_table, select_texts
from rankcast.llm.tokens import tokenizer_file
from rankcast.llm.toxicity import THRESHOLD, ToxicityModel
from rankcast.llm.url_filter import RULES_SCHEMA, apply_url_rules
from rankcast.llm.warc import parse_records
from rankcast.sources.tables import create_local_df

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING = PackingSettings(end_id=1, sequence_tokens=2048)


def resolved_revisits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the binary ``record`` column and resolve not-modified revisits to their originals."""
    return resolve_revisits(
        parse_records(read_corpus_table(spark, sf_dir, "warc_records"))
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's host, path, longest match in ``URL_RULES`` and allow/block verdict."""
    pages = read_corpus_table(spark, sf_dir, "pages").select("page_id", "url")
    evaluated = apply_url_rules(pages, create_local_df(spark, URL_RULES, RULES_SCHEMA))
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def merkle_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's Merkle tree, for detecting changes in later versions."""
    return fingerprint_documents(_read_documents(spark, sf_dir))


def deduplicated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate paragraphs and passages, keeping the first, and report removals per document."""
    return removal_report(_read_documents(spark, sf_dir))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, sf_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality counts and failed rules.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    evaluated = evaluate_quality(_read_documents(spark, sf_dir))
    return evaluated.selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed",
        *("kept", "failed_rules"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out a fifth of labels from training."""
    docs = _read_documents(spark, sf_dir)
    score = toxicity_model(spark, docs, sf_dir).score("text").alias("score")
    scored = select_texts(docs).select(
        "doc_id", _toxicity_holdout().alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability and a rejection flag.

    A third of the documents are held out from training.
    """
    docs = _read_documents(spark, sf_dir)
    prediction = language_model(docs).predict("text").alias("found")
    scored = select_texts(docs).select(
        "doc_id", _language_holdout().alias("held_out"), prediction
    )
    return scored.select("doc_id", "held_out", "found.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_documents(_read_documents(spark, sf_dir), tokenizer_file(PIECE_MODEL))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    return packing_manifest(_read_documents(spark, sf_dir))


def toxicity_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> ToxicityModel:
    """Fit a toxicity classifier on ``docs`` labelled in ``sf_dir``, excluding the holdout set."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return ToxicityModel.fit(docs, labels.filter(~_toxicity_holdout()))


def language_model(docs: DataFrame) -> LanguageModel:
    """Fit a language classifier on ``docs`` with a language label, excluding the holdout set."""
    return LanguageModel.fit(docs.filter(~_language_holdout()))


def packing_manifest(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return the packed pieces of ``docs`` with a CRC-32 of their ids, and optionally the ids."""
    pieces = pack_documents(docs, tokenizer_file(PACKING_TOKENIZER), PACKING)
    manifest = pieces.selectExpr(
        *("doc_id", "start", "length", "crc32(ids) AS ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "ids"),
    )
    return manifest if with_ids else manifest.drop("ids")


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents")


def _toxicity_holdout() -> Column:
    return F.expr("crc32(string(doc_id)) % 5 = 0")


def _language_holdout() -> Column:
    return F.expr("crc32(string(doc_id)) % 3 = 1")
