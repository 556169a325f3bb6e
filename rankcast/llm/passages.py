"""Find passages duplicated across documents, even when the surrounding paragraphs differ.

Paragraph-level LSH misses a passage embedded in other text, so this module computes one more band:
the MinHash of every sliding window of ``min_words`` words. Identical windows always collide, and
adjacent windows usually share a MinHash, so each run of them is stored as a single row.

Identical runs are matched directly. Individual windows are compared only where different runs
collide, at the boundaries of a shared passage.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.llm.arrays import parent_indices, concat_ranges
from rankcast.llm.batches import map_slices
from rankcast.llm.spans import SPAN_COLUMNS, SPAN_SCHEMA, span_shingles
from rankcast.llm.words import WordHashes
from rankcast.sources.workspace import materialize, materialize_steps


def repeated_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Return spans covering exactly the ``min_words`` windows also found in a lower ``doc_id``."""

    def find_duplicate_spans() -> DataFrame:
        runs = _with_min_doc_id(_colliding_runs(texts, min_words))
        boundary_runs = runs.filter("varied AND doc_id = first_holder")
        windows = (
            materialize(span_shingles(texts, boundary_runs, "minhash", min_words))
            .selectExpr("*", "posexplode(shingles) AS (step, content)")
            .withColumns(
                {"first_word": F.expr("first_word + step"), "n_words": F.lit(min_words)}
            )
            .drop("shingles", "step")
        )
        candidates = _with_min_doc_id(windows).unionByName(runs.drop("varied"))
        return candidates.filter("doc_id > first_holder").select(*SPAN_COLUMNS)

    return materialize_steps(texts.sparkSession, find_duplicate_spans)


def _colliding_runs(texts: DataFrame, min_words: int) -> DataFrame:
    """Return runs whose MinHash occurs in multiple documents.

    ``varied`` is true if the runs sharing that MinHash are not all identical.
    """

    def find_collisions() -> DataFrame:
        schema = f"{SPAN_SCHEMA}, minhash long, content long"
        runs = materialize(
            map_slices(texts, partial(_minhash_runs, min_words=min_words), schema)
        )
        buckets = runs.groupBy("minhash").agg(
            F.expr("min(doc_id) < max(doc_id) AS shared"),
            F.expr("min(content) < max(content) AS varied"),
        )
        return runs.join(
            materialize(buckets.filter("shared").drop("shared")), "minhash"
        )

    return materialize_steps(texts.sparkSession, find_collisions)


def _with_min_doc_id(spans: DataFrame) -> DataFrame:
    """Add ``first_holder``, the minimum ``doc_id`` among spans with the same content."""
    join_keys = ["minhash", "content"]
    min_doc_ids = spans.groupBy(join_keys).agg(F.min("doc_id").alias("first_holder"))
    return spans.join(materialize(min_doc_ids), join_keys)


def _minhash_runs(batch: pa.RecordBatch, min_words: int) -> dict:
    hashes = WordHashes(batch["text"])
    # Long shingles avoid collisions on common phrases; short ones give longer runs and fewer rows.
    shingle_words = max(1, min_words // 3)
    shingles = hashes.of(
        np.arange(max(len(hashes.each) - shingle_words + 1, 0)), shingle_words
    )
    n_windows = np.maximum(hashes.sizes - min_words + 1, 0)
    windows = concat_ranges(hashes.offsets[:-1], n_windows)
    rows = parent_indices(n_windows)
    minhashes = _sliding_minimum(shingles, min_words - shingle_words + 1)[windows]
    is_run_start = np.ones(len(windows), bool)
    is_run_start[1:] = (minhashes[1:] != minhashes[:-1]) | (rows[1:] != rows[:-1])
    starts = windows[is_run_start]
    rows = rows[is_run_start]
    sizes = np.diff(np.flatnonzero(is_run_start), append=len(windows)) + min_words - 1
    return {
        "doc_id": batch["doc_id"].take(rows),
        "first_word": starts - hashes.offsets[rows],
        "n_words": sizes,
        "minhash": minhashes[is_run_start].view(np.int64),
        "content": hashes.of(starts, sizes).view(np.int64),
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
