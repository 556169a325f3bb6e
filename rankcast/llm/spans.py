"""Document spans, identified by ``doc_id``, 0-based ``first_word`` and ``n_words``.

Searches operate on these narrow rows and join back to the texts only to read or remove spans.
"""

import re
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from rankcast.llm.batches import map_slices, value_sizes
from rankcast.llm.words import WordHashes
from rankcast.sources.workspace import ship_package

SPAN_COLUMNS = ("doc_id", "first_word", "n_words")
SPAN_SCHEMA = "doc_id long, first_word int, n_words int"

_WORD = re.compile(r"([^\x20\x09-\x0D]+)")
_CUT_TEXT_SCHEMA = "struct<text: string, cuts: array<struct<start: int, end: int>>>"


def span_shingles(
    texts: DataFrame, spans: DataFrame, tag: str, shingle_words: int
) -> DataFrame:
    """Return ``doc_id``, ``first_word``, bigint column ``tag`` and hashed ``shingles`` per span."""
    span_list = F.collect_list(F.struct("first_word", "n_words", tag)).alias("spans")
    joined = texts.join(spans.groupBy("doc_id").agg(span_list), "doc_id")
    schema = f"doc_id long, first_word int, {tag} long, shingles array<long>"
    return map_slices(
        joined, partial(_hash_shingles, tag=tag, shingle_words=shingle_words), schema
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each row as a ``doc`` struct, its ``text`` with the spans removed, and the ``cuts``.

    Spans may overlap. Cuts are half-open code point ranges in the original text. Each cut also
    removes the whitespace on one side, keeping the side with more line breaks. Texts without spans
    are unchanged.
    """
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.array(*SPAN_COLUMNS[1:])).alias("spans")
    )
    joined = docs.selectExpr("doc_id", "struct(*) AS doc").join(
        spans_by_doc, "doc_id", "left"
    )
    affected_text = F.when(F.col("spans").isNotNull(), F.col("doc.text"))
    ship_package(docs.sparkSession)
    removal_result = F.arrow_udf(_remove_spans_from_batch, _CUT_TEXT_SCHEMA)(
        affected_text, "spans"
    )
    # Use a generator so that a downstream filter on the new text does not evaluate the UDF twice.
    cleaned = joined.select("doc", F.inline(F.array(removal_result)))
    return cleaned.withColumn("text", F.coalesce("text", "doc.text"))


def _hash_shingles(batch: pa.RecordBatch, tag: str, shingle_words: int) -> dict:
    hashes = WordHashes(batch["text"])
    spans = batch["spans"].flatten()
    row_indices = parent_indices(value_sizes(batch["spans"]))
    starts = hashes.offsets[row_indices] + spans.field("first_word").to_numpy()
    sizes = spans.field("n_words").to_numpy()
    ends = np.minimum(starts + sizes, hashes.offsets[row_indices + 1])
    widths = np.minimum(sizes, shingle_words)
    counts = np.maximum(ends - starts - widths + 1, 0)
    shingles = hashes.of(concat_ranges(starts, counts), widths.repeat(counts)).view(
        np.int64
    )
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "first_word": spans.field("first_word"),
        tag: spans.field(tag),
        "shingles": to_list_array(shingles, counts),
    }


def _remove_spans_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cut_type = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    result_type = pa.struct([("text", pa.string()), ("cuts", pa.list_(cut_type))])
    pairs = zip(texts, spans, strict=True)
    return pa.array(
        (
            _remove_spans_from_text(text.as_py(), doc_spans.values)
            for text, doc_spans in pairs
        ),
        result_type,
        size=len(texts),
    )


def _remove_spans_from_text(
    text: str | None, spans: pa.ListArray | None
) -> tuple[str | None, list[tuple[int, int]]]:
    if text is None:
        return None, []
    # Whitespace and words alternate, so word i is at index 2 * i + 1.
    parts = _WORD.split(text)
    n_words = len(parts) // 2
    offsets = sizes_to_offsets(list(map(len, parts))).tolist()
    bounds = np.minimum(
        spans.flatten().to_numpy().reshape(-1, 2).cumsum(axis=1), n_words
    )
    start_counts, end_counts = (
        np.bincount(indices, minlength=n_words + 1) for indices in bounds.T
    )
    merged_bounds = np.flatnonzero(
        np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
    )
    cuts = []
    for before, after in (2 * merged_bounds).reshape(-1, 2).tolist():
        more_newlines_after = before > 0 and parts[after].count("\n") > parts[
            before
        ].count("\n")
        shift = 0 if more_newlines_after or after == 2 * n_words else 1
        cuts.append((offsets[before + shift], offsets[after + shift]))
    adjacent_cuts = pairwise([(0, 0), *cuts, (len(text), len(text))])
    return "".join(text[start:end] for (_, start), (end, _) in adjacent_cuts), cuts
