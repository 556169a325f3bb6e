"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get close fingerprints."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rankcast.llm.batches import apply_sliced_udf
from rankcast.llm.gray_index import PAGE_SIZE, near_duplicate_edges
from rankcast.llm.tables import select_texts
from rankcast.operators.components import connected_components
from rankcast.sources.workspace import materialize, materialize_steps

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint, setting each bit found in over half the XXH64 shingle hashes.

    Text is split on ASCII whitespace and ASCII-lowercased. Every occurrence of a shingle counts.
    A text shorter than a shingle is treated as one shingle; null or wordless text returns 0.
    """
    return apply_sliced_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row with a non-null id.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the
    minimum ``doc_id`` in the connected component. No edge is missed. Fingerprints are deduplicated
    before the search, however many copies exist; texts without words are duplicates of each other.
    """

    def build_groups() -> DataFrame:
        fingerprint = simhash("text", shingle_words).alias("fingerprint")
        hashed = materialize(select_texts(docs).select("doc_id", fingerprint))
        distinct = materialize(
            hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
        )
        components = connected_components(
            near_duplicate_edges(distinct, max_distance, page_size)
        )
        groups = distinct.join(components, F.col("id") == F.col("node"), "left")
        groups = groups.selectExpr("fingerprint", "coalesce(root, id) AS component_id")
        return hashed.join(groups, "fingerprint").select(
            "doc_id", "fingerprint", "component_id"
        )

    return materialize_steps(docs.sparkSession, build_groups)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each group, preserving all columns.

    Rows with a null id are dropped, and repeated rows are deduplicated.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    representative_ids = groups.filter("doc_id = component_id").select("doc_id")
    deduplicated = docs.join(representative_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return deduplicated.to(docs.schema)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    encoded = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    bits = [_majority_bits(text.lower().split(), shingle_words) for text in encoded]
    return pa.array(np.packbits(np.array(bits, bool)).view(np.int64))


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return bit_counts > len(hashes) // 2
