"""Pack related documents into fixed-length training sequences.

Documents are tokenized once, ordered next to their nearest BM25 neighbour in the corpus, and
partitioned into shards of bounded size. Within each shard, a BM25 index with corpus-level weights
ranks the unused documents against a seed document and fills its sequence in descending score
order. The document that overflows is split, and its remainder seeds the next sequence
(Staniszewski et al., "Structured Packing in LLM Training Improves Long Context Utilization", 2023).
As a result, only the last sequence of each shard needs padding.
"""

from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.errors import RankcastError
from rankcast.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges, mix64
from rankcast.llm.batches import SLICE_SIZE, map_slices, value_sizes
from rankcast.llm.bm25 import Bm25Index, CorpusStatistics, term_counts
from rankcast.llm.neighbours import find_nearest_neighbours, assign_offsets_by_neighbour
from rankcast.llm.tables import select_texts
from rankcast.llm.tokens import (
    get_vocab_size,
    id_dtype,
    ids_from_bytes,
    ids_to_bytes,
    text_encoder,
)
from rankcast.sources.workspace import (
    materialize,
    materialize_steps,
    short_lived_shuffles,
)

# Longer documents are shuffled and indexed in parts to keep shard sizes bounded.
_SEQUENCES_PER_PART = 32
# Shards are sized for at most this many parts, however short the parts are.
_PARTS_PER_SHARD = 8192
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long,"
    " sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing configuration.

    ``end_id`` is the token appended to each document. ``query_terms`` is the number of
    highest-weighted terms from a seed document to use in its BM25 query.
    """

    end_id: int
    sequence_tokens: int = 2048
    shard_tokens: int = 1 << 21
    query_terms: int = 32

    def __post_init__(self):
        if (
            self.end_id < 0
            or min(self.sequence_tokens, self.shard_tokens, self.query_terms) < 1
        ):
            raise RankcastError(
                f"Sizes must be positive and the end id not negative: {self}"
            )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, settings: PackingSettings
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    Every token belongs to exactly one piece. A piece covers ``length`` tokens from ``start`` in
    document ``doc_id``, which has ``doc_tokens`` tokens in total, and is placed at ``offset`` in
    ``sequence_id``. ``ids`` holds its token ids as little-endian 32-bit integers. Sequence ids are
    unique but not consecutive.

    Null or empty text yields only the end token. Rows with a null id are dropped, and duplicate
    rows are each packed. Ties are broken by lowest ``doc_id``, and the result does not depend on
    partitioning.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    n_terms = max(get_vocab_size(definition), settings.end_id + 1)
    tokenize = partial(
        _tokenize, definition=definition, n_terms=n_terms, settings=settings
    )
    schema = (
        "doc_id long, start long, doc_tokens long, topic long, load long, ids binary"
    )
    # Use larger slices than usual because each slice requires a scan of the word cache.
    parts = materialize(
        map_slices(select_texts(docs), tokenize, schema, size=2 * SLICE_SIZE)
    )
    counts = _corpus_counts(parts, n_terms)
    n_parts = counts["parts"].sum()
    n_tokens = counts["tokens"].sum()
    statistics = CorpusStatistics.of(counts["holders"], n_parts, n_tokens)

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, statistics, settings)

    sharded = _assign_shards(parts, statistics, settings)
    return sharded.groupBy("shard").applyInArrow(pack, _PIECES_SCHEMA)


def retrieval_order(
    index: Bm25Index, lengths: np.ndarray, sequence_tokens: int, query_terms: int
) -> np.ndarray:
    """Return document indices in packing order for sequences of length ``sequence_tokens``."""
    order = []
    unused = np.ones(len(lengths), bool)
    n_filled = 0

    def append_doc(doc_index: int) -> int:
        order.append(doc_index)
        unused[doc_index] = False
        return lengths[doc_index]

    while len(order) < len(lengths):
        if n_filled == 0:
            n_filled = append_doc(unused.argmax())
        else:
            scores = index.scores(index.query(order[-1], query_terms))
            while n_filled < sequence_tokens and len(order) < len(lengths):
                n_filled += append_doc(np.where(unused, scores, -1).argmax())
        n_filled %= sequence_tokens
    return np.array(order)


def _tokenize(
    batch: pa.RecordBatch, definition: str, n_terms: int, settings: PackingSettings
) -> dict:
    encoded = text_encoder(definition).encode(batch["text"])
    ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(value_sizes(encoded)), settings.end_id
    )
    doc_tokens = value_sizes(encoded) + 1
    part_tokens = _SEQUENCES_PER_PART * settings.sequence_tokens
    n_parts = -(-doc_tokens // part_tokens)
    rows = parent_indices(n_parts)
    starts = concat_ranges(0, n_parts) * part_tokens
    lengths = np.minimum(doc_tokens[rows] - starts, part_tokens)
    term_permutation = np.argsort(mix64(np.arange(1, n_terms + 1, dtype=np.uint64)))
    return {
        "doc_id": batch["doc_id"].take(rows),
        "start": starts,
        "doc_tokens": doc_tokens[rows],
        "topic": np.minimum.reduceat(
            term_permutation[ids], sizes_to_offsets(lengths)[:-1]
        ),
        "load": np.maximum(lengths, settings.shard_tokens // _PARTS_PER_SHARD),
        "ids": ids_to_bytes(ids.astype(id_dtype(n_terms)), lengths),
    }


def _corpus_counts(parts: DataFrame, n_terms: int) -> dict[str, np.ndarray]:
    """Count the parts containing each term, and the parts and tokens in each topic."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        # Tokenization is complete, so clear the word cache to free memory for the search.
        text_encoder.cache_clear()
        ids, lengths = ids_from_bytes(batch["ids"], n_terms)
        count_by_topic = partial(
            np.bincount, batch["topic"].to_numpy(), minlength=n_terms
        )
        doc_freqs = np.bincount(term_counts(ids, lengths)[1], minlength=n_terms)
        sums = np.array(
            [doc_freqs, count_by_topic(), count_by_topic(lengths)], np.int64
        )
        nonzero = np.flatnonzero(sums.any(axis=0))
        return {"number": nonzero} | dict(zip(names, sums[:, nonzero], strict=True))

    names = ("holders", "parts", "tokens")
    schema = ", ".join(f"{name} long" for name in ("number", *names))
    by_slice = map_slices(parts.select("topic", "ids"), count_batch, schema, by="ids")
    sums = (
        by_slice.groupBy("number")
        .agg(*(F.sum(name).alias(name) for name in names))
        .toArrow()
    )
    counts = {name: np.zeros(n_terms, np.int64) for name in names}
    for name, values in counts.items():
        values[sums["number"].to_numpy()] = sums[name].to_numpy()
    return counts


def _assign_shards(
    parts: DataFrame, statistics: CorpusStatistics, settings: PackingSettings
) -> DataFrame:
    """Order parts close to their nearest neighbours and partition them into balanced shards."""
    parts = parts.withColumn("node", F.xxhash64("doc_id", "start", "ids"))

    def build_shard_mapping() -> DataFrame:
        edges = find_nearest_neighbours(parts, statistics, settings.query_terms)
        nodes = parts.groupBy("node").agg(
            F.expr("min(topic) topic"), F.expr("sum(load) load")
        )
        offsets = assign_offsets_by_neighbour(materialize(nodes.join(edges, "node")))
        return offsets.selectExpr("node", f"place div {settings.shard_tokens} AS shard")

    with short_lived_shuffles(parts.sparkSession):
        shards = materialize_steps(parts.sparkSession, build_shard_mapping)
    return parts.join(shards, "node").select(
        "shard", "doc_id", "start", "doc_tokens", "ids"
    )


def _pack_shard(
    shard: pa.Table, statistics: CorpusStatistics, settings: PackingSettings
) -> pa.Table:
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    ids, lengths = ids_from_bytes(shard["ids"].combine_chunks(), len(statistics.idf))
    index = Bm25Index(ids, lengths, statistics)
    order = retrieval_order(
        index, lengths, settings.sequence_tokens, settings.query_terms
    )
    bounds = sizes_to_offsets(lengths[order])
    split_points = np.union1d(
        bounds, np.arange(0, bounds[-1], settings.sequence_tokens)
    )
    positions = np.searchsorted(bounds, split_points[:-1], side="right") - 1
    rows = order[positions]
    sequences, offsets = np.divmod(split_points[:-1], settings.sequence_tokens)
    packed_ids = ids[concat_ranges(sizes_to_offsets(lengths)[order], lengths[order])]
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(rows),
            "start": shard["start"].to_numpy()[rows]
            + split_points[:-1]
            - bounds[positions],
            "length": np.diff(split_points),
            "doc_tokens": shard["doc_tokens"].take(rows),
            "sequence_id": (shard["shard"][0].as_py() << 32) + sequences,
            "offset": offsets,
            "ids": ids_to_bytes(packed_ids.astype("<u4"), np.diff(split_points)),
        }
    )
