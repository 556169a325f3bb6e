"""Find each document's BM25 nearest neighbour and order the corpus to keep neighbours close.

The search is exact: query blocks are cross-joined with postings blocks. Memory per task is bounded,
but total work is quadratic in corpus size. Postings are searched in random waves, each about four
times larger than the last, and tasks emit only matches that improve on earlier waves. Each query
therefore shuffles only a few rows per wave, regardless of how many tasks process it.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.llm.arrays import sizes_to_offsets
from rankcast.llm.batches import SLICE_SIZE, map_slices, split_batch
from rankcast.llm.bm25 import Bm25Index, CorpusStatistics
from rankcast.llm.matching import BestMatches
from rankcast.llm.tokens import id_dtype, ids_from_bytes
from rankcast.operators.ordered import with_running_total
from rankcast.sources.workspace import materialize, scratch_path

# Bytes of input token ids per postings block, and of terms per query block. Blocks are large
# because both are transferred again for every pair in the cross join.
_POSTED_BYTES, _ASKED_BYTES = 12 << 20, 3 << 20
# Maximum documents per dense term-document matrix built from the postings.
_DOCS_PER_TABLE = 1024
# Assigns 3/4 of the blocks to wave 0, 3/4 of the remainder to wave 1, and so on.
_WAVE_EXPR = "int(16 - log(4, pmod(xxhash64(nodes), 1L << 32) + 1))"
# The smallest waves are merged into one, up to this many blocks.
_INITIAL_BLOCKS = 6
_MATCHES_SCHEMA = "node long, neighbour long, score double"


def find_nearest_neighbours(
    docs: DataFrame, statistics: CorpusStatistics, query_terms: int
) -> DataFrame:
    """Return the highest-scoring ``neighbour`` for each ``node``, given its packed token ``ids``.

    Ties go to the lowest node id. A node with no match is its own neighbour.
    """
    docs = docs.select("node", "ids")
    n_terms = len(statistics.idf)
    match_fields = [("node", "<i8"), ("neighbour", "<i8"), ("score", "<f8")]
    query_dtype = np.dtype(
        [*match_fields, ("terms", id_dtype(n_terms + 1), (query_terms,))]
    )
    index_fn = partial(_index_block, statistics=statistics, kind=query_dtype)
    concat_fn = partial(_concat_queries, kind=query_dtype)
    schema = "nodes array<long>, sizes binary, terms binary, weights binary, queries array<binary>"
    blocks = _materialize_by_wave(
        map_slices(docs, index_fn, schema, "ids", _POSTED_BYTES, gather=True)
    )
    queries = blocks.select(F.inline(F.arrays_zip("nodes", "queries"))).toDF(
        "node", "terms"
    )
    best = _best_match_per_node(
        queries.selectExpr("*", "node AS neighbour", "0D AS score")
    )
    for wave in _split_into_waves(blocks):
        query_blocks = map_slices(
            best, concat_fn, "queries binary", "terms", _ASKED_BYTES, gather=True
        )
        tiles = materialize(query_blocks).hint("shuffle_replicate_nl").crossJoin(wave)
        updates = tiles.mapInArrow(
            partial(_search_tiles, kind=query_dtype, n_terms=n_terms), _MATCHES_SCHEMA
        )
        best = materialize(
            _best_match_per_node(best.unionByName(updates, allowMissingColumns=True))
        )
    return best.select("node", "neighbour")


def assign_offsets_by_neighbour(nodes: DataFrame) -> DataFrame:
    """Return each node's start offset (``place``) when nodes of length ``load`` are concatenated.

    The ``neighbour`` edges form trees, which are sorted by their root's ``topic``. Each tree is
    laid out in post-order with the smallest subtree last, so a split separates few neighbours.
    """
    paths = materialize(_paths_to_roots(nodes).join(nodes, "node"))
    members = paths.selectExpr("node AS member", "load", "explode(path) AS node")
    subtree_weights = members.groupBy("node").agg(F.sum("load").alias("weight"))
    subtrees = paths.join(subtree_weights, "node").selectExpr(
        "node",
        "weight",
        "get(path, 1) AS parent",
        "if(size(path) = 1, topic, -weight) AS turn",
    )
    end_offsets = with_running_total(
        materialize(subtrees), ["parent"], ["turn", "node"], "weight", "end"
    )
    start_offset = F.expr("sum(end - if(node = member, load, weight)) AS place")
    path_offsets = members.join(
        materialize(end_offsets.select("node", "weight", "end")), "node"
    )
    return (
        path_offsets.groupBy("member")
        .agg(start_offset)
        .withColumnRenamed("member", "node")
    )


def _paths_to_roots(nodes: DataFrame) -> DataFrame:
    """Find each node's path to its root by pointer doubling.

    Every path ends in a cycle, whose lowest node id is used as the root.
    """
    paths = nodes.selectExpr("node", "array_distinct(array(node, neighbour)) AS path")
    while True:
        joined = materialize(
            paths.withColumn("last", F.element_at("path", -1))
            .join(paths.toDF("last", "onward"), "last")
            .selectExpr(
                "node",
                "array_union(path, onward) AS path",
                "size(path) AS n_before",
                "array_min(onward) AS root",
            )
        )
        if joined.filter("size(path) > n_before").isEmpty():
            return joined.selectExpr(
                "node", "slice(path, 1, int(array_position(path, root))) path"
            )
        paths = joined.select("node", "path")


def _index_block(
    batch: pa.RecordBatch, statistics: CorpusStatistics, kind: np.dtype
) -> dict:
    n_terms = len(statistics.idf)
    queries = []
    postings = {"sizes": [], "terms": [], "weights": []}
    for docs in split_batch(batch, "ids", SLICE_SIZE // 4):
        index = Bm25Index(*ids_from_bytes(docs["ids"], n_terms), statistics)
        for doc_idx, padded_query in enumerate(
            np.full(len(docs), n_terms, kind["terms"])
        ):
            terms = index.query(doc_idx, len(padded_query))
            padded_query[: len(terms)] = terms
            queries.append(padded_query.tobytes())
        postings["sizes"].append(index.sizes.astype("<u4"))
        postings["terms"].append(index.terms)
        postings["weights"].append(index.weights.astype("<f4"))
    block = {name: [b"".join(arrays)] for name, arrays in postings.items()}
    return block | {"nodes": [batch["node"].to_numpy()], "queries": [queries]}


def _materialize_by_wave(blocks: DataFrame) -> DataFrame:
    """Materialize blocks as Parquet partitioned by wave, so reads can use partition pruning."""
    blocks = blocks.withColumn("wave", F.expr(_WAVE_EXPR))
    path = scratch_path(blocks.sparkSession, "postings")
    blocks.write.partitionBy("wave").parquet(path)
    return blocks.sparkSession.read.schema(blocks.schema).parquet(path)


def _split_into_waves(blocks: DataFrame) -> list[DataFrame]:
    """Return a DataFrame of nodes and postings for each group of waves, smallest waves first."""
    groups, n_blocks = [], 0
    for wave, size in sorted(blocks.groupBy("wave").count().collect(), reverse=True):
        n_blocks += size
        if not groups or n_blocks > _INITIAL_BLOCKS:
            groups.append([])
        groups[-1].append(wave)
    return [
        blocks.filter(F.col("wave").isin(group)).drop("queries", "wave")
        for group in groups
    ]


def _best_match_per_node(matches: DataFrame) -> DataFrame:
    best_neighbour = F.expr("min(struct(-score, neighbour)).neighbour AS neighbour")
    max_exprs = (F.max(name).alias(name) for name in ("score", "terms"))
    return matches.groupBy("node").agg(best_neighbour, *max_exprs)


def _concat_queries(batch: pa.RecordBatch, kind: np.dtype) -> dict:
    queries = np.empty(len(batch), kind)
    for name in ("node", "neighbour", "score"):
        queries[name] = batch[name].to_numpy()
    queries["terms"] = np.frombuffer(
        b"".join(batch["terms"].to_pylist()), kind["terms"]
    )
    return {"queries": [queries.tobytes()]}


def _search_tiles(
    batches: Iterator[pa.RecordBatch], kind: np.dtype, n_terms: int
) -> Iterator[pa.RecordBatch]:
    """Yield the improved matches for each group of consecutive tiles that share a query block."""
    tiles = (tile for batch in batches for tile in batch.to_struct_array())
    for query_bytes, group in groupby(tiles, lambda tile: tile["queries"].as_py()):
        queries = np.frombuffer(query_bytes, kind)
        best = BestMatches(*(queries[name] for name in kind.names), n_terms)
        for tile in group:
            for postings in _postings_by_table(tile, n_terms):
                best.search(*postings)
        matches = {
            "node": best.askers,
            "neighbour": best.neighbours,
            "score": best.scores,
        }
        yield pa.record_batch(matches).filter(best.neighbours != queries["neighbour"])


def _postings_by_table(
    tile: pa.StructScalar, n_terms: int
) -> Iterator[tuple[np.ndarray, ...]]:
    nodes = tile["nodes"].values.to_numpy()
    dtypes = {"sizes": "<u4", "terms": id_dtype(n_terms), "weights": "<f4"}
    sizes, terms, weights = (
        np.frombuffer(tile[name].as_buffer(), dtypes[name]) for name in dtypes
    )
    offsets = sizes_to_offsets(sizes)
    n_tables = -(-len(nodes) // _DOCS_PER_TABLE)
    for start, end in pairwise(np.arange(n_tables + 1) * len(nodes) // n_tables):
        postings_slice = slice(offsets[start], offsets[end])
        yield nodes[start:end], sizes[start:end], terms[postings_slice], weights[
            postings_slice
        ]
