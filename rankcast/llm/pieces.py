"""Encode documents with a SentencePiece vocabulary using streaming Viterbi, and decode them.

The SentencePiece library is used only to load the model and normalise text. For unigram models, the
ids match the library's output. BPE models store ranks instead of probabilities, so segmentation
prefers the fewest pieces, then the most frequent. The result decodes to the same text as standard
BPE merging and uses no more pieces, but the ids may differ.
"""

import math
import re
from functools import lru_cache, partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from sentencepiece import SentencePieceProcessor

from rankcast.llm.arrays import to_list_array
from rankcast.llm.batches import map_slices, value_sizes, apply_sliced_udf
from rankcast.llm.tables import select_texts
from rankcast.llm.viterbi import StreamingViterbi
from rankcast.llm.words import WordCache, Words

# SentencePiece's space marker, unknown-piece text, and unknown penalty relative to the lowest score.
_SPACE = "▁"
_UNKNOWN = " ⁇ "
_UNKNOWN_PENALTY = 10.0


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each document in full, returning ``doc_id``, ``ids``, ``n_pieces`` and ``lossless``.

    Returns one row per input row with a non-null id. Null and empty texts yield no pieces.
    ``lossless`` is true if the ids decode to the original text. Loss comes only from the model's
    normalisation, which treats a literal ``▁`` as a space, or from unknown characters when
    the model has no byte fallback.
    """
    encode = partial(_encode, model=Path(model_path).read_bytes())
    schema = "doc_id long, ids array<int>, n_pieces long, lossless boolean"
    return map_slices(select_texts(docs), encode, schema)


def decode_ids(ids: Column | str, model_path: str) -> Column:
    """Decode a column of token id arrays to text, preserving nulls.

    Control ids are dropped, null and unknown ids become ``⁇``, and invalid UTF-8 bytes
    become U+FFFD.
    """
    return apply_sliced_udf(
        partial(_decode, model=Path(model_path).read_bytes()), ids, "string"
    )


class PieceCodec:
    """Encoder and decoder for a serialised SentencePiece model."""

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        self._byte_ids, pieces, piece_bytes = {}, [], []
        for piece_id in range(processor.vocab_size()):
            text = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                piece_bytes.append(bytes.fromhex(text[3:5]))
                self._byte_ids[piece_bytes[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                piece_bytes.append(_UNKNOWN.encode() * processor.is_unknown(piece_id))
            else:
                piece_bytes.append(text.replace(_SPACE, " ").encode())
                if not processor.is_unused(piece_id):
                    pieces.append((text, piece_id, processor.get_score(piece_id)))
        self.pieces = _to_additive_scores(pieces)
        min_score = min(score for _, _, score in self.pieces)
        self.viterbi = StreamingViterbi(
            self.pieces, self._fallback, min_score - _UNKNOWN_PENALTY
        )
        self._spellings = pa.array(piece_bytes, pa.binary())
        self._prefix = " " * processor.normalize("a").startswith(_SPACE)
        # Words can be segmented independently unless a piece spans a word boundary.
        self._by_word = " " not in processor.normalize("a b") and not any(
            re.search(f"[^{_SPACE}]{_SPACE}", text) for text, _, _ in pieces
        )
        self._cache = WordCache(partial(map, self._segment))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Texts must be non-null."""
        normalized = map(self._model.normalize, texts.to_pylist())
        if not self._by_word:
            return pa.array(map(self._segment, normalized), pa.list_(pa.int32()))
        spaced = [
            t.replace(_SPACE, f" {_SPACE}").replace(f"{_SPACE} ", _SPACE)
            for t in normalized
        ]
        return self._cache.ids_of(
            Words.of_lists(pc.split_pattern(pa.array(spaced, "string"), " "))
        )

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._spellings)), ids, self._model.unk_id()
        )
        joined = pc.binary_join(
            to_list_array(self._spellings.take(ids), value_sizes(lists)), b""
        )
        texts = [
            raw.decode(errors="replace").removeprefix(self._prefix)
            for raw in joined.tolist()
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(lists.is_null()))

    def _segment(self, text: str) -> list[int]:
        ids = self.viterbi.encode(text)
        if self._byte_ids:
            return list(ids)
        # Collapse consecutive unknown characters into a single unknown piece.
        unk_id = self._model.unk_id()
        return [
            token
            for key, run in groupby(ids)
            for token in ([key] if key == unk_id else run)
        ]

    def _fallback(self, character: str) -> list[int]:
        if not self._byte_ids:
            return [self._model.unk_id()]
        return [self._byte_ids[byte] for byte in character.encode()]


def _to_additive_scores(
    pieces: list[tuple[str, int, float]],
) -> list[tuple[str, int, float]]:
    """Return pieces with additive scores, treating all-integer scores as BPE ranks."""
    if not all(score.is_integer() for _, _, score in pieces):
        return pieces
    ranked = enumerate(pieces, 1)
    return [
        (text, piece_id, -1 - math.log(rank) / 1000)
        for rank, (text, piece_id, _) in ranked
    ]


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> PieceCodec:
    """Return a cached codec so that all tasks in a Python worker share its word cache."""
    return PieceCodec(model)


def _encode(batch: pa.RecordBatch, model: bytes) -> dict:
    ids = _get_codec(model).encode(batch["text"])
    lossless = pc.equal(_get_codec(model).decode(ids), batch["text"])
    return {
        "doc_id": batch["doc_id"],
        "ids": ids,
        "n_pieces": value_sizes(ids),
        "lossless": lossless,
    }


def _decode(lists: pa.ListArray, model: bytes) -> pa.Array:
    return _get_codec(model).decode(lists)
