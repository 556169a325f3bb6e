"""Tests for streaming Viterbi tokenization: optimality, SentencePiece parity and round trips."""

import random
import struct
from itertools import cycle, islice
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rankcast.llm import queries
from rankcast.llm.pieces import PieceCodec, decode_ids, encode_documents
from rankcast.llm.tokens import tokenizer_file
from rankcast.llm.viterbi import StreamingViterbi
from rankcast.llm.words import WordCache, Words
from rankcast.sources.tables import create_local_df
from tests.helpers import assert_rows_equal, read_records
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df

FALLBACK_SCORE = -50


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_file(queries.PIECE_MODEL)


def build_viterbi(scores):
    return StreamingViterbi(
        [(text, text, score) for text, score in scores.items()], list, FALLBACK_SCORE
    )


def enumerate_segmentations(text, scores):
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if end == 1 or text[:end] in scores:
            yield from (
                [text[:end], *rest]
                for rest in enumerate_segmentations(text[end:], scores)
            )


def build_unigram_model(scores):
    """Serialize a minimal SentencePiece model proto: ``<unk>`` followed by the scored pieces."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in scores.items()),
    ]
    return b"".join(pieces) + encode_field(3, encode_field(1, b"identity"))


@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=4), st.integers(-20, -1), max_size=25
    ),
    st.text("abcd", max_size=11),
)
def test_segmentation_is_optimal(scores, text):
    def sum_scores(segmentation):
        return sum(scores.get(piece, FALLBACK_SCORE) for piece in segmentation)

    pieces = list(build_viterbi(scores).encode(text))
    assert "".join(pieces) == text and sum_scores(pieces) == max(
        map(sum_scores, enumerate_segmentations(text, scores))
    )


def test_emits_ids_incrementally_for_unbounded_input():
    consumed = []
    stream = (consumed.append(character) or character for character in cycle("abcab"))
    pieces = build_viterbi(
        {"a": -3, "b": -3, "c": -3, "ab": -4, "bc": -2, "cab": -9}
    ).encode(stream)
    emitted_chars = 0
    for piece in islice(pieces, 1_000):
        emitted_chars += len(piece)
        assert len(consumed) - emitted_chars <= 6


def test_emits_nothing_until_paths_converge():
    viterbi = build_viterbi({"x": -1, "xa": -1, "aa": -1, "ab": -1})
    assert next(viterbi.encode("x" + "a" * 50_000 + "b")) == "xa"
    assert next(viterbi.encode("x" + "a" * 50_001 + "b")) == "x"


@pytest.mark.parametrize("across_words", [{}, {"a▁b": -0.5}])
def test_unigram_ids_match_sentencepiece(across_words):
    rng = random.Random(9)
    texts = ["".join(rng.choices("aabbc é?", k=n)) for n in range(200)]
    pieces = {"".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(40)}
    pieces = sorted({"▁", *pieces, *(f"▁{piece}" for piece in sorted(pieces)[::2])})
    model = build_unigram_model(
        {p: -rng.randint(65, 640) / 64 for p in pieces} | across_words
    )
    processor = SentencePieceProcessor(model_proto=model)
    codec = PieceCodec(model)
    assert codec.encode(pa.array(texts)).to_pylist() == processor.encode(texts)


def test_edge_case_texts_round_trip(spark, model_path):
    docs_df = create_documents_df(spark, EDGE_CASE_TEXTS)
    encoded_df = encode_documents(docs_df.union(docs_df), model_path)
    rows = encoded_df.withColumn("text", decode_ids("ids", model_path)).collect()
    processor = SentencePieceProcessor(model_file=model_path)
    viterbi = PieceCodec(Path(model_path).read_bytes()).viterbi
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        assert (
            row.text == processor.decode(row.ids) == (EDGE_CASE_TEXTS[row.doc_id] or "")
        )
        assert row.lossless and row.n_pieces == len(row.ids)
        assert row.ids == list(viterbi.encode(processor.normalize(row.text)))


def test_handles_edge_case_ids_lossy_encoding_and_empty_input(spark, model_path):
    cases = [(None, None), ([], ""), ([1, 2], ""), ([258], "\ufffd")]
    cases.append(([-1, None, 10**6], "⁇  ⁇  ⁇ "))
    cases_df = create_local_df(spark, cases, "ids array<int>, expected string")
    decoded = cases_df.select(decode_ids("ids", model_path)).collect()
    assert [text for (text,) in decoded] == [text for _, text in cases]
    docs_df = create_documents_df(spark, {1: "a▁b", None: "a"})
    assert_rows_equal(
        encode_documents(docs_df, model_path).select("doc_id", "lossless"), [(1, False)]
    )
    assert encode_documents(docs_df.limit(0), model_path).collect() == []


def test_cache_returns_correct_ids_after_eviction():
    cache = WordCache(
        lambda words: [[n] * (n % 3) for n in map(int, words)], max_bytes=300
    )
    for start in range(0, 200, 7):
        numbers = [*range(start, start + 20), 1, 2]
        words = Words.between_spaces(pa.array([" ".join(map(str, numbers)), None]))
        assert cache.ids_of(words).to_pylist() == [
            [n for n in numbers for _ in range(n % 3)],
            [],
        ]


def test_query_is_lossless_and_uses_no_more_tokens_than_bpe(spark, sample, model_path):
    texts = {row["doc_id"]: row["text"] for row in read_records(sample, "documents")}
    rows = queries.piece_ids(spark, sample).collect()
    processor = SentencePieceProcessor(model_path)
    assert {row.doc_id: processor.decode(row.ids) for row in rows} == texts
    assert sum(row.n_pieces for row in rows) <= sum(
        map(len, processor.encode(list(texts.values())))
    )
