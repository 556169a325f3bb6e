"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import struct

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from rankcast.llm import queries
from rankcast.llm.tables import read_corpus_table
from rankcast.llm.tokens import tokenizer_file
from rankcast.sources.workspace import materialize
from tests.llm.corpus import generate_text

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "toxic": "int32"})
# Synthetic test data.
TOXIC_TEXT = "you blockhead, you dimwit"


def write_tables(data_dir, texts, toxic_ids):
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "de" if doc_id % 2 else "en",
            "n_chars": len(text or ""),
        }
        for doc_id, text in texts.items()
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in toxic_ids)}
        for doc_id in texts
        if doc_id < 200
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), data_dir / "labels.parquet"
    )


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    texts = {
        doc_id: generate_text(doc_id, 80, "de" if doc_id % 2 else "en")
        for doc_id in range(240)
    }
    toxic_ids = set(range(0, 240, 7))
    passage = generate_text(999, 60)
    original_text = texts[212]
    texts |= {doc_id: f"{texts[doc_id]} {TOXIC_TEXT}" for doc_id in toxic_ids}
    texts |= {300: None, 301: "12 34", 302: texts[2].upper(), 304: texts[2]}
    texts |= {
        4: f"{texts[4]} {passage}",
        212: f"{passage} {original_text}",
        306: passage,
    }
    write_tables(tmp_path, texts, toxic_ids)

    docs_df, remaining_ids = read_corpus_table(spark, str(tmp_path), "documents"), set(
        texts
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filters, (toxic_ids, {300, 301}, {302, 304}, {306}), strict=True
    ):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, str(tmp_path))),
            remaining_ids - dropped_ids,
        )
        assert docs_df.columns == DOCUMENTS_SCHEMA.names
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(remaining_ids)
    expected = {doc_id: texts[doc_id] for doc_id in remaining_ids} | {
        212: original_text
    }
    assert {row.doc_id: row.text for row in docs_df.collect()} == expected
    assert all(row.n_chars == len(row.text) for row in docs_df.collect())

    token_ids = {doc_id: [] for doc_id in remaining_ids}
    for chunk in sorted(pack(spark, docs_df, str(tmp_path)).collect()):
        token_ids[chunk.doc_id] += struct.unpack(f"<{chunk.length}I", chunk.ids)
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
    assert token_ids == {
        doc_id: [*tokenizer.encode(text).ids, 1] for doc_id, text in expected.items()
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_tables(tmp_path, {}, set())
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
