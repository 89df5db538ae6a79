"""Test that each pipeline stage removes only the content it targets. All documents are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfcast.scratch import materialize
from tests.llm.support import DOCUMENT_SCHEMA, create_test_df, generate_text


def junk(text):
    return text.replace(" ", "### ")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    doc_ids = range(120)
    transforms = (str, str, junk, "{} you dolt".format)
    texts = [
        transforms[i % 4](generate_text(i, 60).replace(" ra", "\nra")) for i in doc_ids
    ]
    labels = {
        "quality": [int(i % 4 != 2) for i in doc_ids],
        "toxic": [int(i % 4 == 3) for i in doc_ids],
    }
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts}), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": doc_ids, **labels}), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(spark, folder, library_tokenizer):
    passage = generate_text(200, 60)
    essay = generate_text(201, 2000)
    texts = {
        1: f"{passage}\n{generate_text(202, 30)}",
        2: f"{generate_text(203, 80)} you dolt",
        3: junk(generate_text(204, 80)),
        4: passage,
        5: f"{generate_text(205, 30)}\n{passage}",
        6: essay,
        7: f"{essay} vo",
    }
    rows = [(i, text, len(text)) for i, text in texts.items()]
    schema = DOCUMENT_SCHEMA.append(pa.field("n_chars", pa.int64()))
    docs = create_test_df(spark, [*rows, rows[0], (8, None, None)], schema)
    expected_dtypes = docs.dtypes
    remaining_ids = set(texts)
    for (_, stage), dropped_id in zip(corpus_pipeline.STAGES, (2, 3, 4, 7)):
        docs = materialize(stage(spark, docs, folder), "stage")
        remaining_ids.remove(dropped_id)
        retained_rows = docs.filter("doc_id < 8").collect()
        assert {
            row.doc_id for row in retained_rows
        } == remaining_ids and docs.dtypes == expected_dtypes
        assert all(row.n_chars == len(row.text) for row in retained_rows)

    packed = (
        corpus_pipeline.pack_sequences(spark, docs, folder).orderBy("piece").collect()
    )
    for doc_id, text in {1: texts[1], 5: generate_text(205, 30), 6: essay}.items():
        token_ids = [
            token for chunk in packed if chunk.doc_id == doc_id for token in chunk.ids
        ]
        assert token_ids == [*library_tokenizer.encode(text).ids, 2]


def test_empty_tables_produce_no_sequences(spark, folder, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{folder}/{name}")[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
