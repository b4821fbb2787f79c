"""End-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from kinmart.llm.frames import saved
from kinmart.operators.rows import literal_table
from tests.llm.support import random_text, add_colliding_columns
from tests.support import collect_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = random_text(99, 15)


@pytest.fixture
def folder(spark, tmp_path):
    literal_table(spark, "item_id long, text string", [(1, QUESTION)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, folder):
    texts = {
        1: random_text(1, 200),
        2: None,
        3: "12 34",
        4: random_text(1, 200),
        5: f"{random_text(1, 200)}\n{random_text(5, 80)}",
    }
    texts |= {
        6: f"{random_text(1, 200)} more",
        7: f"{random_text(7, 50)} {QUESTION}",
        8: random_text(8, 50_000),
        None: random_text(9, 30),
    }
    texts[9] = f"{random_text(1, 200)}\n{random_text(10, 20)}"
    rows = [
        (doc_id, text, None if doc_id == 8 else "xx", None, None)
        for doc_id, text in texts.items()
    ]
    docs = add_colliding_columns(
        literal_table(spark, SCHEMA, [*rows, rows[0]]), "score", "ids"
    )
    columns, doc_ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, folder))
        assert docs.columns == columns
        doc_ids_by_stage.append(
            sorted(doc_id or 0 for (doc_id,) in collect_rows(docs.select("doc_id")))
        )
    assert doc_ids_by_stage == [
        [0, 1, 1, 4, 5, 6, 7, 8, 9],
        [0, 1, 1, 5, 6, 7, 8],
        [0, 1, 5, 7, 8],
        [0, 1, 5, 8],
    ]
    assert collect_rows(docs.where("doc_id = 5").select("text", "n_chars")) == [
        (random_text(5, 80), len(random_text(5, 80)))
    ]
    encoded = collect_rows(corpus_pipeline.encode(spark, docs, folder))
    assert len(encoded) == 4 and all(
        count == len(ids) and lossless for _, count, ids, _, _, lossless in encoded
    )


def test_handles_empty_input(spark, folder):
    literal_table(spark, SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert collect_rows(corpus_pipeline.run(spark, folder)) == []


def test_keeps_most_documents(spark, tiny):
    total = spark.read.parquet(f"{tiny}/documents.parquet").count()
    assert 0.75 * total < corpus_pipeline.run(spark, tiny).count() < total
