"""Test that each corpus pipeline stage removes exactly the expected documents."""

import pytest

import corpus_pipeline
from tests.helpers import make_df, collect_sorted
from tests.llm.corpora import BLANK_TEXTS, documents, replace_words, generate_text

BENCHMARK_ITEM = generate_text(-1, 30)
# Synthetic toxic content.
TOXIC_DOCS = [
    (i, f"{generate_text(i, 50)} stupid idiot, worthless moron", "en", "a")
    for i in range(200, 220)
]
DUPLICATE_DOCS = [
    (300, generate_text(1, 80)),
    (301, replace_words(generate_text(2, 80), {40})),
    (3, generate_text(3, 80), "en", "b"),
]
CONTAMINATED_DOCS = [
    (400, f"{generate_text(400, 40)} {BENCHMARK_ITEM} {generate_text(401, 40)}")
]
CLEAN_DOCS = [(i, generate_text(i, 80), "en", "ab"[i % 2]) for i in range(150)]
EDGE_CASE_DOCS = [
    (None, generate_text(500, 80)),
    (501, generate_text(501, 20_000)),
    *enumerate(BLANK_TEXTS, 502),
]


def write_tables(spark, data_dir, rows):
    labels = [(doc_id, int(200 <= doc_id < 300)) for doc_id in range(0, 220, 2)]
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, [(0, BENCHMARK_ITEM)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture
def inputs(monkeypatch):
    """Record the input rows of each pipeline stage."""
    stage_inputs = {}

    def wrap_stage(name, stage):
        def run(spark, docs, data_dir):
            stage_inputs[name] = collect_sorted(docs)
            return stage(spark, docs, data_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [wrap_stage(*s) for s in corpus_pipeline.STAGES]
    )
    return stage_inputs


def test_each_stage_produces_expected_rows(spark, tmp_path, inputs):
    data_dir = write_tables(
        spark,
        tmp_path,
        TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + CLEAN_DOCS + EDGE_CASE_DOCS,
    )
    result = corpus_pipeline.run(spark, data_dir)
    assert inputs["near_duplicates"] == collect_sorted(
        documents(
            spark, DUPLICATE_DOCS + CONTAMINATED_DOCS + CLEAN_DOCS + EDGE_CASE_DOCS
        )
    )
    assert inputs["decontamination"] == collect_sorted(
        documents(spark, CONTAMINATED_DOCS + CLEAN_DOCS + EDGE_CASE_DOCS)
    )
    assert inputs["mixing"] == collect_sorted(
        documents(spark, CLEAN_DOCS + EDGE_CASE_DOCS)
    )
    assert set(inputs["sharding"]) < set(inputs["mixing"])
    assert collect_sorted(result, "doc_id", "text") == [
        row[:2] for row in inputs["sharding"]
    ]
    assert {shard for (shard,) in collect_sorted(result, "shard")} == set(range(24))


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
