"""Tests for the corpus pipeline: stage chaining and resuming a run."""

import shutil
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_labels_df,
    generate_text,
    tokenizer,
)

# The benchmark item, low-quality documents and email address are synthetic test data.
BENCHMARK_ITEM = generate_text(500, 30)
CLEAN_DOCS = {n: generate_text(n, 200) for n in range(100, 160)}
LOW_QUALITY_DOCS = {
    n: generate_text(n, 200).upper().replace(" ", "!! ") for n in range(200, 230)
}
INJECTED_DOCS = {
    300: CLEAN_DOCS[100],
    301: CLEAN_DOCS[101].replace(" ", "  "),
    302: f"{generate_text(302, 90)} {BENCHMARK_ITEM} {generate_text(303, 90)}",
    303: f"{generate_text(304, 90)} someone@example.org {generate_text(305, 90)}",
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("corpus")
    docs = make_documents_df(
        spark, [*(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()]
    )
    docs = docs.selectExpr(
        "doc_id", "text", "'en' AS lang", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(f"{input_dir}/documents.parquet")
    labels = make_labels_df(
        spark,
        [(n, int(n in CLEAN_DOCS)) for n in CLEAN_DOCS | LOW_QUALITY_DOCS if n % 3],
    )
    labels.write.parquet(f"{input_dir}/labels.parquet")
    benchmark = spark.createDataFrame(
        [(1, BENCHMARK_ITEM), (2, None)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_run_packs_only_clean_documents_and_resumes(spark, tables, out_dir):
    tokens_by_doc = {}
    for segment in (
        corpus_pipeline.run(spark, tables, out_dir).orderBy("start").collect()
    ):
        tokens_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.token_ids, "<u4").tolist()
        )
    masked = INJECTED_DOCS[303].replace("someone@example.org", "[EMAIL]")
    assert {
        doc_id: tokenizer().decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == CLEAN_DOCS | {303: masked}
    assert (
        spark.read.parquet(f"{out_dir}/pii").filter("n_chars != length(text)").isEmpty()
    )

    output_paths = sorted(Path(out_dir).rglob("*"))
    corpus_pipeline.run(spark, tables, out_dir)
    assert sorted(Path(out_dir).rglob("*")) == output_paths


def test_rerun_includes_newly_added_documents(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    input_dir = shutil.copytree(tables, f"{tmp_path}/in")
    out_dir = f"{tmp_path}/out"
    initial_ids = {
        segment.doc_id
        for segment in corpus_pipeline.run(spark, input_dir, out_dir).collect()
    }
    new_docs = make_documents_df(spark, [(400, generate_text(400, 200))]).select(
        "doc_id", "text"
    )
    new_docs.write.mode("append").parquet(f"{input_dir}/documents.parquet")
    first_segments = (
        corpus_pipeline.run(spark, input_dir, out_dir).filter("start = 0").collect()
    )
    assert sorted(segment.doc_id for segment in first_segments) == sorted(
        [*initial_ids, 400]
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_schema_and_values_of_edge_case_rows(spark, tables, name, rows):
    docs = make_documents_df(
        spark, rows, lang=[None] * len(rows), n_chars=[None] * len(rows)
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, tables)
    output_counts = Counter(result.collect())
    input_counts = Counter(docs.collect())
    assert result.dtypes == docs.dtypes and output_counts <= input_counts
    assert (input_counts - output_counts).total() == (
        4 if rows and name == "simhash_near_dedup" else 0
    )
