"""Tests for each stage of the corpus pipeline. The credential used here is fake."""

from collections import Counter

import pytest

import corpus_pipeline
from starloom.llm.__main__ import main
from starloom.llm.corpus import DOCUMENT_COLUMNS
from starloom.session import stage
from tests.compare import assert_same_rows, collect_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_edge_case_documents, prose

FAKE_SECRET_KEY = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
CLEAN_DOCS = [
    (n, prose(n, 100, language), language)
    for n, language in enumerate(["aa"] * 90 + ["bb"] * 30)
]
INJECTED_DOCS = [
    (200, CLEAN_DOCS[0][1], "aa"),
    (201, f"{CLEAN_DOCS[1][1]} tari", "aa"),
    (202, "404 -- 500", "aa"),
    (203, f"{prose(203)} token={FAKE_SECRET_KEY}", None),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("corpus")
    docs_df = documents(spark, CLEAN_DOCS + INJECTED_DOCS)
    docs_df.write.parquet(f"{directory}/documents.parquet")
    docs_df.filter("doc_id % 2 = 0").selectExpr("doc_id", "1 AS quality").write.parquet(
        f"{directory}/labels.parquet"
    )
    return str(directory)


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir):
    docs_df = documents(spark, CLEAN_DOCS + INJECTED_DOCS)
    outputs = {}
    for name, apply in corpus_pipeline.PIPELINE_STAGES:
        docs_df = stage(apply(spark, docs_df, corpus_dir))
        outputs[name] = collect_rows(docs_df)
    id_counts = {
        name: Counter(row[0] for row in rows) for name, rows in outputs.items()
    }

    assert id_counts["language_id"] == Counter([*range(120), 200, 201, 203])
    assert (
        id_counts["near_duplicates"]
        == id_counts["secret_scan"]
        == Counter([*range(120), 203])
    )
    masked = f"{prose(203)} token=[SECRET]"
    assert set(outputs["secret_scan"]) - set(outputs["near_duplicates"]) == {
        (203, masked, "aa", "web", len(masked))
    }
    assert set(outputs["mixing"]) < set(outputs["secret_scan"])
    assert Counter(row[2] for row in outputs["mixing"]) == pytest.approx(
        {"aa": 60, "bb": 60}, abs=12
    )
    assert id_counts["packing"] == id_counts["mixing"]
    assert_same_rows(
        [row[:5] for row in collect_rows(corpus_pipeline.run(spark, corpus_dir))],
        [r[:5] for r in outputs[name]],
    )


@pytest.mark.parametrize(
    ("name", "apply"),
    corpus_pipeline.PIPELINE_STAGES,
    ids=[name for name, _ in corpus_pipeline.PIPELINE_STAGES],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name, apply):
    result_df = stage(apply(spark, make_edge_case_documents(spark), corpus_dir))
    if name == "packing":
        assert result_df.filter("piece = 0").count() == len(EDGE_CASE_ROWS)
    else:
        assert result_df.dtypes == documents(spark, []).select(*DOCUMENT_COLUMNS).dtypes
        assert set(collect_rows(result_df.select("doc_id", "text"))) <= {
            row[:2] for row in EDGE_CASE_ROWS
        }
        assert (
            name == "mixing"
            or result_df.count()
            == {"language_id": 8, "near_duplicates": 12, "secret_scan": 13}[name]
        )
    assert apply(spark, documents(spark, []), corpus_dir).isEmpty()


def test_keeps_all_documents_when_no_language_labels_exist(spark, corpus_dir):
    docs_df = documents(spark, [(1, "tari", None)])
    assert_same_rows(
        corpus_pipeline.keep_identified(spark, docs_df, corpus_dir),
        collect_rows(docs_df),
    )


@pytest.mark.parametrize("job", ["document_trees", "secret_report"])
def test_cli_job_writes_output_and_leaves_no_scratch_files(
    spark, corpus_dir, tmp_path, new_scratch, job
):
    main([job, "--source", corpus_dir, "--output", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(
        CLEAN_DOCS + INJECTED_DOCS
    )
    assert new_scratch() == []
