"""The email address in these test documents is synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from casemart.llm import queries
from casemart.llm.bpe import load_tokenizer
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support import (
    list_data_files,
    inject_task_failure,
    sort_rows,
    collect_sorted_rows,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_docs = {doc_id: generate_text(doc_id, 80) for doc_id in range(30)}
    dirty_docs = {
        100: "too short",
        101: generate_text(101, 80).replace(" ", "### "),
        102: clean_docs[3].upper().lower().replace(" ", "\n"),
        103: f"{generate_text(103, 80)} {generate_text(500, 20)}",
        104: f"{generate_text(104, 80)} jo@example.org {generate_text(105, 5)}",
    }
    source_dir = write_corpus(
        tmp_path,
        documents=(clean_docs | dirty_docs).items(),
        labels=[(doc_id, 1, 0) for doc_id in range(15)],
        benchmark=[(1, generate_text(500, 20))],
    )
    rows = corpus_pipeline.run(spark, source_dir).collect()
    texts = (
        load_tokenizer()
        .decode(pa.array([row.token_ids for row in rows]))
        .cast("string")
    )
    redacted_docs = {104: dirty_docs[104].replace("jo@example.org", "[EMAIL]")}
    assert (
        dict(zip((row.doc_id for row in rows), texts.to_pylist()))
        == clean_docs | redacted_docs
    )
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    source_dir = write_corpus(
        tmp_path, documents=[(doc_id, generate_text(doc_id)) for doc_id in range(9)]
    )
    output_dir = tmp_path / "out"

    def run_pipeline(second_stage):
        stages = [
            ("even", lambda _, df, __: df.filter("doc_id % 2 = 0")),
            ("low", second_stage),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.prepare_corpus(
            spark, source_dir, str(output_dir)
        ).collect()

    with pytest.raises(Exception, match="lost"):
        run_pipeline(lambda _, df, __: inject_task_failure(df))
    first_stage_files = list_data_files(output_dir / "even")

    report = run_pipeline(lambda _, df, __: df.filter("doc_id < 5"))
    assert [(row.stage, row.documents) for row in report] == [("even", 5), ("low", 3)]
    assert collect_sorted_rows(spark.read.parquet(report[1].folder), "doc_id") == [
        (0,),
        (2,),
        (4,),
    ]
    assert list_data_files(output_dir / "even") == first_stage_files
    assert run_pipeline(lambda _, df, __: inject_task_failure(df)) == report


ALL_IDS = [doc_id for doc_id, _ in edge_case_documents()]
RETAINED_IDS = {
    "quality_rules": [None, None, -8, 6, 6, 7, 7, 10],
    "simhash_near_dedup": [None, -8, 1, 4, 5, 6, 7, 7, 10, 11, 12],
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, stage
):
    docs_df = documents(spark, edge_case_documents()).withColumn(
        "n_chars", lit(None).cast("long")
    )
    result_df = stage(spark, docs_df, write_corpus(tmp_path))
    rows = result_df.collect()
    assert sort_rows([row.doc_id] for row in rows) == sort_rows(
        zip(RETAINED_IDS.get(name, ALL_IDS))
    )
    assert_other_columns_preserved(rows, "token_ids")
    if stage is not corpus_pipeline.tokenise:
        assert result_df.dtypes == docs_df.dtypes


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.url_verdicts,
    ],
)
def test_empty_tables_produce_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
