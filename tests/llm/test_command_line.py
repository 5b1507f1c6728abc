from casemart.cli import main
from casemart.llm.__main__ import JOBS
from tests.llm.corpus import write_corpus
from tests.support import collect_sorted_rows


def test_save_option_writes_job_output(spark, tmp_path):
    source_dir = write_corpus(tmp_path, documents=[(1, "Hello world")])
    main(
        ["token_round_trip", f"--source-dir={source_dir}", f"--save={tmp_path}/saved"],
        JOBS,
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/saved"), "doc_id", "n_tokens"
    ) == [(1, 2)]
