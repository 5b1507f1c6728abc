"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from casemart.catalog import find_jobs
from casemart.cli import build_parser, main
from tests.support import at, collect_sorted_rows, write_source_tables


def test_every_job_has_help_page(capsys):
    parser = build_parser()
    for name in find_jobs():
        assert name in parser.format_help()
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--source-dir" in capsys.readouterr().out


def test_readme_lists_all_jobs_except_views():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    jobs = {
        name for name, job in find_jobs().items() if ".views." not in job.__module__
    }
    assert {name for name in jobs if f"| `{name}` |" not in readme} == set()


def test_daily_load_requires_run_date(capsys):
    with pytest.raises(SystemExit):
        main(["daily_load", "--source-dir=anywhere"])
    assert "required: --run-date" in capsys.readouterr().err


def test_staged_day_can_be_loaded_into_another_warehouse(spark, tmp_path, capsys):
    complaint = {"id": "a1", "updated_at": at("2025-01-02 08:00")}
    source_dir = write_source_tables(tmp_path, complaints=[complaint])
    staging_arg = f"--staging-dir={tmp_path}/staging"
    main(
        [
            "dim_complaints",
            f"--source-dir={source_dir}",
            "--run-date=2025-01-02",
            staging_arg,
        ]
    )
    assert "C-a1" in capsys.readouterr().out

    main(
        [
            "load_staged",
            staging_arg,
            f"--warehouse-dir={tmp_path}/copy",
            "--day=2025-01-02",
        ]
    )
    stored_df = spark.read.parquet(f"{tmp_path}/copy/dim_tables/dim_complaints")
    assert collect_sorted_rows(stored_df, "id") == [("C-a1",)]
    with pytest.raises(SystemExit, match="Nothing is staged"):
        main(
            [
                "load_staged",
                staging_arg,
                f"--warehouse-dir={tmp_path}/copy",
                "--day=2025-01-03",
            ]
        )


def test_job_uses_specified_model_and_saves_result(spark, tmp_path):
    source_dir = write_source_tables(
        tmp_path, complaints=[{"id": "a", "description": "a hole"}]
    )
    model_arg = "--model=casemart.replies.models:echo_model"
    main(
        [
            "generated_texts",
            f"--source-dir={source_dir}",
            model_arg,
            f"--save={tmp_path}/saved",
        ]
    )
    assert "a hole" in spark.read.parquet(f"{tmp_path}/saved").first().reply
