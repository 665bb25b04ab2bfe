"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from cardsift import cli
from cardsift.sources.tables import open_table


@pytest.fixture(autouse=True)
def use_the_tests_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda name, settings: spark)


def test_every_job_is_listed_in_help_and_readme(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    usage = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name
        for name in cli.discover_jobs()
        if name not in usage or f"`{name}`" not in readme
    ] == []


def test_passes_options_to_job_and_writes_result(spark, awkward_dir, tmp_path):
    path_args = ["--data", awkward_dir, "--output", str(tmp_path)]
    cli.main(["daily_review_queue", *path_args, "--per-day", "2", "--format", "csv"])
    queue_df = open_table(spark, f"{tmp_path}/results/daily_review_queue").read()
    assert {row.queue_position for row in queue_df.collect()} == {1, 2}


def test_run_without_model_warns_about_stub_labels(awkward_dir, caplog, capsys):
    cli.main(
        [
            "stream_classify_transactions",
            "--data",
            awkward_dir,
            "--files-per-batch",
            "1",
        ]
    )
    assert "stand-in" in caplog.text and "classification" in capsys.readouterr().out
