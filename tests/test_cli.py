"""Tests for CLI options, output and exit codes."""

from datetime import date

import pytest

from reelcast import cli
from reelcast.jobs import JOBS


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.mark.parametrize("name", JOBS)
def test_help_shows_job_description(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])
    assert exc_info.value.code == 0
    assert JOBS[name].__doc__.split()[0] in capsys.readouterr().out


def test_streaming_job_accepts_files_per_batch_option(run, tiny, output):
    assert (
        run(
            "stream_daily_class_balance",
            tiny,
            "--output-dir",
            output,
            "--files-per-batch",
            1,
        )
        == 0
    )


def test_exit_code_distinguishes_data_errors_from_config_errors(
    run, tiny, awkward, output
):
    assert run("publish_dataset", awkward, "--output-dir", output) == 1
    assert (
        run("publish_dataset", awkward, "--output-dir", output, "--no-require-complete")
        == 0
    )
    assert run("weighted_metrics", tiny) == 1
    assert run("train_both_models", tiny, "--model-types", "Perceptron") == 2
