import pytest

from runprism import __main__ as command_line
from runprism.sinks.exports import read_export


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)


def test_passes_options_to_job_and_saves_result(spark, sample, tmp_path):
    command_line.main(
        [
            "task_quantiles",
            sample,
            "--quantiles",
            "0.5",
            "0.999",
            "--save",
            str(tmp_path),
        ]
    )
    assert read_export(spark, str(tmp_path)).columns[-2:] == ["p50", "p99_9"]


def test_parses_flags_numbers_and_none_overrides(sample, capsys):
    command_line.main(
        [
            "job_report",
            sample,
            "--job-id",
            "0",
            "--detail",
            "--status",
            "none",
            "--show",
            "1",
        ]
    )
    assert "stage_states" in capsys.readouterr().out


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert "diagnose_runs" in capsys.readouterr().out
