from inspect import signature

import pytest

from riskframe import __main__ as command_line
from riskframe.plans.catalog import PLANS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)


def test_help_lists_every_plan(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert set(PLANS) <= set(capsys.readouterr().out.split())


def test_prints_or_saves_report(spark, tiny_dir, tmp_path, capsys):
    assert command_line.main(["overall_outcome_rate", tiny_dir]) == 0
    assert "readmitted_rate" in capsys.readouterr().out
    output_path = str(tmp_path / "top")
    assert (
        command_line.main(
            ["top_codes", tiny_dir, "--count", "3", "--save-to", output_path]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 3


def test_validation_failure_returns_nonzero_exit_code(tiny_dir, capsys):
    assert command_line.main(["validation_job", tiny_dir, "--strict"]) == 1
    assert "Validation failed" in capsys.readouterr().err
