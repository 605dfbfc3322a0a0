"""Tests for the command-line interface."""

import pytest

from callyield import cli
from callyield.jobs import get_all_jobs
from callyield.sources.outputs import OutputFolder


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_report_is_printed_and_saved(spark, odd_dir, tmp_path, capsys):
    cli.main(["call_list", odd_dir, "--size", "3", "--output-dir", str(tmp_path)])
    assert "top_factors" in capsys.readouterr().out
    assert OutputFolder(spark, tmp_path).read("call_list").count() == 3
