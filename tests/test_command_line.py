"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from pricetide import __main__ as command_line
from tests.comparing import get_latest_version


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)


def test_job_applies_options_and_prints_result(spark, small_dir, tmp_path, capsys):
    options = [
        "--algorithm",
        "category_chain",
        "--end",
        "2025-05-18",
        "--output",
        str(tmp_path),
    ]
    command_line.main(["price_index", small_dir, *options])
    stdout = capsys.readouterr().out
    assert "|category_chain|2025-05-18|" in stdout
    assert "2025-05-19" not in stdout
    assert get_latest_version(spark, tmp_path / "price_index")


def test_output_option_saves_report(spark, small_dir, tmp_path):
    command_line.main(["level_weight_check", small_dir, "--output", str(tmp_path)])
    assert get_latest_version(spark, tmp_path / "level_weight_check").notes == {
        "rows": 4
    }


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in command_line.discover_jobs())


def test_reversed_date_range_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["link_index", "anywhere", "--start", "2030-01-01"])
    assert "reversed range" in capsys.readouterr().err


def test_base_year_is_configurable_and_must_be_within_date_range(small_dir, capsys):
    arguments = [
        "rebased_index",
        small_dir,
        "--start",
        "2027-01-01",
        "--end",
        "2027-12-31",
    ]
    with pytest.raises(ValueError, match="does not cover the base"):
        command_line.main(arguments)
    command_line.main([*arguments, "--base-year", "2027"])
    assert "NULL" not in capsys.readouterr().out
