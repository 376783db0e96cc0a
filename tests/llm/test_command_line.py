"""Tests for the corpus jobs' command-line interface."""

from __future__ import annotations

import pytest

from pricetide.llm import __main__ as command_line
from pricetide.llm.token_shards import read_token_shards
from tests.comparing import get_latest_version
from tests.llm.corpora import read_stored_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)


def test_prints_and_saves_report(spark, small_dir, tmp_path, capsys):
    command_line.main(["language_id", small_dir, "--output", str(tmp_path)])
    assert "lang_pred" in capsys.readouterr().out
    version = get_latest_version(spark, tmp_path / "language_id")
    assert version.notes == {"rows": len(read_stored_rows(small_dir))}


def test_writes_token_shards_to_output_dir(spark, small_dir, tmp_path, tokenizer_dir):
    output_dir = f"{tmp_path}/shards"
    tokenizer_path = f"{tokenizer_dir}/byte_bpe_50k.json"
    command_line.main(
        [
            "token_output",
            small_dir,
            "--output",
            output_dir,
            "--tokenizer",
            tokenizer_path,
        ]
    )
    assert read_token_shards(spark, output_dir).count() == len(
        read_stored_rows(small_dir)
    )


@pytest.mark.parametrize("arguments", [["--help"], ["jaccard_join", "--help"]])
def test_help_includes_job_description(capsys, arguments):
    with pytest.raises(SystemExit):
        command_line.main(arguments)
    assert "75%" in capsys.readouterr().out
