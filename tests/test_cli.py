"""Tests for the command-line interface."""

from datetime import date

import pytest

from civitide import cli
from civitide.plans import all_plans
from tests.support import utc


def parse_cli_args(command_line: str) -> dict:
    return vars(cli.build_parser().parse_args(command_line.split()))


def test_every_plan_has_a_subcommand():
    for name, plan in all_plans().items():
        assert parse_cli_args(f"{name} raw")["job"] is plan


def test_prints_result_or_writes_parquet(
    spark, tiny_dir, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(["tag_vocabulary", tiny_dir, "--show", "2"])
    assert "from_topics" in capsys.readouterr().out
    cli.main(["tag_vocabulary", tiny_dir, "--output", str(tmp_path / "tags")])
    assert spark.read.parquet(str(tmp_path / "tags")).count() > 2
