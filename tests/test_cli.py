"""The command line: argument parsing and one run in-process."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from trailscope import cli


def test_parse_args_turns_pairs_into_typed_parameters():
    args = cli.parse_args(["/data", "recording_gaps", "minutes=10", "ignore=x", "--show", "5"])
    assert args.name == "recording_gaps" and args.params == {"minutes": 10, "ignore": "x"} and args.show == 5
    assert cli.parse_value("2.5") == 2.5 and cli.parse_value("true") is True


def test_parse_args_rejects_unknown_names_and_bad_pairs():
    with pytest.raises(SystemExit):
        cli.parse_args(["/data", "no_such_job"])
    with pytest.raises(SystemExit):
        cli.parse_args(["/data", "recording_gaps", "minutes"])


def test_main_writes_rows(spark, scratch):
    out = f"{scratch}/out"
    cli.main([data_dir("sf0.01"), "top_users_by_activities", "n=3", "--output", out])
    assert spark.read.parquet(out).count() == 3
