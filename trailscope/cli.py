"""Command line: run one job by name over a folder of tables and show or write its rows.

    python -m trailscope ROOT NAME [key=value ...] [--show N] [--output PATH]

``key=value`` pairs become keyword parameters; values that read as integers or
floats are passed as numbers. Without ``--output`` the first rows are shown.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trailscope.plans import loads, raw_jobs
from trailscope.plans.named import ANALYSES
from trailscope.streaming import jobs as streams


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job runnable from the command line, by name."""
    out: dict[str, Callable[..., DataFrame]] = dict(ANALYSES)
    for name in (
        "load_users", "parse_labels", "skipped_trajectory_files", "load_activities", "load_track_points",
        "conflicting_labels", "label_flag_mismatch", "unmatched_labels", "label_coverage_per_user", "label_overlaps",
    ):
        out[name] = getattr(raw_jobs, name)
    for name in (
        "load_dataset", "load_dataset_restart", "load_into_store", "load_tree_in_batches", "load_with_quarantine", "build_clean_store", "store_changes",
        "dedupe_activities", "tree_user_report",
    ):
        out[name] = getattr(loads, name)
    for name in (
        "stream_load_trajectory_files", "stream_invalid_activities_per_user", "stream_daily_distance_by_user_mode", "stream_recording_sessions",
    ):
        out[name] = getattr(streams, name)
    out["load_dataset_folder"] = loads.load_dataset_folder
    return out


def parse_value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    if text in ("true", "false"):
        return text == "true"
    return text


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m trailscope", description="Run one trailscope job by name.")
    parser.add_argument("root", help="folder of <table>.parquet (a dataset folder for load_dataset_folder)")
    parser.add_argument("name", choices=sorted(jobs()), metavar="NAME", help="job name")
    parser.add_argument("params", nargs="*", metavar="key=value", help="job parameters")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--output", help="write the rows as Parquet to this folder instead of showing them")
    args = parser.parse_args(argv)
    pairs = {}
    for item in args.params:
        key, sep, value = item.partition("=")
        if not sep or not key:
            parser.error(f"parameter {item!r} is not key=value")
        pairs[key] = parse_value(value)
    args.params = pairs
    return args


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName(f"trailscope {args.name}").getOrCreate()
    result = jobs()[args.name](spark, args.root, **args.params)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
