"""Runnable jobs over the raw tree under ``root``: parsing, load previews and label checks.

Each function takes ``(spark, root)`` plus keyword parameters and returns a
DataFrame without writing anything. The writing loads are in
:mod:`trailscope.plans.loads`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailscope.operators import labels as lb
from trailscope.sources import raw
from trailscope.sources.store import read_raw_tree


def load_users(spark: SparkSession, root: str) -> DataFrame:
    t = read_raw_tree(spark, root)
    return raw.load_users(t.user_dir, t.labeled_id_line)


def parse_labels(spark: SparkSession, root: str) -> DataFrame:
    return raw.parse_labels(read_raw_tree(spark, root).label_file)


def skipped_trajectory_files(spark: SparkSession, root: str, max_points: int = raw.MAX_POINTS) -> DataFrame:
    files = read_raw_tree(spark, root).trajectory_file
    return raw.skipped_trajectory_files(files, max_points)


def load_activities(spark: SparkSession, root: str, max_points: int = raw.MAX_POINTS) -> DataFrame:
    t = read_raw_tree(spark, root)
    return raw.load_activities(
        t.user_dir, t.trajectory_file, t.label_file, max_points
    )


def load_track_points(spark: SparkSession, root: str, max_points: int = raw.MAX_POINTS) -> DataFrame:
    t = read_raw_tree(spark, root)
    return raw.load_track_points(t.user_dir, t.trajectory_file, max_points)


def conflicting_labels(spark: SparkSession, root: str) -> DataFrame:
    return lb.conflicting_labels(read_raw_tree(spark, root).label_file)


def label_flag_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = read_raw_tree(spark, root)
    return lb.label_flag_mismatch(t.user_dir, t.labeled_id_line, t.label_file)


def unmatched_labels(spark: SparkSession, root: str, max_points: int = raw.MAX_POINTS) -> DataFrame:
    t = read_raw_tree(spark, root)
    return lb.unmatched_labels(t.user_dir, t.label_file, t.trajectory_file, max_points)


def label_coverage_per_user(spark: SparkSession, root: str, max_points: int = raw.MAX_POINTS) -> DataFrame:
    t = read_raw_tree(spark, root)
    return lb.label_coverage_per_user(
        t.user_dir, t.labeled_id_line, t.label_file, t.trajectory_file, max_points
    )


def label_overlaps(spark: SparkSession, root: str, max_points: int = raw.MAX_POINTS) -> DataFrame:
    t = read_raw_tree(spark, root)
    return lb.label_overlaps(load_activities(spark, root, max_points), raw.parse_labels(t.label_file))
