"""Raw-tree parsing jobs against DuckDB reference queries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_frame
from tests.conftest import data_dir
from trailscope.operators import labels as lb
from trailscope.plans import raw_jobs as rj
from trailscope.sources import raw

CASES = [
    (rj.load_users, raw.LOAD_USERS_SQL),
    (rj.parse_labels, raw.PARSE_LABELS_SQL),
    (rj.skipped_trajectory_files, raw.SKIPPED_TRAJECTORY_FILES_SQL),
    (rj.conflicting_labels, lb.CONFLICTING_LABELS_SQL),
    (rj.label_flag_mismatch, lb.LABEL_FLAG_MISMATCH_SQL),
    (rj.unmatched_labels, lb.UNMATCHED_LABELS_SQL),
    (rj.label_coverage_per_user, lb.LABEL_COVERAGE_PER_USER_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same_rows(job(spark, root), duckdb_frame(root, sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_activities_matches_reference_without_ids(spark, scale):
    root = data_dir(scale)
    got = rj.load_activities(spark, root)
    assert got.select("id").distinct().count() == got.count()
    assert_same_rows(got.drop("id"), duckdb_frame(root, raw.LOAD_ACTIVITIES_WITHOUT_ID_SQL))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_track_points_matches_reference_without_ids(spark, scale):
    root = data_dir(scale)
    got = rj.load_track_points(spark, root)
    assert_same_rows(got.drop("id", "activity_id"), duckdb_frame(root, raw.LOAD_TRACK_POINTS_WITHOUT_IDS_SQL))


def test_point_ids_link_to_activities_and_follow_file_order(spark):
    root = data_dir("sf0.01")
    acts = rj.load_activities(spark, root)
    pts = rj.load_track_points(spark, root)
    joined = pts.join(acts.select(F.col("id").alias("activity_id"), "user_id", "file_name"), ["activity_id", "user_id", "file_name"])
    assert joined.count() == pts.count()
    per_file = pts.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi"),
        F.min("seq").alias("s0"), F.max("seq").alias("s1"),
    )
    bad = per_file.where((F.col("hi") - F.col("lo") + 1 != F.col("n")) | (F.col("s0") != 1) | (F.col("s1") != F.col("n")))
    assert bad.count() == 0
    assert pts.select("id").distinct().count() == pts.count()


@pytest.mark.parametrize("cap", [10, 100])
def test_point_cap_is_a_parameter(spark, cap):
    root = data_dir("sf0.01")
    skipped_sql = raw.SKIPPED_TRAJECTORY_FILES_SQL.replace("2500", str(cap))
    assert_same_rows(rj.skipped_trajectory_files(spark, root, max_points=cap), duckdb_frame(root, skipped_sql))
    acts_sql = raw.LOAD_ACTIVITIES_WITHOUT_ID_SQL.replace("2500", str(cap))
    assert_same_rows(rj.load_activities(spark, root, max_points=cap).drop("id"), duckdb_frame(root, acts_sql))
