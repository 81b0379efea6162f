"""The block-wise successor search equals a plain per-activity window, whatever the block size."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from trailscope.operators.segments import successor_pairs, track_segments
from trailscope.plans import analyses as an
from trailscope.sources.store import read_store

ONE_PASS = [
    an.track_segments, an.daily_distance_by_user_mode, an.longest_daily_distance_by_mode, an.user_distance_totals,
    an.top_users_by_distance, an.mode_distance_totals, an.average_speed_by_mode, an.altitude_gain_per_user,
    an.top_altitude_gain, an.recording_gaps, an.invalid_activities, an.invalid_activities_per_user, an.backward_time_steps,
]


def _plain(points, columns):
    w = Window.partitionBy("activity_id").orderBy("id")
    out = points.where(F.col("activity_id").isNotNull()).select(
        "activity_id", "id", *columns, F.lead("id").over(w).alias("next_id"),
        *[F.lead(c).over(w).alias(f"next_{c}") for c in columns],
    )
    return out.where(F.col("next_id").isNotNull())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("block_size", [1, 2, 3, 64, 4096])
def test_stitched_successors_equal_plain_window(spark, scale, block_size):
    pts = read_store(spark, data_dir(scale)).track_point
    cols = ["date_time", "lat", "altitude"]
    got = successor_pairs(pts, cols, block_size).select("activity_id", "id", *cols, "next_id", *[f"next_{c}" for c in cols])
    assert_same_rows(got, _plain(pts, cols).toPandas())


def test_sparse_ids_skip_empty_blocks(spark):
    # Ids with wide holes: successors jump over many empty blocks.
    rows = [(i, 7 if i % 2 else 8, float(i), 0.0, 0, 0.0, None) for i in (1, 2, 50, 51, 900, 12000, 12001, 40000)]
    pts = spark.createDataFrame(rows, "id bigint, activity_id bigint, lat double, lon double, altitude int, date_days double, date_time timestamp_ntz")
    got = successor_pairs(pts, ["lat"], block_size=4)
    assert_same_rows(got.select("activity_id", "id", "lat", "next_id", "next_lat"), _plain(pts, ["lat"]).toPandas())
    assert track_segments(pts, block_size=4).count() == 6


@pytest.mark.parametrize("block_size", [1, 3, 64])
def test_pairs_of_a_block_are_the_pairs_that_stay_inside_it(spark, block_size):
    rows = [(i, i // 50 % 3, float(i)) for i in range(300) if i % 7] + [(None, 1, 0.0), (301, None, 0.0)]
    pts = spark.createDataFrame(rows, "id bigint, activity_id bigint, lat double")
    got = successor_pairs(pts, ["lat"], block_size, by_block=True)
    inside = F.floor(F.col("id") / block_size) == F.floor(F.col("next_id") / block_size)
    want = _plain(pts.where("id IS NOT NULL"), ["lat"]).where(inside)
    assert_same_rows(got.drop("block", "first"), want.select("activity_id", "id", "lat", "next_id", "next_lat").toPandas())
    points = successor_pairs(pts, ["lat"], block_size, keep_last=True, by_block=True)
    n_blocks = points.select("activity_id", "block").distinct().count()
    assert points.where("first").count() == points.where("next_id IS NULL").count() == n_blocks


@pytest.mark.parametrize("job", ONE_PASS, ids=lambda j: j.__name__)
def test_points_are_read_once(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("track_point.parquet") == 1
