"""Streaming jobs end equal to their batch counterparts, whatever the arrival order, and survive a restart."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, duckdb_frame
from tests.conftest import data_dir
from trailscope.plans import analyses as an
from trailscope.plans import raw_jobs as rj
from trailscope.schema import ACTIVITY, TRACK_POINT
from trailscope.sources import store as st
from trailscope.streaming import jobs as sj


def _split_copy(src_root: str, dst_root: str, name: str, parts: int, seed: int = 7, write: int | None = None) -> list:
    """Copy a table as ``parts`` files whose rows are shuffled across files.

    Only the first ``write`` files are written now; the returned writers add the rest.
    """
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    order = table.to_pandas().sample(frac=1.0, random_state=seed).index.to_numpy()
    table = table.take(order)
    out_dir = os.path.join(dst_root, f"{name}.parquet")
    os.makedirs(out_dir, exist_ok=True)
    size = -(-table.num_rows // parts)
    later = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        piece = table.slice(i * size, size)
        if write is None or i < write:
            pq.write_table(piece, path)
        else:
            later.append(lambda piece=piece, path=path: pq.write_table(piece, path))
    return later


def _link_static(src_root: str, dst_root: str, names: list[str]) -> None:
    for n in names:
        os.symlink(os.path.join(src_root, f"{n}.parquet"), os.path.join(dst_root, f"{n}.parquet"))


@pytest.mark.parametrize("scale,block_size", [("sf0.01", 4096), ("odd", 4096), ("sf0.01", 8)])
def test_stream_gap_counts_equal_batch(spark, scratch, scale, block_size):
    src = data_dir(scale)
    root = os.path.join(scratch, "in")
    os.makedirs(root)
    _split_copy(src, root, "track_point", parts=5)
    _link_static(src, root, ["activity"])
    got = sj.stream_invalid_activities_per_user(spark, root, out_dir=os.path.join(scratch, "out"), block_size=block_size)
    assert_same_rows(got, an.invalid_activities_per_user(spark, src).toPandas())


@pytest.mark.parametrize("scale,block_size", [("sf0.01", 4096), ("odd", 4096), ("sf0.01", 8)])
def test_stream_daily_distance_equals_batch(spark, scratch, scale, block_size):
    src = data_dir(scale)
    root = os.path.join(scratch, "in")
    os.makedirs(root)
    _split_copy(src, root, "track_point", parts=4)
    _link_static(src, root, ["activity"])
    got = sj.stream_daily_distance_by_user_mode(spark, root, out_dir=os.path.join(scratch, "out"), block_size=block_size)
    assert_same_rows(got, an.daily_distance_by_user_mode(spark, src).toPandas(), rel=1e-9, abs_tol=1e-9)


def test_stream_restart_from_checkpoint(spark, scratch):
    src = data_dir("sf0.01")
    root = os.path.join(scratch, "in")
    os.makedirs(root)
    later = _split_copy(src, root, "track_point", parts=4, write=2)
    _link_static(src, root, ["activity"])
    out = os.path.join(scratch, "out")
    sj.stream_invalid_activities_per_user(spark, root, out_dir=out)
    for add in later:
        add()
    got = sj.stream_invalid_activities_per_user(spark, root, out_dir=out)
    assert_same_rows(got, an.invalid_activities_per_user(spark, src).toPandas())


def test_stream_load_trajectory_files_equals_batch_load(spark, scratch):
    src = data_dir("sf0.01")
    root = os.path.join(scratch, "in")
    os.makedirs(root)
    _split_copy(src, root, "trajectory_file", parts=3)
    _link_static(src, root, ["user_dir", "labeled_id_line", "label_file"])
    got = sj.stream_load_trajectory_files(spark, root, store_dir=os.path.join(scratch, "store"), max_files_per_trigger=1)
    want = rj.load_activities(spark, src)
    assert got.select("id").distinct().count() == got.count()
    assert_same_rows(got.drop("id"), want.drop("id").toPandas())
    # The appended store is consistent: every point's activity exists.
    store = sj.read_stream_store(spark, os.path.join(scratch, "store"))
    assert store.track_point.count() == rj.load_track_points(spark, src).count()
    assert store.track_point.join(store.activity.withColumnRenamed("id", "activity_id"), "activity_id", "left_anti").count() == 0
    assert st.table_counts(store).count() == 3


def test_stream_load_restarts_without_loss_or_repeats(spark, scratch):
    src = data_dir("sf0.01")
    root = os.path.join(scratch, "in")
    os.makedirs(root)
    later = _split_copy(src, root, "trajectory_file", parts=4, write=1)
    _link_static(src, root, ["user_dir", "labeled_id_line", "label_file"])
    store_dir = os.path.join(scratch, "store")
    first = sj.stream_load_trajectory_files(spark, root, store_dir=store_dir, max_files_per_trigger=1).count()
    for add in later:
        add()
    got = sj.stream_load_trajectory_files(spark, root, store_dir=store_dir, max_files_per_trigger=1)
    want = rj.load_activities(spark, src)
    assert 0 < first < got.count()
    assert_same_rows(got.drop("id"), want.drop("id").toPandas())
    store = sj.read_stream_store(spark, store_dir)
    assert store.track_point.count() == rj.load_track_points(spark, src).count()
    assert store.track_point.select("id").distinct().count() == store.track_point.count()


def test_users_who_join_later_are_loaded(spark, scratch):
    src = data_dir("sf0.001")
    root = os.path.join(scratch, "in")
    os.makedirs(root)
    later = _split_copy(src, root, "trajectory_file", parts=2, write=1)
    first = pq.read_table(os.path.join(root, "trajectory_file.parquet")).column("path").to_pylist()
    known = {p.split("/")[1] for p in first}
    users = pq.read_table(os.path.join(src, "user_dir.parquet"))
    table = os.path.join(root, "user_dir.parquet")
    os.makedirs(table)
    is_known = [u in known for u in users.column("name").to_pylist()]
    pq.write_table(users.filter(is_known), os.path.join(table, "first.parquet"))
    _link_static(src, root, ["labeled_id_line", "label_file"])
    store_dir = os.path.join(scratch, "store")
    sj.stream_load_trajectory_files(spark, root, store_dir=store_dir)
    later[0]()
    pq.write_table(users.filter([not k for k in is_known]), os.path.join(table, "second.parquet"))
    got = sj.stream_load_trajectory_files(spark, root, store_dir=store_dir)
    assert_same_rows(got.drop("id"), rj.load_activities(spark, src).drop("id").toPandas())
    assert sj.read_stream_store(spark, store_dir).gps_user.count() == users.num_rows


def test_stream_without_labelled_points_is_empty(spark, scratch):
    src = data_dir("sf0.001")
    root = os.path.join(scratch, "in")
    os.makedirs(root)
    _link_static(src, root, ["track_point"])
    activity = pq.read_table(os.path.join(src, "activity.parquet"))
    pq.write_table(activity.slice(0, 0), os.path.join(root, "activity.parquet"))
    assert sj.stream_daily_distance_by_user_mode(spark, root, out_dir=os.path.join(scratch, "out")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_stream_sessions_with_late_points_and_a_restart(spark, scratch, scale):
    """Points arrive shuffled over five files, the last two after a stop; the result equals one pass over all."""
    src = data_dir(scale)
    root, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(root)
    later = _split_copy(src, root, "track_point", parts=5, write=3)
    _link_static(src, root, ["activity"])
    sj.stream_recording_sessions(spark, root, out)
    for add in later:
        add()
    got = sj.stream_recording_sessions(spark, root, out)
    assert_same_rows(got, duckdb_frame(src, sj.RECORDING_SESSIONS_SQL))


@pytest.mark.parametrize("by_id", [True, False], ids=["in_id_order", "shuffled"])
def test_a_batch_does_not_read_what_arrived_before(spark, scratch, monkeypatch, by_id):
    """Each batch measures its own points; steps from one batch to the next and overlapping batches count as well."""
    src = data_dir("sf0.001")
    root, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(os.path.join(root, "track_point.parquet"))
    table = pq.read_table(os.path.join(src, "track_point.parquet")).sort_by("id")
    size = -(-table.num_rows // 3)
    for i in range(3):
        part = table.slice(i * size, size) if by_id else table.take(list(range(i, table.num_rows, 3)))
        pq.write_table(part, os.path.join(root, "track_point.parquet", f"part-{i}.parquet"))
    _link_static(src, root, ["activity"])
    measured = []
    segments = sj.track_segments
    monkeypatch.setattr(sj, "track_segments", lambda points, **k: measured.append(points) or segments(points, **k))
    got = sj.stream_daily_distance_by_user_mode(spark, root, out_dir=out)
    assert_same_rows(got, an.daily_distance_by_user_mode(spark, src).toPandas(), rel=1e-9, abs_tol=1e-9)
    labelled = st.read_table(spark, src, "activity").where("transportation_mode IS NOT NULL").withColumnRenamed("id", "activity_id")
    n_points = st.read_table(spark, src, "track_point").join(labelled, "activity_id", "left_semi").count()
    assert sum(points.count() for points in measured[:3]) == n_points
    assert measured[-1].count() == (0 if by_id else n_points)


def test_gap_counts_measure_each_arriving_point_once(spark, scratch, monkeypatch):
    """One activity (made up for the test) arrives in three files; its only long gap lies between two of them."""
    root = os.path.join(scratch, "in")
    start = dt.datetime(2008, 1, 1)
    minutes = [0, 1, 2, 3, 20, 21]
    points = [(i, 1, 1.0, 2.0, 3, 39448.0, start + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    for at in (0, 2, 4):
        spark.createDataFrame(points[at : at + 2], TRACK_POINT).coalesce(1).write.mode("append").parquet(f"{root}/track_point.parquet")
    spark.createDataFrame([(1, "000", None, start, start)], ACTIVITY).write.parquet(f"{root}/activity.parquet")
    measured = []
    pairs = sj.successor_pairs
    monkeypatch.setattr(sj, "successor_pairs", lambda points, *a, **k: measured.append(points) or pairs(points, *a, **k))
    got = sj.stream_invalid_activities_per_user(spark, root, out_dir=os.path.join(scratch, "out"))
    assert [tuple(r) for r in got.collect()] == [("000", 1)]
    assert [points.count() for points in measured[:3]] == [2, 2, 2]


def test_a_batch_of_points_takes_few_spark_jobs(spark, scratch, monkeypatch):
    """The jobs of a batch are what many small files cost: one shuffle, one write and one log row."""
    root = os.path.join(scratch, "in")
    start = dt.datetime(2008, 1, 1)
    points = [(i, i % 2, 1.0, 2.0, 3, 39448.0, start + dt.timedelta(minutes=i * (1 + i % 2))) for i in range(40)]
    for at in range(0, 40, 10):
        spark.createDataFrame(points[at : at + 10], TRACK_POINT).coalesce(1).write.mode("append").parquet(f"{root}/track_point.parquet")
    spark.createDataFrame([(i, f"00{i}", None, start, start) for i in (0, 1)], ACTIVITY).write.parquet(f"{root}/activity.parquet")
    queries = []
    run = sj._run
    monkeypatch.setattr(sj, "_run", lambda *a: queries.append(run(*a)) or queries[-1])
    got = sj.stream_invalid_activities_per_user(spark, root, out_dir=os.path.join(scratch, "out"), minutes=3)
    assert [tuple(r) for r in got.collect()] == [("001", 1)]
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(str(queries[0].runId))
    assert 4 <= len(jobs) <= 4 * 3
