"""Loads of a raw tree in which two files share a path (all content made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.test_ingest_edge_cases import plt, point_line
from trailscope.plans import loads
from trailscope.schema import ACTIVITY, GPS_USER, LABELED_ID_LINE, RAW_FILE, TRACK_POINT, USER_DIR
from trailscope.sources import loader
from trailscope.streaming import jobs as sj


@pytest.fixture()
def root(spark, scratch):
    """Two folders with three files, two of them under one path, and a store with one activity of another user."""
    t = dt.datetime(2008, 1, 1)
    files = [
        ("Data/000/Trajectory/a.plt", plt([point_line(i) for i in range(3)])),
        ("Data/000/Trajectory/a.plt", plt([point_line(i) for i in range(3)])),
        ("Data/001/Trajectory/b.plt", plt([point_line(i) for i in range(2)])),
    ]
    tables = {
        "user_dir": ([("000",), ("001",)], USER_DIR),
        "labeled_id_line": ([(1, "001")], LABELED_ID_LINE),
        "label_file": ([], RAW_FILE),
        "trajectory_file": (files, RAW_FILE),
        "gps_user": ([("900", False)], GPS_USER),
        "activity": ([(7, "900", None, t, t)], ACTIVITY),
        "track_point": ([(70, 7, 1.0, 2.0, 3, 39448.0, t)], TRACK_POINT),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/in/{name}.parquet")
    return f"{scratch}/in"


def _counts(df):
    return {r.table_name: r.n_rows for r in df.collect()}


def test_stopped_load_is_finished(spark, scratch, root, monkeypatch):
    write = loader.write_table

    def stop_at_activities(df, path):
        if path.endswith("/activity"):
            raise RuntimeError("stopped")
        write(df, path)

    monkeypatch.setattr(loader, "write_table", stop_at_activities)
    with pytest.raises(RuntimeError):
        loads.load_dataset_restart(spark, root, f"{scratch}/store", run_id="r")
    monkeypatch.setattr(loader, "write_table", write)
    got = loads.load_dataset_restart(spark, root, f"{scratch}/store", run_id="r")
    assert _counts(got) == {"gps_user": 2, "activity": 3, "track_point": 8}


@pytest.mark.parametrize("checked", [True, False], ids=["rejected", "stopped_before_the_check"])
def test_unfit_tables_of_an_earlier_attempt_are_written_anew(spark, scratch, root, monkeypatch, checked):
    """The first attempt writes every point twice, so its tables can never be published."""
    with monkeypatch.context() as patch:
        points = loader.raw.load_track_points
        patch.setattr(loader.raw, "load_track_points", lambda *a: points(*a).union(points(*a)))
        if not checked:
            patch.setattr(loader, "check_before_publish", lambda *a: 1 / 0)
        with pytest.raises(loader.LoadError if checked else ZeroDivisionError):
            loads.load_dataset_restart(spark, root, f"{scratch}/store", run_id="r")
    got = loads.load_dataset_restart(spark, root, f"{scratch}/store", run_id="r")
    assert _counts(got) == {"gps_user": 2, "activity": 3, "track_point": 8}


def test_append_to_a_store(spark, scratch, root):
    got = loads.load_into_store(spark, root, f"{scratch}/store")
    assert _counts(got) == {"gps_user": 3, "activity": 4, "track_point": 9}


def test_append_in_batches(spark, scratch, root):
    got = loads.load_tree_in_batches(spark, root, 2, f"{scratch}/store").collect()
    assert {tuple(r) for r in got} == {("900", False, 1, 1), ("000", False, 2, 6), ("001", True, 1, 2)}


def test_streamed_load(spark, scratch, root):
    got = sj.stream_load_trajectory_files(spark, root, f"{scratch}/store").collect()
    assert sorted((r.file_name, r.n_points) for r in got) == [("a.plt", 3), ("a.plt", 3), ("b.plt", 2)]
    assert len({r.id for r in got}) == 3


def test_report_per_user(spark, scratch, root):
    got = {r.user_id: (r.n_activities, r.n_points, r.n_repeated) for r in loads.tree_user_report(spark, root, f"{scratch}/store").collect()}
    assert got == {"000": (2, 6, 1), "001": (1, 2, 0)}
