"""Raw-tree parsing rules on small hand-built trees (all content made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from trailscope.operators import labels as lb
from trailscope.schema import LABELED_ID_LINE, RAW_FILE, USER_DIR
from trailscope.sources import loader, raw
from trailscope.sources.store import RawTree

PREAMBLE = ["Track export", "Datum WGS-84", "Altitude in feet", "Reserved", "0,2,255,Track,0,0,2,8421504", "0"]
T0 = dt.datetime(2008, 10, 23, 23, 58, 0)


def point_line(i: int, altitude: str = "100", seconds: int | None = None) -> str:
    t = T0 + dt.timedelta(seconds=60 * i if seconds is None else seconds)
    return f"40.{i:04d},116.0,0,{altitude},39744.99,{t:%Y-%m-%d},{t:%H:%M:%S}"


def plt(lines: list[str], newline: str = "\n") -> str:
    return newline.join(PREAMBLE + lines) + newline


def tree(spark, users, listed, labels, trajectories):
    return (
        spark.createDataFrame([(u,) for u in users], USER_DIR),
        spark.createDataFrame(list(enumerate(listed, start=1)), LABELED_ID_LINE),
        spark.createDataFrame(labels, RAW_FILE),
        spark.createDataFrame(trajectories, RAW_FILE),
    )


def label_text(lines: list[str], newline: str = "\n") -> str:
    return newline.join(["Start Time\tEnd Time\tTransportation Mode"] + lines) + newline


def test_cap_blank_lines_crlf_and_rounding(spark):
    many = [point_line(i % 1000, seconds=i) for i in range(2501)]
    files = [
        ("Data/000/Trajectory/a.plt", plt([point_line(0, "492.5"), "   ", point_line(1, "-776.5"), ""], "\r\n")),
        ("Data/000/Trajectory/b.plt", plt(many[:2500])),
        ("Data/000/Trajectory/c.plt", plt(many)),
        ("Data/000/Trajectory/d.plt", plt([])),
        ("Data/001/Trajectory/e.plt", plt([point_line(5, "")])),
    ]
    user_dir, listed, labels, traj = tree(spark, ["000", "001"], [], [], files)
    acts = {r.file_name: r for r in raw.load_activities(user_dir, traj, labels).collect()}
    assert set(acts) == {"a.plt", "b.plt", "e.plt"}
    assert acts["a.plt"].n_points == 2 and acts["b.plt"].n_points == 2500
    skipped = {(r.file_name, r.reason, r.n_points) for r in raw.skipped_trajectory_files(traj).collect()}
    assert skipped == {("c.plt", "too_many_points", 2501), ("d.plt", "no_points", 0)}
    pts = raw.load_track_points(user_dir, traj).where(F.col("file_name").isin("a.plt", "e.plt")).orderBy("file_name", "seq")
    rows = [(r.file_name, r.seq, r.altitude) for r in pts.collect()]
    assert rows == [("a.plt", 1, 493), ("a.plt", 2, -777), ("e.plt", 1, None)]


def test_bounds_follow_file_order(spark):
    files = [("Data/000/Trajectory/a.plt", plt([point_line(0, seconds=600), point_line(1, seconds=0)]))]
    user_dir, _, labels, traj = tree(spark, ["000"], [], [], files)
    (act,) = raw.load_activities(user_dir, traj, labels).collect()
    assert act.start_date_time == T0 + dt.timedelta(seconds=600)
    assert act.end_date_time == T0


def test_label_matching_rules(spark):
    start, end = T0, T0 + dt.timedelta(seconds=120)
    fmt = "%Y/%m/%d %H:%M:%S"
    files = [
        ("Data/000/Trajectory/a.plt", plt([point_line(0), point_line(1), point_line(2)])),
        ("Data/000/Trajectory/b.plt", plt([point_line(10), point_line(11)])),
        ("Data/001/Trajectory/c.plt", plt([point_line(0), point_line(1), point_line(2)])),
    ]
    b_start, b_end = T0 + dt.timedelta(seconds=600), T0 + dt.timedelta(seconds=660)
    labels = [
        (
            "Data/000/labels.txt",
            label_text(
                [
                    f"{start:{fmt}}\t{end:{fmt}}\tbus",
                    "",
                    f"{start:{fmt}}\t{end:{fmt}}\twalk",
                    f"{b_start:{fmt}}\t{b_end + dt.timedelta(seconds=1):{fmt}}\tcar",
                ],
                "\r\n",
            ),
        ),
    ]
    user_dir, listed, lab, traj = tree(spark, ["000", "001"], ["001 \r", "", "009"], labels, files)
    acts = {r.file_name: r.transportation_mode for r in raw.load_activities(user_dir, traj, lab).collect()}
    # Last line wins; one second off gives no mode; another user's label is not applied.
    assert acts == {"a.plt": "walk", "b.plt": None, "c.plt": None}
    users = {r.id: r.has_labels for r in raw.load_users(user_dir, listed).collect()}
    assert users == {"000": False, "001": True}
    conflicts = lb.conflicting_labels(lab).collect()
    assert [(r.n_lines, r.n_modes, r.winning_mode) for r in conflicts] == [(2, 2, "walk")]
    unmatched = [r.transportation_mode for r in lb.unmatched_labels(user_dir, lab, traj).collect()]
    assert unmatched == ["car"]
    mismatch = {(r.user_id, r.has_labels, r.has_label_file) for r in lb.label_flag_mismatch(user_dir, listed, lab).collect()}
    assert mismatch == {("000", False, True), ("001", True, False)}


@pytest.fixture(params=["true", "false"], ids=["ansi", "not_ansi"])
def ansi(spark, request):
    """Both settings of ANSI mode."""
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize(
    "bad_line",
    [
        "40.1,116.0,0,100,39744.99,2008-10-23",
        "40.1,abc,0,100,39744.99,2008-10-23,23:58:00",
        "40.1,NaN,0,100,39744.99,2008-10-23,23:58:00",
        "1d,116.0,0,100,39744.99,2008-10-23,23:58:00",
        "40.1,116.0,0,Infinity,39744.99,2008-10-23,23:58:00",
        "40.1,116.0,0,100,,2008-10-23,23:58:00",
        "40.1,116.0,0,100,39744.99,2008-13-23,23:58:00",
    ],
    ids=["six_fields", "non_numeric_lon", "not_a_number", "number_with_suffix", "infinite_altitude", "no_date_days", "impossible_date"],
)
def test_malformed_trajectory_row_fails(spark, ansi, bad_line):
    files = [("Data/000/Trajectory/a.plt", plt([point_line(0), bad_line]))]
    user_dir, _, labels, traj = tree(spark, ["000"], [], [], files)
    with pytest.raises(PySparkException):
        raw.load_activities(user_dir, traj, labels).collect()
    with pytest.raises(PySparkException):
        raw.load_track_points(user_dir, traj).collect()


@pytest.mark.parametrize("line", ["2008/10/23 23:58:00\tbus", "2008/10/23 23:58:00\t2008/10/23 25:58:00\tbus"], ids=["two_fields", "bad_time"])
def test_malformed_label_line_fails(spark, ansi, line):
    labels = [("Data/000/labels.txt", label_text([line]))]
    _, _, lab, _ = tree(spark, ["000"], [], labels, [])
    with pytest.raises(PySparkException):
        raw.parse_labels(lab).collect()


def test_user_without_trajectories_and_listed_id_without_folder(spark):
    user_dir, listed, labels, traj = tree(spark, ["000", "002"], ["002", "777"], [], [])
    assert {(r.id, r.has_labels) for r in raw.load_users(user_dir, listed).collect()} == {("000", False), ("002", True)}
    assert raw.load_activities(user_dir, traj, labels).count() == 0


def test_files_that_share_a_path_are_loaded_one_by_one(spark, scratch):
    lines = [point_line(i) for i in range(4)]
    shared = "Data/000/Trajectory/a.plt"
    texts = [plt(lines[:3]), plt(lines[:3]), plt(lines[1:3]), plt([])]
    files = [(shared, text) for text in texts] + [("Data/000/Trajectory/b.plt", plt(lines))]
    user_dir, listed, labels, traj = tree(spark, ["000"], [], [], files)
    counts = loader.load_dataset(spark, RawTree(user_dir, listed, labels, traj), f"{scratch}/store").collect()
    assert {r.table_name: r.n_rows for r in counts} == {"gps_user": 1, "activity": 4, "track_point": 12}
    acts = {r.id: (r.file_name, r.n_points) for r in raw.load_activities(user_dir, traj, labels).collect()}
    assert sorted(acts.values()) == [("a.plt", 2), ("a.plt", 3), ("a.plt", 3), ("b.plt", 4)]
    points = raw.load_track_points(user_dir, traj).groupBy("activity_id", "file_name").count().collect()
    assert {r.activity_id: (r.file_name, r["count"]) for r in points} == acts


def test_numbers_with_an_exponent_are_read(spark):
    files = [("Data/000/Trajectory/a.plt", plt(["4e-06,-1.5E+1,0,1e2,39744.99,2008-10-23,23:58:00"]))]
    user_dir, _, _, traj = tree(spark, ["000"], [], [], files)
    (point,) = raw.load_track_points(user_dir, traj).collect()
    assert (point.lat, point.lon, point.altitude) == (0.000004, -15.0, 100)
