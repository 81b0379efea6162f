"""Properties: results independent of session time zone and shuffle partitioning,
plan shapes that scale, case-insensitive modes, and render-then-load round trips."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from trailscope.operators import activity_stats as acts
from trailscope.plans import analyses as an
from trailscope.plans.named import ANALYSES
from trailscope.schema import ACTIVITY, RAW_FILE, USER_DIR
from trailscope.sources import raw

ZONE_SENSITIVE = [
    an.overnight_activities,
    an.mode_usage_summary,
    an.recording_gaps,
    an.daily_distance_by_user_mode,
    an.adjacent_proximity_points,
    an.proximity_pairs,
]


@contextlib.contextmanager
def session_conf(spark, key, value):
    old = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, old)


@pytest.mark.parametrize("job", ZONE_SENSITIVE, ids=[j.__name__ for j in ZONE_SENSITIVE])
def test_results_do_not_depend_on_session_time_zone(spark, job):
    root = data_dir("odd")
    expected = job(spark, root).toPandas()
    with session_conf(spark, "spark.sql.session.timeZone", "America/New_York"):
        assert_same_rows(job(spark, root), expected)


@pytest.mark.parametrize("job", [an.track_segments, an.activity_summary, an.proximity_users, an.check_constraints],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitioning(spark, job):
    root = data_dir("sf0.01")
    expected = job(spark, root).toPandas()
    with session_conf(spark, "spark.sql.shuffle.partitions", "3"), session_conf(spark, "spark.sql.adaptive.enabled", "false"):
        assert_same_rows(job(spark, root), expected)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


RANKINGS = {"top_users_by_activities", "top_users_by_mode_variety", "top_users_by_distance", "top_altitude_gain"}


@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_plans_have_no_python_udf_nested_loop_or_single_partition(spark, name):
    plan = _plan(ANALYSES[name](spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, bad
    if name not in RANKINGS:
        # Rankings number at most n rows after a top-k. Elsewhere only aggregated rows
        # (one per partition, or one per range of the adjacent rule) may be gathered.
        for exchange_id in _single_partition_exchanges(plan):
            assert _child_of(plan, exchange_id).endswith("Aggregate"), (name, exchange_id)


def _tree(plan: str) -> list[tuple[int, str, int]]:
    """(indent, node name, node id) of each line of the formatted plan tree."""
    rows = []
    for line in plan.split("\n\n\n")[0].splitlines():
        m = re.search(r"^([ :|+-]*)([A-Za-z][A-Za-z ]*?) \((\d+)\)\s*$", line)
        if m:
            rows.append((len(m.group(1)), m.group(2).strip(), int(m.group(3))))
    return rows


def _single_partition_exchanges(plan: str) -> list[int]:
    return [int(i) for i in re.findall(r"\((\d+)\) Exchange\nInput \[\d+\]: \[[^\]]*\]\nArguments: SinglePartition", plan)]


def _child_of(plan: str, node_id: int) -> str:
    rows = _tree(plan)
    for k, (indent, _, nid) in enumerate(rows):
        if nid == node_id:
            return rows[k + 1][1]
    return ""


def test_single_partition_check_sees_global_aggregates(spark):
    plan = _plan(an.points_per_user_stats(spark, data_dir("sf0.001")))
    found = _single_partition_exchanges(plan)
    assert found and all(_child_of(plan, i).endswith("Aggregate") for i in found)


def test_ignore_case_modes(spark):
    t = dt.datetime(2008, 1, 1)
    rows = [
        (1, "000", "Bus", t, t),
        (2, "000", "bus", t, t),
        (3, "000", "bús", t, t),
        (4, "001", "walk", t, t),
        (5, "001", "Walk", t, t),
    ]
    activity = spark.createDataFrame(rows, ACTIVITY)
    assert {r.user_id for r in acts.users_by_mode(activity, "bus").collect()} == {"000"}
    assert acts.users_by_mode(activity, "BUS").count() == 0
    assert {r.user_id for r in acts.users_by_mode(activity, "BUS", ignore_case=True).collect()} == {"000"}
    variety = {r.user_id: r.n_modes for r in acts.mode_variety(activity).collect()}
    assert variety == {"000": 3, "001": 2}
    assert {r.user_id: r.n_modes for r in acts.mode_variety(activity, ignore_case=True).collect()} == {"000": 1, "001": 1}
    dupes = acts.duplicate_activities(activity, ignore_case=True).collect()
    assert sorted((r.user_id, r.n_copies) for r in dupes) == [("000", 3), ("001", 2)]
    best = {r.user_id: r.n_activities for r in acts.most_used_mode_per_user(activity, ignore_case=True).collect()}
    assert best == {"000": 3, "001": 2}
    assert dict(acts.most_used_mode_per_user(activity, ignore_case=True).dtypes)["transportation_mode"] == "string"


# A generated track: per point (lat, lon, altitude text, seconds offset).
point = st.tuples(
    st.floats(-89.9, 89.9, allow_nan=False).map(lambda v: round(v, 6)),
    st.floats(-179.9, 179.9, allow_nan=False).map(lambda v: round(v, 6)),
    st.sampled_from(["100", "-777", "492.5", "-776.5", "", "0"]),
    st.integers(-600, 86400 * 3),
)
track = st.lists(point, min_size=1, max_size=12)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=st.lists(track, min_size=1, max_size=4), crlf=st.booleans(), blank_every=st.integers(0, 4))
def test_rendered_tracks_load_back_exactly(spark, files, crlf, blank_every):
    t0 = dt.datetime(2009, 6, 30, 22, 0, 0)
    newline = "\r\n" if crlf else "\n"
    rendered, expected = [], []
    for f, points in enumerate(files):
        lines = ["Track export", "Datum WGS-84", "Altitude in feet", "Reserved", "0,2,255,Track,0,0,2,8421504", "0"]
        for seq, (lat, lon, alt, sec) in enumerate(points, start=1):
            t = t0 + dt.timedelta(seconds=sec)
            lines.append(f"{lat},{lon},0,{alt},40000.5,{t:%Y-%m-%d},{t:%H:%M:%S}")
            if blank_every and seq % blank_every == 0:
                lines.append("  ")
            altitude = None if alt == "" else int(float(alt) + (0.5 if float(alt) >= 0 else -0.5))
            expected.append((f"f{f}.plt", seq, lat, lon, altitude, t))
        rendered.append((f"Data/{f % 2:03d}/Trajectory/f{f}.plt", newline.join(lines) + newline))
    user_dir = spark.createDataFrame([("000",), ("001",)], USER_DIR)
    files_df = spark.createDataFrame(rendered, RAW_FILE)
    got = raw.load_track_points(user_dir, files_df).select("file_name", "seq", "lat", "lon", "altitude", "date_time")
    got_rows = sorted((r.file_name, r.seq, r.lat, r.lon, r.altitude, r.date_time) for r in got.collect())
    assert got_rows == sorted(expected)
    acts_rows = {r.file_name: r for r in raw.load_activities(user_dir, files_df, spark.createDataFrame([], RAW_FILE)).collect()}
    for f, points in enumerate(files):
        a = acts_rows[f"f{f}.plt"]
        assert a.n_points == len(points)
        assert a.start_date_time == t0 + dt.timedelta(seconds=points[0][3])
        assert a.end_date_time == t0 + dt.timedelta(seconds=points[-1][3])
    ids = raw.load_track_points(user_dir, files_df).agg(F.count_distinct("id"), F.count("id")).first()
    assert ids[0] == ids[1]
