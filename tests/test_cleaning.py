"""Clean stores, deliveries with malformed files, loads in batches, and planted constraint violations."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import data_dir
from trailscope.operators import movement, quality
from trailscope.plans import loads
from trailscope.plans import raw_jobs as rj
from trailscope.schema import ACTIVITY, GPS_USER, RAW_FILE, STORE_TABLES, TRACK_POINT
from trailscope.sources import cleaning, loader, versions
from trailscope.sources.store import Store, read_store

START = dt.datetime(2010, 5, 1, 8)


def test_clean_store_cuts_at_gaps(spark, scratch):
    end = START + dt.timedelta(hours=1)
    acts = spark.createDataFrame([(1, "u", "walk", START, end), (2, "u", "walk", START, end), (3, "v", None, START, START)], ACTIVITY)
    #         id, activity, lat, altitude, seconds after the start
    tracks = [(1, 1, 1.0, -777, 0), (2, 1, 95.0, 5, 100), (3, 1, None, 5, 359), (4, 1, 1.0, 5, 719), (5, 2, 1.0, 5, 0), (6, 3, -91.0, 5, 0)]
    points = spark.createDataFrame([(i, a, lat, 0.0, alt, 1.0, START + dt.timedelta(seconds=s)) for i, a, lat, alt, s in tracks], TRACK_POINT)
    users = spark.createDataFrame([("u", True), ("v", False), ("w", False)], GPS_USER)
    found = cleaning.build_clean_store(spark, Store(users, acts, points), scratch).orderBy("piece").collect()
    at = [START + dt.timedelta(seconds=s) for s in (0, 359, 719)]
    assert [tuple(r) for r in found] == [(1, 1, "u", "walk", at[0], at[1], 2, 1), (1, 2, "u", "walk", at[2], at[2], 1, 1)]
    assert loader.read_published(spark, scratch).gps_user.count() == 3
    for name, schema in STORE_TABLES.items():  # the files hold the store's columns and no others
        assert spark.read.parquet(*loader.latest_commit(spark, scratch).paths[name]).schema == schema


def test_clean_store_has_no_gaps_or_impossible_points(spark, scratch):
    found = loads.build_clean_store(spark, data_dir("sf0.01"), scratch)
    store = loader.read_published(spark, scratch)
    assert found.count() == store.activity.count() > 0
    assert movement.invalid_activities(store.activity, store.track_point).count() == 0
    assert quality.out_of_range_points(store.track_point).count() == 0
    assert store.track_point.where("altitude = -777").count() == 0


def plain_contents(store):
    owner = {r.id: r.user_id for r in store.activity.collect()}
    return Counter(
        [("gps_user", r.id, r.has_labels) for r in store.gps_user.collect()]
        + [("activity", r.user_id, r.transportation_mode, r.start_date_time, r.end_date_time) for r in store.activity.collect()]
        + [("track_point", owner[r.activity_id], *r[2:]) for r in store.track_point.collect() if r.activity_id in owner]
    )


def test_changes_between_versions(spark, scratch):
    """Cleaning drops and cuts; the counts equal a comparison of all rows, and swap with the versions."""
    found = {tuple(r) for r in loads.store_changes(spark, data_dir("sf0.01"), scratch).collect()}
    older, newer = (loader.read_published(spark, scratch, number) for number in (1, 2))
    before, after = plain_contents(older), plain_contents(newer)
    added, dropped = Counter(), Counter()
    for change, rows in ((added, after - before), (dropped, before - after)):
        for row, n in rows.items():
            change[row[:2]] += n
    assert found == {(*key, added[key], dropped[key]) for key in added | dropped}
    assert {(t, u, b, a) for t, u, a, b in found} == {tuple(r) for r in versions.store_changes(newer, older).collect()}
    assert versions.store_changes(newer, newer).count() == 0 < len(found)


def test_malformed_files_are_set_aside(spark, scratch):
    good, preamble = "1.5,2,0,,40000.5,2010-05-01,08:00:00", "x\r\n" * 6
    texts = {
        "good": f"{good}\r\n\r\n{good}\r\n",
        "bad": f"{good}\r\n\r\n{good.replace('1.5', 'abc')}\r\n{good.replace('05-01', '02-30')}\r\n{good},9",
        "no_days": good.replace("40000.5", ""),
        "none": "",
        "long": "\n".join([good] * 3 + ["1,2"]),
    }
    rows = [(f"Data/007/Trajectory/{name}.plt", preamble + text) for name, text in texts.items()]
    files = spark.createDataFrame(rows, RAW_FILE)
    report = cleaning.load_with_quarantine(spark, files, spark.createDataFrame([], RAW_FILE), scratch, max_points=4)
    assert {r.file_name[:-4]: tuple(r)[2:] for r in report.collect()} == {
        "good": ("loaded", 2, 0, None),
        "bad": ("malformed", 4, 3, 9),
        "no_days": ("malformed", 1, 1, 7),
        "none": ("no_points", 0, 0, None),
        "long": ("malformed", 4, 1, 10),
    }
    written = spark.read.option("recursiveFileLookup", True).schema(TRACK_POINT).option("pathGlobFilter", "*.parquet")
    assert written.parquet(f"{scratch}/delivery-*/track_point").count() == 2
    assert spark.read.parquet(f"{scratch}/delivery-*/quarantine").count() == 5


def test_batches_add_up_to_one_load(spark, scratch):
    root = data_dir("sf0.001")
    sizes = loads.load_tree_in_batches(spark, root, batches=2, store_dir=scratch)
    stored, loaded = read_store(spark, root), rj.load_activities(spark, root)
    totals = sizes.agg(F.count("*"), F.sum("n_activities"), F.sum("n_points")).first()
    points = stored.track_point.count() + loaded.agg(F.sum("n_points")).first()[0]
    assert tuple(totals) == (stored.gps_user.count() + rj.load_users(spark, root).count(), stored.activity.count() + loaded.count(), points)


def test_each_planted_violation_is_counted(spark):
    users = spark.createDataFrame([("a", True), ("a", False), ("b", None), (None, True)], GPS_USER)
    acts = spark.createDataFrame([(1, "a", None, START, START), (1, "B", None, START, START), (2, None, None, None, START)], ACTIVITY)
    rows = [(1, 1, 1.0, 1.0), (1, 9, 91.0, None), (1, 9, None, 1.0), (None, None, 1.0, -181.0), (5, 2, 90.0, 180.0)]
    points = spark.createDataFrame([(i, a, lat, lon, 1, 1.0, START) for i, a, lat, lon in rows], TRACK_POINT)
    found = {(r.table_name, r.rule): r.violations for r in quality.check_constraints(users, acts, points).collect()}
    assert found == {
        ("gps_user", "primary_key"): 3, ("gps_user", "not_null"): 2,
        ("activity", "primary_key"): 2, ("activity", "foreign_key"): 1, ("activity", "not_null"): 1,
        ("track_point", "primary_key"): 4, ("track_point", "foreign_key"): 2, ("track_point", "not_null"): 1, ("track_point", "coordinate_range"): 2,
    }
