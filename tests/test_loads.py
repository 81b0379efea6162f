"""Writing loads: published contents, atomic publish, restart and append."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_frame
from tests.conftest import data_dir
from trailscope.operators import quality as qa
from trailscope.plans import loads
from trailscope.plans import raw_jobs as rj
from trailscope.sources import loader, raw
from trailscope.sources.store import read_store


def _counts(df):
    return {r.table_name: r.n_rows for r in df.collect()}


def test_load_dataset_publishes_consistent_tables(spark, scratch):
    root = data_dir("sf0.01")
    store_dir = f"{scratch}/store"
    counts = _counts(loads.load_dataset(spark, root, store_dir))
    store = loader.read_published(spark, store_dir)
    assert counts == {n: store.table(n).count() for n in ("gps_user", "activity", "track_point")}
    assert counts["activity"] == rj.load_activities(spark, root).count()
    assert counts["track_point"] == rj.load_track_points(spark, root).count()
    report = {(r.table_name, r.rule): r.violations for r in qa.check_constraints(store.gps_user, store.activity, store.track_point).collect()}
    assert all(v == 0 for (t, rule), v in report.items() if rule != "coordinate_range")
    # Point ids are consecutive in file order within an activity.
    spans = store.track_point.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi")
    )
    assert spans.where(F.col("hi") - F.col("lo") + 1 != F.col("n")).count() == 0
    # Loaded activities carry the same content as the preview job.
    assert_same_rows(
        store.activity.drop("id"),
        duckdb_frame(root, f"SELECT user_id, transportation_mode, start_date_time, end_date_time FROM ({raw.LOAD_ACTIVITIES_WITHOUT_ID_SQL})"),
    )


def test_stopped_load_publishes_nothing_and_restart_finishes_once(spark, scratch, monkeypatch):
    root = data_dir("sf0.01")
    store_dir = f"{scratch}/store"
    real_write = loader.write_table
    calls = []

    def stop_after_first_table(df, path):
        calls.append(path)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        real_write(df, path)

    monkeypatch.setattr(loader, "write_table", stop_after_first_table)
    with pytest.raises(RuntimeError):
        loads.load_dataset_restart(spark, root, store_dir, run_id="r1")
    assert loader.latest_commit(spark, store_dir) is None
    monkeypatch.setattr(loader, "write_table", real_write)

    first = _counts(loads.load_dataset_restart(spark, root, store_dir, run_id="r1"))
    again = _counts(loads.load_dataset_restart(spark, root, store_dir, run_id="r1"))
    clean = _counts(loads.load_dataset(spark, root, f"{scratch}/clean"))
    assert first == again == clean
    commits = spark.read.parquet(f"{store_dir}/_commits")
    assert commits.select("version").distinct().count() == 1


def test_load_into_store_appends_without_touching_stored_rows(spark, scratch):
    root = data_dir("sf0.01")
    store_dir = f"{scratch}/store"
    stored = read_store(spark, root)
    counts = _counts(loads.load_into_store(spark, root, store_dir))
    merged = loader.read_published(spark, store_dir)
    new_acts = rj.load_activities(spark, root).count()
    assert counts["activity"] == stored.activity.count() + new_acts
    assert counts == {n: merged.table(n).count() for n in ("gps_user", "activity", "track_point")}
    # Stored rows are unchanged and ids stay unique.
    assert stored.activity.exceptAll(merged.activity).count() == 0
    assert stored.track_point.exceptAll(merged.track_point).count() == 0
    assert merged.track_point.select("id").distinct().count() == counts["track_point"]
    assert merged.activity.select("id").distinct().count() == counts["activity"]


def test_load_into_store_rejects_a_stored_user(spark, scratch):
    # The store's own users listed as raw folders: made up for the test.
    root = data_dir("sf0.01")
    store = read_store(spark, root)
    tree = loads.read_raw_tree(spark, root)
    clashing = tree.__class__(store.gps_user.select(F.col("id").alias("name")), tree.labeled_id_line, tree.label_file, tree.trajectory_file)
    with pytest.raises(loader.LoadError):
        loader.load_into_store(spark, store, loader.store_paths(root), clashing, f"{scratch}/store")
    assert loader.latest_commit(spark, f"{scratch}/store") is None


def test_dedupe_keeps_lowest_id_and_only_its_points(spark, scratch):
    root = data_dir("odd")
    kept = loads.dedupe_activities(spark, root, f"{scratch}/store")
    assert_same_rows(kept, duckdb_frame(root, qa.DEDUPE_ACTIVITIES_SQL))
    published = loader.read_published(spark, f"{scratch}/store")
    orphans = published.track_point.join(kept.select(F.col("id").alias("activity_id")), "activity_id", "left_anti")
    assert orphans.count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_sizes_match_reference_sql(spark, scratch, scale):
    root = data_dir(scale)
    assert_same_rows(loads.load_dataset(spark, root, f"{scratch}/a"), duckdb_frame(root, loader.LOAD_DATASET_SQL))
    assert_same_rows(loads.load_into_store(spark, root, f"{scratch}/b"), duckdb_frame(root, loader.LOAD_INTO_STORE_SQL))


def _half(tree, which: int):
    """The raw tree with only every second user, by name."""
    users = tree.user_dir.where(F.crc32(F.col("name").cast("binary")) % 2 == which)
    return tree.__class__(users, tree.labeled_id_line, tree.label_file, tree.trajectory_file)


def test_two_appends_both_stay_and_a_stale_one_fails(spark, scratch):
    root, store_dir = data_dir("sf0.001"), f"{scratch}/store"
    stored, tree = read_store(spark, root), loads.read_raw_tree(spark, root)
    paths = loader.store_paths(root)
    for which in (0, 1):
        loader.load_into_store(spark, stored, paths, _half(tree, which), store_dir)
    merged = loader.read_published(spark, store_dir)
    everyone = stored.gps_user.select("id").union(tree.user_dir.select("name"))
    assert everyone.exceptAll(merged.gps_user.select("id")).count() == 0
    assert merged.activity.count() == stored.activity.count() + rj.load_activities(spark, root).count()

    # Two loads that read the same commit: only one of them may publish.
    seen = loader.latest_commit(spark, store_dir)
    first = loader.Commit("a", "0", seen.paths, seen.n_rows, seen.max_id, seen.number + 1)
    second = loader.Commit("b", "1", seen.paths, seen.n_rows, seen.max_id, seen.number + 1)
    loader.publish(spark, store_dir, first)
    with pytest.raises(loader.LoadError):
        loader.publish(spark, store_dir, second)
    assert loader.latest_commit(spark, store_dir).run_id == "a"


def test_ids_do_not_depend_on_how_files_are_split(spark, scratch, monkeypatch):
    root = data_dir("sf0.001")
    real_write = loader.write_table
    before = rj.load_activities(spark, root).select("id", "file_name", "user_id").collect()

    def write_then_change_splits(df, path):
        real_write(df, path)
        spark.conf.set("spark.sql.files.minPartitionNum", "13")

    monkeypatch.setattr(loader, "write_table", write_then_change_splits)
    try:
        counts = _counts(loads.load_dataset(spark, root, f"{scratch}/store"))
        after = rj.load_activities(spark, root).select("id", "file_name", "user_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sorted(before) == sorted(after)
    assert counts["activity"] == len(before)


def test_restart_with_default_arguments_reuses_finished_tables(spark, monkeypatch):
    root = data_dir("sf0.001")
    real_write, written = loader.write_table, []

    def stop_at_second(df, path):
        if len(written) == 1:
            raise RuntimeError("stopped")
        written.append(path)
        real_write(df, path)

    def count_writes(df, path):
        written.append(path)
        real_write(df, path)

    name = loader.uuid.uuid4().hex
    monkeypatch.setattr(loads, "tree_fingerprint", lambda tree: name)  # a load of its own in the shared folder
    monkeypatch.setattr(loader, "write_table", stop_at_second)
    with pytest.raises(RuntimeError):
        loads.load_dataset_restart(spark, root)
    monkeypatch.setattr(loader, "write_table", count_writes)
    first = _counts(loads.load_dataset_restart(spark, root))
    assert [p.rsplit("/", 1)[1] for p in written] == ["track_point", "activity", "gps_user"]
    assert first == _counts(loads.load_dataset_restart(spark, root)) and len(written) == 3


def test_fingerprint_follows_the_files(spark):
    trees = [loads.read_raw_tree(spark, data_dir(s)) for s in ("sf0.001", "sf0.001", "sf0.01")]
    a, b, c = map(loads.tree_fingerprint, trees)
    assert a == b != c
