"""Loading a dataset folder written to disk by the test (all content made up)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.test_ingest_edge_cases import T0, label_text, plt, point_line
from trailscope.plans import loads
from trailscope.sources import loader
from trailscope.sources.tree import read_tree


def _write(path: str, text: str, newline: str = "") -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline=newline) as fh:
        fh.write(text)


def test_folder_round_trip(spark, scratch):
    ds = os.path.join(scratch, "dataset")
    fmt = "%Y/%m/%d %H:%M:%S"
    _write(f"{ds}/labeled_ids.txt", "000\n 010\r\n\n")
    _write(f"{ds}/Data/000/Trajectory/20081023235800.plt", plt([point_line(0), point_line(1), point_line(2)], "\r\n"))
    _write(f"{ds}/Data/000/Trajectory/with space.plt", plt([point_line(7)]))
    end = T0 + dt.timedelta(seconds=120)
    _write(f"{ds}/Data/000/labels.txt", label_text([f"{T0:{fmt}}\t{end:{fmt}}\twalk"]))
    _write(f"{ds}/Data/001/Trajectory/20081023235800.plt", plt([point_line(3)] * 2600))
    _write(f"{ds}/Data/010/labels.txt", label_text([]))
    os.makedirs(f"{ds}/Data/020")  # a user without any file

    tree = read_tree(spark, ds)
    assert sorted(r.name for r in tree.user_dir.collect()) == ["000", "001", "010", "020"]
    assert sorted(r.path for r in tree.trajectory_file.collect()) == [
        "Data/000/Trajectory/20081023235800.plt",
        "Data/000/Trajectory/with space.plt",
        "Data/001/Trajectory/20081023235800.plt",
    ]
    store_dir = os.path.join(scratch, "store")
    counts = {r.table_name: r.n_rows for r in loads.load_dataset_folder(spark, ds, store_dir).collect()}
    assert counts == {"gps_user": 4, "activity": 2, "track_point": 4}
    store = loader.read_published(spark, store_dir)
    users = {r.id: r.has_labels for r in store.gps_user.collect()}
    assert users == {"000": True, "001": False, "010": True, "020": False}
    modes = sorted((r.transportation_mode or "") for r in store.activity.collect())
    assert modes == ["", "walk"]
    assert store.track_point.where(F.col("altitude") != 100).count() == 0
