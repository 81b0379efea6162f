"""Loads that clean on the way: a store fit for analysis, and deliveries with malformed files.

Both write fresh tables and leave what they read unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailscope.functions.text import split_lines, strip_ws
from trailscope.functions.time import seconds_between
from trailscope.operators.quality import dedupe_activities, out_of_range, points_of
from trailscope.schema import STORE_TABLES
from trailscope.sources import loader, raw
from trailscope.sources.store import Store

INVALID_ALTITUDE = -777
PIECE_COLUMNS = ["source_activity_id", "piece", "user_id", "transportation_mode", "start_date_time", "end_date_time", "n_points", "n_altitudes"]


def clean_points(activity: DataFrame, track_point: DataFrame, gap_seconds: int = 360) -> DataFrame:
    """Usable points of ``activity``, cut into pieces at recording gaps.

    Adds source_activity_id and piece (1, 2, ... in id order); activity_id
    becomes the id of the piece's first point, which no other piece can have.
    """
    altitude = F.when(F.col("altitude") != INVALID_ALTITUDE, F.col("altitude"))
    points = points_of(track_point, activity).where(~out_of_range()).withColumn("altitude", altitude)
    order = Window.partitionBy("activity_id").orderBy("id")
    gap = seconds_between(F.lag("date_time").over(order), F.col("date_time"))
    starts = F.when(F.lag("id").over(order).isNull() | (gap >= gap_seconds), F.col("id"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = points.withColumn("starts", starts)
    return marked.select(
        "id",
        F.last("starts", ignorenulls=True).over(so_far).alias("activity_id"),
        *(c for c in track_point.columns if c not in ("id", "activity_id")),
        F.col("activity_id").alias("source_activity_id"),
        F.count("starts").over(so_far).cast("int").alias("piece"),
    )


def build_clean_store(spark: SparkSession, store: Store, store_dir: str, gap_seconds: int = 360) -> DataFrame:
    """Publish a store without repeats, impossible coordinates and long gaps; return its activities.

    Repeated activities go first, then points outside the valid ranges; each
    activity is cut where the next point is ``gap_seconds`` or more later. All
    users stay.
    """
    number = loader.next_number(loader.latest_commit(spark, store_dir))
    version = uuid.uuid4().hex
    paths = {name: [f"{store_dir}/v-{version}/{name}"] for name in loader.TABLE_ORDER}
    kept = dedupe_activities(store.activity)
    points = clean_points(kept, store.track_point, gap_seconds)
    loader.write_table(points.select(STORE_TABLES["track_point"].names), paths["track_point"][0])
    # Grouping reuses the shuffle by source activity, so this pass only sorts and sums.
    pieces = points.groupBy("source_activity_id", "piece", F.col("activity_id").alias("id")).agg(
        F.min_by("date_time", "id").alias("start_date_time"),
        F.max_by("date_time", "id").alias("end_date_time"),
        F.count(F.lit(1)).alias("n_points"),
        F.count("altitude").alias("n_altitudes"),
    )
    owners = kept.select(F.col("id").alias("source_activity_id"), "user_id", "transportation_mode")
    origins = pieces.join(owners, "source_activity_id").select("id", *PIECE_COLUMNS)
    loader.write_table(origins, f"{store_dir}/v-{version}/activity_origin")
    written = spark.read.schema(origins.schema).parquet(f"{store_dir}/v-{version}/activity_origin")
    loader.write_table(written.select(STORE_TABLES["activity"].names), paths["activity"][0])
    loader.write_table(store.gps_user, paths["gps_user"][0])
    counts, top = loader.check_before_publish(spark, paths)
    loader.publish(spark, store_dir, loader.Commit(version, version, paths, counts, top, number))
    return written.select(*PIECE_COLUMNS)


# ---------------------------------------------------------------- deliveries with malformed files


def _well_formed(line: Column) -> Column:
    """Whether a data row has seven fields, numbers where they belong and an existing time."""
    f = F.split(strip_ws(line), ",", -1)
    good = (F.size(f) == 7) & raw.is_number(F.get(f, F.lit(4)))
    for i in (0, 1, 3):
        field = F.get(f, F.lit(i))
        good = good & ((F.trim(field) == "") | raw.is_number(field))
    time = F.try_to_timestamp(F.concat_ws(" ", F.get(f, F.lit(5)), F.get(f, F.lit(6))), F.lit(raw.TIMESTAMP_FORMAT))
    return F.coalesce(good & time.isNotNull(), F.lit(False))


def malformed_rows(files: DataFrame) -> DataFrame:
    """Every malformed data row of the trajectory files: path, line_no (from 1, over the whole file), text."""
    lines = files.select("path", F.posexplode(split_lines("text")).alias("at", "text"))
    rows = lines.where((F.col("at") >= raw.PREAMBLE_LINES) & (strip_ws("text") != ""))
    return rows.where(~_well_formed(F.col("text"))).select("path", (F.col("at") + 1).cast("long").alias("line_no"), "text")


def load_with_quarantine(spark: SparkSession, files: DataFrame, label_file: DataFrame, store_dir: str, max_points: int = raw.MAX_POINTS) -> DataFrame:
    """Load the well-formed files and set the malformed rows of the others aside; return one row per file.

    Writes ``activity``, ``track_point`` and ``quarantine`` into a new folder
    under ``store_dir``. A malformed row holds back its own file only.
    """
    base = f"{store_dir}/delivery-{uuid.uuid4().hex}"
    loader.write_table(malformed_rows(files), f"{base}/quarantine")
    bad = spark.read.schema("path string, line_no long, text string").parquet(f"{base}/quarantine")
    per_file = bad.groupBy("path").agg(F.count(F.lit(1)).alias("n_malformed"), F.min("line_no").alias("first_bad_line"))
    sizes = files.select("path", F.size(raw.data_rows(F.col("text"))).cast("long").alias("n_points"))
    status = (
        F.when(F.col("n_points") > max_points, "too_many_points")
        .when(F.col("n_points") == 0, "no_points")
        .when(F.col("n_malformed") > 0, "malformed")
        .otherwise("loaded")
    )
    report = sizes.join(per_file, "path", "left").select(
        "path",
        *(F.regexp_extract("path", raw.TRAJECTORY_PATH, i).alias(n) for i, n in ((1, "user_id"), (2, "file_name"))),
        status.alias("status"),
        "n_points",
        F.coalesce("n_malformed", F.lit(0)).cast("long").alias("n_malformed"),
        "first_bad_line",
    )
    loader.write_table(report, f"{base}/report")
    report = spark.read.schema(report.schema).parquet(f"{base}/report")
    loaded = report.where(F.col("status") == "loaded")
    fine = files.join(loaded.select("path"), "path", "left_semi")
    users = loaded.select(F.col("user_id").alias("name")).distinct()
    loader.write_table(raw.load_track_points(users, fine, max_points), f"{base}/track_point")
    points = spark.read.schema(STORE_TABLES["track_point"]).parquet(f"{base}/track_point")
    loader.write_table(raw.activities_from_points(points, raw.file_index(fine), label_file), f"{base}/activity")
    return report.drop("path")
