"""Structured Streaming jobs: loading arriving trajectory files, and keeping
gap counts and daily distances current while track points arrive.

Every job runs a streaming query with a checkpoint in the output folder, so a
stopped job restarts where it left off. Outputs are written by
``foreachBatch`` into exactly-once sinks (:mod:`trailscope.streaming.batches`
and the store commit log), and each job returns the current result as a batch
DataFrame over what has been committed.

The ``(spark, root)`` functions read the tables under ``root`` as streams
(``maxFilesPerTrigger`` bounds a micro-batch) and run with an
``availableNow`` trigger: they consume what is there and stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailscope.functions.time import seconds_between
from trailscope.operators.movement import long_gap_seconds
from trailscope.operators.segments import BLOCK_SIZE, successor_pairs, track_segments
from trailscope.schema import RAW_FILE, STORE_TABLES, TRACK_POINT
from trailscope.sources import loader, raw
from trailscope.sources.store import Store, read_raw_tree, read_table, table_path
from trailscope.streaming import batches

POINT_COLUMNS = ["id", "lat", "lon", "date_time"]
STORED_STEP = "id long, lat double, lon double, date_time timestamp_ntz, next_id long, block long, first boolean, batch_id long"
LOAD_ACTIVITY_COLUMNS = [
    "id", "user_id", "file_name", "transportation_mode", "start_date_time", "end_date_time", "n_points",
]


def stream_source(root: str, name: str) -> str:
    """Path pattern a file stream reads for a table kept as ``<root>/<name>.parquet``."""
    return table_path(root, name) + "*"


def _run(query_builder, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------- loading files

LOADED_ACTIVITY = (
    "id bigint, user_id string, file_name string, transportation_mode string, "
    "start_date_time timestamp_ntz, end_date_time timestamp_ntz, n_points bigint"
)


def start_trajectory_load(
    files: DataFrame,
    user_dir: DataFrame,
    labeled_id_line: DataFrame,
    label_file: DataFrame,
    store_dir: str,
    max_points: int = raw.MAX_POINTS,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each micro-batch of (path, text) trajectory files to a streamed store.

    Each batch writes the users not stored yet, its points, and the
    activities derived from them (the text is parsed once), into folders of
    its own, checks them against the stored users, and becomes
    visible through one row of the store's batch log, which also records the
    batch's largest ids so the next batch places its ids above them. A
    replayed batch finds its log row and is skipped.
    """
    spark = files.sparkSession
    users_dir = f"{store_dir}/gps_user"
    all_users = raw.load_users(user_dir, labeled_id_line)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        if batches.is_logged(spark, store_dir, batch_id):
            return
        largest = batches.largest_figures(spark, store_dir, ["activity", "track_point"])
        a_base = (largest["activity"] or 0) + 1
        p_base = (largest["track_point"] or 0) + 1
        pts = raw.load_track_points(user_dir, batch, max_points, a_base, p_base)
        attempt = batches.new_attempt()
        user_path = batches.batch_path(users_dir, batch_id, attempt)
        stored = batches.read_batches(spark, users_dir, STORE_TABLES["gps_user"], log_dir=store_dir)
        loader.write_table(all_users.join(stored, "id", "left_anti"), user_path)
        act_path = batches.batch_path(f"{store_dir}/activity", batch_id, attempt)
        pt_path = batches.batch_path(f"{store_dir}/track_point", batch_id, attempt)
        loader.write_table(pts.select(*[f.name for f in TRACK_POINT.fields]), pt_path)
        written = spark.read.schema(TRACK_POINT).parquet(pt_path)
        acts = raw.activities_from_points(written, raw.file_index(batch, a_base), label_file)
        loader.write_table(acts.select(*LOAD_ACTIVITY_COLUMNS), act_path)
        _, top = loader.check_tables(
            {
                "gps_user": stored.unionByName(spark.read.schema(STORE_TABLES["gps_user"]).parquet(user_path)),
                "activity": spark.read.schema(STORE_TABLES["activity"]).parquet(act_path),
                "track_point": spark.read.schema(STORE_TABLES["track_point"]).parquet(pt_path),
            }
        )
        batches.log_batch(spark, store_dir, batch_id, attempt, {"activity": top["activity"], "track_point": top["track_point"]})

    builder = files.writeStream.foreachBatch(load_batch)
    return _run(builder, f"{store_dir}/_checkpoints/trajectory_load", available_now)


def read_stream_store(spark: SparkSession, store_dir: str) -> Store:
    """The store a streamed load has committed so far."""
    return Store(
        batches.read_batches(spark, f"{store_dir}/gps_user", STORE_TABLES["gps_user"], log_dir=store_dir),
        batches.read_batches(spark, f"{store_dir}/activity", STORE_TABLES["activity"], log_dir=store_dir),
        batches.read_batches(spark, f"{store_dir}/track_point", STORE_TABLES["track_point"], log_dir=store_dir),
    )


def loaded_activities(spark: SparkSession, store_dir: str) -> DataFrame:
    """Activities appended by the stream so far, with file name and point count."""
    return batches.read_batches(spark, f"{store_dir}/activity", LOADED_ACTIVITY, log_dir=store_dir)


def stream_load_trajectory_files(
    spark: SparkSession,
    root: str,
    store_dir: str | None = None,
    max_points: int = raw.MAX_POINTS,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Load the trajectory files under ``root`` as a stream; return the loaded activities."""
    target = store_dir or loader.new_store_dir(spark, "trailscope-stream-store")
    tree = read_raw_tree(spark, root)
    files = (
        spark.readStream.schema(RAW_FILE)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(stream_source(root, "trajectory_file"))
    )
    q = start_trajectory_load(files, tree.user_dir, tree.labeled_id_line, tree.label_file, target, max_points)
    q.awaitTermination()
    return loaded_activities(spark, target)


# ---------------------------------------------------------------- figures of activities


def start_activity_figures(
    points: DataFrame, measure: Callable[..., DataFrame], out_dir: str, activity: DataFrame | None = None, available_now: bool = True
) -> StreamingQuery:
    """Keep ``measure``, a figure of each step of an activity, current while points stream in, in any order.

    A batch stores each of its points once, with the figure of the step to the
    next point of the batch in the same block of ids: one shuffle and one write,
    whatever has arrived before. Readers add the steps between blocks and between
    batches (:func:`current_figures`). One log row makes a batch visible, once.
    Only points of ``activity`` are kept, if it is given.
    """
    spark = points.sparkSession
    target = f"{out_dir}/steps"
    begun: set[int] = set()

    def update(batch: DataFrame, batch_id: int) -> None:
        # Only the first batch after a start can be a repeated one.
        if not begun and batches.is_logged(spark, target, batch_id):
            return
        begun.add(batch_id)
        if activity is not None:
            batch = batch.join(activity.select(F.col("id").alias("activity_id")), "activity_id", "left_semi")
        attempt = batches.new_attempt()
        loader.write_table(measure(batch, by_block=True), batches.batch_path(target, batch_id, attempt))
        batches.log_batch(spark, target, batch_id, attempt)

    return _run(points.writeStream.foreachBatch(update), f"{out_dir}/_checkpoints/steps", available_now)


def current_figures(spark: SparkSession, out_dir: str, schema: str, keys: list[str], value: str, measure: Callable[..., DataFrame]) -> DataFrame:
    """``value`` of each key, summed over the steps between all points that have arrived.

    Where the blocks of an activity's batches follow each other by id, the stored
    steps count, with those from one block to the next. An activity whose batches
    overlap is measured from its stored points.
    """
    steps = batches.read_batches(spark, f"{out_dir}/steps", f"{schema}, {STORED_STEP}")
    point = F.struct(*POINT_COLUMNS)
    ends = steps.where("first OR next_id IS NULL").groupBy("activity_id", "batch_id", "block")
    order = Window.partitionBy("activity_id").orderBy("first.id", "last.id")
    so_far = F.max("last.id").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = ends.agg(F.min(point).alias("first"), F.max(point).alias("last")).select(
        "activity_id", "first", F.lag("last").over(order).alias("before"), (F.col("first.id") <= so_far).alias("overlaps")
    )
    mixed = runs.where("overlaps").select("activity_id").distinct()
    # Each pair of neighbouring blocks is measured as an activity of two points.
    pairs = runs.where(F.col("before").isNotNull()).join(mixed, "activity_id", "left_anti").select(
        F.struct("activity_id", "first.id").alias("activity_id"), F.inline(F.array("before", "first"))
    )
    between = measure(pairs).withColumn("activity_id", F.col("activity_id.activity_id"))
    anew = measure(steps.select("activity_id", *POINT_COLUMNS).join(mixed, "activity_id", "left_semi"))
    # Summed up before the join, which then moves few rows.
    within = steps.where("next_id IS NOT NULL").groupBy(*keys).agg(F.sum(value).alias(value)).join(mixed, "activity_id", "left_anti")
    found = within.unionByName(between.select(*keys, value)).unionByName(anew.select(*keys, value))
    return found.groupBy(*keys).agg(F.sum(value).alias(value))


def _point_stream(spark: SparkSession, root: str, max_files_per_trigger: int) -> DataFrame:
    source = spark.readStream.schema(TRACK_POINT).option("maxFilesPerTrigger", max_files_per_trigger)
    return source.parquet(stream_source(root, "track_point"))


def stream_invalid_activities_per_user(
    spark: SparkSession, root: str, out_dir: str | None = None, minutes: int = 5, max_files_per_trigger: int = 1,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Stream the track points under ``root``; return per-user invalid-activity counts."""
    target = out_dir or loader.new_store_dir(spark, "trailscope-stream-gaps")
    activity = read_table(spark, root, "activity")

    def long_gaps(points: DataFrame, by_block: bool = False) -> DataFrame:
        is_long = seconds_between("date_time", "next_date_time") >= long_gap_seconds(minutes)
        steps = successor_pairs(points, ["date_time", "lat", "lon"], block_size, keep_last=by_block, by_block=by_block)
        return steps.withColumn("n_long_gaps", is_long.cast("long")).drop("next_date_time", "next_lat", "next_lon")

    start_activity_figures(_point_stream(spark, root, max_files_per_trigger), long_gaps, target).awaitTermination()
    figures = current_figures(spark, target, "activity_id long, n_long_gaps long", ["activity_id"], "n_long_gaps", long_gaps)
    invalid = figures.where("n_long_gaps > 0")
    owners = activity.select(F.col("id").alias("activity_id"), "user_id")
    return invalid.join(owners, "activity_id").groupBy("user_id").agg(F.count_distinct("activity_id").alias("invalid_activities"))


def stream_daily_distance_by_user_mode(
    spark: SparkSession, root: str, out_dir: str | None = None, max_files_per_trigger: int = 1, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Stream the track points under ``root``; return kilometres per user, mode and day."""
    target = out_dir or loader.new_store_dir(spark, "trailscope-stream-daily")
    labelled = read_table(spark, root, "activity").where(F.col("transportation_mode").isNotNull())

    def daily_km(points: DataFrame, by_block: bool = False) -> DataFrame:
        steps = track_segments(points, block_size=block_size, by_block=by_block).withColumn("travel_date", F.to_date("date_time"))
        names = {"point_id": "id", "next_point_id": "next_id", "distance_km": "km"}
        return steps.withColumnsRenamed(names).drop("next_date_time", "gap_seconds")

    start_activity_figures(_point_stream(spark, root, max_files_per_trigger), daily_km, target, labelled).awaitTermination()
    daily = current_figures(spark, target, "activity_id long, travel_date date, km double", ["activity_id", "travel_date"], "km", daily_km)
    owners = labelled.select(F.col("id").alias("activity_id"), "user_id", "transportation_mode")
    return daily.join(owners, "activity_id").groupBy("user_id", "transportation_mode", "travel_date").agg(F.sum("km").alias("total_km"))


# ---------------------------------------------------------------- recording sessions

SESSION = "user_id string, session_start timestamp_ntz, session_end timestamp_ntz, n_points long"


def joined_sessions(parts: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Join the sessions of each key that are less than ``gap_seconds`` apart or overlap.

    Two parts may overlap when late points fall between earlier ones. All their
    points are then one session, so parts can be joined in any order.
    """
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    so_far = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = so_far.isNull() | (seconds_between(so_far, "session_start") >= gap_seconds)
    numbered = parts.withColumn("begins", begins).withColumn("nth", F.count_if("begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "nth").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("n_points").alias("n_points")
    ).drop("nth")


def start_recording_sessions(points: DataFrame, activity: DataFrame, out_dir: str, gap_seconds: int = 360, available_now: bool = True) -> StreamingQuery:
    """Keep each user's recording sessions while points stream in, in any order.

    A batch stores only the sessions its own points make up. Readers join them
    with those of all other batches (:func:`recording_sessions`), so nothing waits
    for late points and none is refused.
    """
    owners = activity.select(F.col("id").alias("activity_id"), "user_id")

    def update(batch: DataFrame, batch_id: int) -> None:
        at = F.col("date_time")
        rows = batch.where(at.isNotNull()).join(owners, "activity_id")
        single = rows.select("user_id", F.to_date(at).alias("day"), at.alias("session_start"), at.alias("session_end"), F.lit(1).alias("n_points"))
        # Days first, so that a user with very many points is not sorted in one task.
        daily = joined_sessions(single, ["user_id", "day"], gap_seconds)
        batches.append_batch(joined_sessions(daily, ["user_id"], gap_seconds), f"{out_dir}/sessions", batch_id)

    return _run(points.writeStream.foreachBatch(update), f"{out_dir}/_checkpoints/sessions", available_now)


def recording_sessions(spark: SparkSession, out_dir: str, gap_seconds: int = 360) -> DataFrame:
    """The sessions of all points that have arrived: user_id, session_start, session_end, n_points."""
    return joined_sessions(batches.read_batches(spark, f"{out_dir}/sessions", SESSION), ["user_id"], gap_seconds)


def stream_recording_sessions(
    spark: SparkSession, root: str, out_dir: str | None = None, gap_seconds: int = 360, max_files_per_trigger: int = 1
) -> DataFrame:
    """Stream the track points under ``root``; return each user's recording sessions, cut at pauses of ``gap_seconds``."""
    target = out_dir or loader.new_store_dir(spark, "trailscope-stream-sessions")
    activity = read_table(spark, root, "activity")
    start_recording_sessions(_point_stream(spark, root, max_files_per_trigger), activity, target, gap_seconds).awaitTermination()
    return recording_sessions(spark, target, gap_seconds)


RECORDING_SESSIONS_SQL = """
WITH points AS (SELECT a.user_id, p.date_time, lag(p.date_time) OVER (PARTITION BY a.user_id ORDER BY p.date_time) AS earlier
                FROM track_point p JOIN activity a ON a.id = p.activity_id),
numbered AS (SELECT *, sum(CASE WHEN earlier IS NULL OR epoch(date_time) - epoch(earlier) >= 360 THEN 1 ELSE 0 END)
                       OVER (PARTITION BY user_id ORDER BY date_time) AS nth FROM points)
SELECT user_id, min(date_time) AS session_start, max(date_time) AS session_end, count(*) AS n_points FROM numbered GROUP BY user_id, nth
"""
