"""Declared schemas of the store and of the raw-tree tables."""

from __future__ import annotations

from pyspark.sql import types as T

GPS_USER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("has_labels", T.BooleanType()),
    ]
)

ACTIVITY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("transportation_mode", T.StringType()),
        T.StructField("start_date_time", T.TimestampNTZType()),
        T.StructField("end_date_time", T.TimestampNTZType()),
    ]
)

TRACK_POINT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("activity_id", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("altitude", T.IntegerType()),
        T.StructField("date_days", T.DoubleType()),
        T.StructField("date_time", T.TimestampNTZType()),
    ]
)

USER_DIR = T.StructType([T.StructField("name", T.StringType())])

LABELED_ID_LINE = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

# label_file and trajectory_file share one shape: a path and the whole file text.
RAW_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

STORE_TABLES = {"gps_user": GPS_USER, "activity": ACTIVITY, "track_point": TRACK_POINT}
RAW_TABLES = {
    "user_dir": USER_DIR,
    "labeled_id_line": LABELED_ID_LINE,
    "label_file": RAW_FILE,
    "trajectory_file": RAW_FILE,
}
# incoming_file holds trajectory files delivered after the tree was collected.
ALL_TABLES = {**STORE_TABLES, **RAW_TABLES, "incoming_file": RAW_FILE}
