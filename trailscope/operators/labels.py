"""Checks on transport-mode labels and the labelled-user flag.

Labels apply by exact (user, start, end) match, whatever the user's
``has_labels`` flag says; these jobs report where labels and activities or
flags disagree. All joins are on slim per-label or per-file rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailscope.functions.time import seconds_between
from trailscope.sources import raw

SPAN = ["user_id", "start_date_time", "end_date_time"]


def conflicting_labels(label_file: DataFrame) -> DataFrame:
    """Spans a labels file states on more than one line, with the winning (last) mode."""
    return (
        raw.label_lines(label_file)
        .groupBy(*SPAN)
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("transportation_mode").alias("n_modes"),
            F.max_by("transportation_mode", "line_no").alias("winning_mode"),
        )
        .where(F.col("n_lines") > 1)
    )


def label_flag_mismatch(user_dir: DataFrame, labeled_id_line: DataFrame, label_file: DataFrame) -> DataFrame:
    """Users whose ``has_labels`` flag disagrees with having a ``labels.txt``."""
    users = raw.load_users(user_dir, labeled_id_line)
    files = (
        label_file.select(F.regexp_extract("path", raw.LABEL_PATH, 1).alias("id"))
        .where(F.col("id") != "")
        .distinct()
        .withColumn("has_file", F.lit(True))
    )
    joined = users.join(files, "id", "left").select(
        F.col("id").alias("user_id"), "has_labels", F.coalesce("has_file", F.lit(False)).alias("has_label_file")
    )
    return joined.where(F.col("has_labels") != F.col("has_label_file"))


def unmatched_labels(
    user_dir: DataFrame,
    label_file: DataFrame,
    trajectory_file: DataFrame,
    max_points: int = raw.MAX_POINTS,
) -> DataFrame:
    """Labels (after last-line-wins) that give no loaded activity its mode."""
    spans = raw.activity_bounds(trajectory_file, user_dir, max_points).select(*SPAN)
    return raw.parse_labels(label_file).join(spans, SPAN, "left_anti")


def label_coverage_per_user(
    user_dir: DataFrame,
    labeled_id_line: DataFrame,
    label_file: DataFrame,
    trajectory_file: DataFrame,
    max_points: int = raw.MAX_POINTS,
) -> DataFrame:
    """Per loaded user: activities, labelled activities, labels and unused labels.

    Activities are derived once; the labelled count comes from their matched
    modes and the unused labels from an anti-join on their spans.
    """
    users = raw.load_users(user_dir, labeled_id_line).withColumnRenamed("id", "user_id")
    activities = raw.load_activities(user_dir, trajectory_file, label_file, max_points)
    acts = activities.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_activities"),
        F.count("transportation_mode").alias("n_labelled"),
    )
    spans = activities.select(*SPAN).distinct().withColumn("matched", F.lit(True))
    per_label = raw.parse_labels(label_file).join(spans, SPAN, "left")
    label_counts = per_label.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.count_if(F.col("matched").isNull()).alias("n_unmatched"),
    )
    zero = F.lit(0).cast("long")
    counts = ("n_activities", "n_labelled", "n_labels", "n_unmatched")
    return (
        users.join(acts, "user_id", "left")
        .join(label_counts, "user_id", "left")
        .select("user_id", "has_labels", *[F.coalesce(F.col(c), zero).cast("long").alias(c) for c in counts])
    )


# Overlap search: buckets of 15 minutes, and seven sizes above, each 16 times the one before (the last holds all times).
SMALLEST_BUCKET, GROWTH, LARGEST = 900, 16, 7


def _bucketed(spans: DataFrame, levels: Column) -> DataFrame:
    """Each span once per bucket it touches at the given levels. Needs columns start and end (seconds)."""
    size = F.lit(SMALLEST_BUCKET) * F.pow(F.lit(GROWTH), F.col("level")).cast("long")
    touched = F.sequence(F.floor(F.col("start") / size), F.floor(F.col("end") / size))
    return spans.withColumn("level", F.explode(levels)).withColumn("bucket", F.explode(touched))


def _leveled(spans: DataFrame) -> DataFrame:
    """Spans that start before they end, with start, end (seconds) and own_level: the smallest buckets not shorter than they are."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    # A filter would move to where the files are read, and fail on times of files that the load leaves out.
    forward = raw.only_when(F.col("start_date_time") < F.col("end_date_time")).alias("forward")
    spans = spans.select("*", *(seconds_between(epoch, f"{at}_date_time").alias(at) for at in ("start", "end")), forward)
    level = F.ceil(F.log(F.greatest(F.col("end") - F.col("start"), F.lit(1)) / SMALLEST_BUCKET) / F.log(F.lit(GROWTH)))
    return spans.withColumn("own_level", F.greatest(F.lit(0), F.least(F.lit(LARGEST), level)).cast("int"))


def label_overlaps(activities: DataFrame, labels: DataFrame) -> DataFrame:
    """For activities without a mode, the label of the same user that covers most of their time.

    ``activities`` and ``labels`` are the results of :func:`raw.load_activities`
    and :func:`raw.parse_labels`. Equal overlaps go to the label that starts,
    then ends, earlier. Spans that do not start before they end overlap nothing.

    Spans meet in time buckets as long as the longer of the two, so a user with
    very many activities and labels compares each with its neighbours only.
    """
    acts = _leveled(activities.where("transportation_mode is null").select("user_id", "file_name", "start_date_time", "end_date_time"))
    named = _leveled(labels).select(
        "user_id", "own_level", "start", "end", F.struct("start_date_time", "end_date_time", "transportation_mode").alias("label")
    )
    own, longer = F.array("own_level"), F.sequence(F.col("own_level") + 1, F.lit(LARGEST))
    above = F.when(F.col("own_level") < LARGEST, longer)
    key = ["user_id", "level", "bucket"]
    pairs = [
        _bucketed(acts, F.sequence("own_level", F.lit(LARGEST))).alias("a").join(_bucketed(named, own).alias("l"), key),
        _bucketed(acts, own).alias("a").join(_bucketed(named, above).alias("l"), key),
    ]
    overlap = F.least("a.end", "l.end") - F.greatest("a.start", "l.start")
    found = [p.select("user_id", "file_name", "a.start_date_time", "a.end_date_time", "label", overlap.alias("seconds")) for p in pairs]
    best = F.min(F.struct((-F.col("seconds")).alias("less"), "label")).alias("best")
    covered = found[0].union(found[1]).where("seconds > 0").groupBy("user_id", "file_name", "start_date_time", "end_date_time").agg(best)
    return covered.select(
        "user_id",
        "file_name",
        "start_date_time",
        "end_date_time",
        F.col("best.label.start_date_time").alias("label_start"),
        F.col("best.label.end_date_time").alias("label_end"),
        F.col("best.label.transportation_mode").alias("transportation_mode"),
        (-F.col("best.less")).alias("overlap_seconds"),
    )


# Reference queries (DuckDB).
CONFLICTING_LABELS_SQL = f"""
WITH {raw.LABEL_LINES_CTE}
SELECT user_id, start_date_time, end_date_time, count(*) AS n_lines,
       count(DISTINCT transportation_mode) AS n_modes, arg_max(transportation_mode, line_no) AS winning_mode
FROM parsed_labels GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

LABEL_FLAG_MISMATCH_SQL = f"""
WITH users AS ({raw.LOAD_USERS_SQL}),
files AS (SELECT DISTINCT regexp_extract(path, '^Data/([^/]+)/labels\\.txt$', 1) AS id FROM label_file)
SELECT u.id AS user_id, u.has_labels, (f.id IS NOT NULL) AS has_label_file
FROM users u LEFT JOIN files f ON f.id = u.id
WHERE u.has_labels <> (f.id IS NOT NULL)
"""

UNMATCHED_LABELS_SQL = f"""
WITH acts AS ({raw.LOAD_ACTIVITIES_WITHOUT_ID_SQL}), {raw.LABEL_LINES_CTE},
labels AS (SELECT user_id, start_date_time, end_date_time, arg_max(transportation_mode, line_no) AS transportation_mode
           FROM parsed_labels GROUP BY 1, 2, 3)
SELECT * FROM labels l WHERE NOT EXISTS (
  SELECT 1 FROM acts a WHERE a.user_id = l.user_id AND a.start_date_time = l.start_date_time
                         AND a.end_date_time = l.end_date_time)
"""

LABEL_COVERAGE_PER_USER_SQL = f"""
WITH users AS ({raw.LOAD_USERS_SQL}),
acts AS ({raw.LOAD_ACTIVITIES_WITHOUT_ID_SQL}),
unmatched AS ({UNMATCHED_LABELS_SQL}),
labels AS ({raw.PARSE_LABELS_SQL})
SELECT u.id AS user_id, u.has_labels,
       (SELECT count(*) FROM acts a WHERE a.user_id = u.id) AS n_activities,
       (SELECT count(*) FROM acts a WHERE a.user_id = u.id AND a.transportation_mode IS NOT NULL) AS n_labelled,
       (SELECT count(*) FROM labels l WHERE l.user_id = u.id) AS n_labels,
       (SELECT count(*) FROM unmatched m WHERE m.user_id = u.id) AS n_unmatched
FROM users u
"""

LABEL_OVERLAPS_SQL = f"""
WITH acts AS ({raw.LOAD_ACTIVITIES_WITHOUT_ID_SQL}), labels AS ({raw.PARSE_LABELS_SQL}),
common AS (SELECT a.user_id, a.file_name, a.start_date_time, a.end_date_time, l.start_date_time AS label_start,
                    l.end_date_time AS label_end, l.transportation_mode,
                    CAST(epoch(least(a.end_date_time, l.end_date_time)) - epoch(greatest(a.start_date_time, l.start_date_time)) AS BIGINT) AS overlap_seconds
             FROM acts a JOIN labels l USING (user_id)
             WHERE a.transportation_mode IS NULL AND a.start_date_time < a.end_date_time AND l.start_date_time < l.end_date_time)
SELECT * FROM common WHERE overlap_seconds > 0
QUALIFY row_number() OVER (PARTITION BY user_id, file_name ORDER BY overlap_seconds DESC, label_start, label_end) = 1
"""
