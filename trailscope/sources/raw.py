"""Parsing the raw tree into users, labels, activities and track points.

The raw tree is a folder per user under ``Data/``. A user folder may hold a
``labels.txt`` (a header line, then ``start TAB end TAB mode`` lines) and a
``Trajectory/`` folder of ``.plt`` files (six preamble lines, then
``lat,lon,0,altitude,date_days,date,time`` lines). Here those arrive as tables:
``user_dir(name)``, ``labeled_id_line(line_no, text)`` and whole files as
``label_file(path, text)`` and ``trajectory_file(path, text)``.

Each trajectory file is split into its data rows inside its own row (array
functions: split, drop the preamble, drop blank lines); the point cap is
applied inside the ``posexplode`` that turns data rows into point rows and
keeps file order as ``seq``. Rows are validated and parsed by code-generated
expressions. An activity's bounds and size come from its first and last data
rows and a hash aggregate over its point rows, which all sit in one task, so
only one row per file leaves the task. A writing load derives activities from
its written points instead, so the text is parsed once.

Ids. A file's key comes from the paths alone: files fall into a fixed number of
buckets by a hash of their path and are numbered within the bucket in path
order. The key is unique, close to dense, and the same in every job that reads
the same files, however their scan is split. Files that share a path get keys of
their own, in the order of their texts' hashes. Activity id = base + key; point
id = point base + key x stride + seq, with the stride a power of two above the
point cap, so a file's point ids are consecutive in file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailscope.functions.text import ID_WS_CHARS, split_lines, strip_ws

# Default largest number of data rows a trajectory file may have to be loaded.
MAX_POINTS = 2500
# Number of preamble lines at the top of a trajectory file.
PREAMBLE_LINES = 6
# Groups in which files are numbered; fixed, because keys depend on it.
KEY_BUCKETS = 4096

LABEL_PATH = "^Data/([^/]+)/labels\\.txt$"
TRAJECTORY_PATH = "^Data/([^/]+)/Trajectory/(.+)$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def point_id_stride(max_points: int) -> int:
    """Power of two above ``max_points``: the id room of one activity's points."""
    return 1 << max(int(max_points), 1).bit_length()


# ---------------------------------------------------------------- users


def load_users(user_dir: DataFrame, labeled_id_line: DataFrame) -> DataFrame:
    """One row per folder name; ``has_labels`` when a stripped list line equals it."""
    names = user_dir.where(F.col("name").isNotNull()).select(F.col("name").alias("id")).distinct()
    listed = (
        labeled_id_line.select(strip_ws("text", ID_WS_CHARS).alias("id"))
        .where(F.col("id") != "")
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    return names.join(listed, "id", "left").select(
        "id", F.coalesce(F.col("listed"), F.lit(False)).alias("has_labels")
    )


# ---------------------------------------------------------------- labels


def label_lines(label_file: DataFrame) -> DataFrame:
    """Every label line of every labels file: user, line number, span and mode.

    The header (first line) and lines blank after stripping are skipped. A
    line that does not split into exactly three TAB-separated fields fails
    the job, as does a time that does not parse.
    """
    lines = label_file.select(
        F.regexp_extract("path", LABEL_PATH, 1).alias("user_id"),
        F.posexplode(split_lines("text")).alias("line_no", "raw"),
    )
    body = lines.where(F.col("line_no") > 0).select(
        "user_id", F.col("line_no").cast("long").alias("line_no"), strip_ws("raw").alias("line")
    ).where(F.col("line") != "")
    fields = F.split("line", "\t", -1)
    checked = F.when(F.size(fields) == 3, fields).otherwise(
        F.raise_error(F.concat(F.lit("label line does not have 3 fields: "), F.col("line")))
    )
    parsed = body.select("user_id", "line_no", checked.alias("f"))
    return parsed.select(
        "user_id",
        "line_no",
        _label_time(F.col("f")[0]).alias("start_date_time"),
        _label_time(F.col("f")[1]).alias("end_date_time"),
        F.col("f")[2].alias("transportation_mode"),
    )


def _time(text: Column) -> Column:
    """A wall-clock time; anything else fails the job, whatever the session's ANSI setting."""
    wrong = F.raise_error(F.concat(F.lit("not a time: "), F.coalesce(text, F.lit("null"))))
    return F.coalesce(F.to_timestamp_ntz(text, F.lit(TIMESTAMP_FORMAT)), wrong.cast("timestamp_ntz"))


def _label_time(c: Column) -> Column:
    return _time(F.translate(c, "/", "-"))


def parse_labels(label_file: DataFrame) -> DataFrame:
    """One label per (user, start, end); when a file repeats a span, its last line wins."""
    return (
        label_lines(label_file)
        .groupBy("user_id", "start_date_time", "end_date_time")
        .agg(F.max_by("transportation_mode", "line_no").alias("transportation_mode"))
    )


# ---------------------------------------------------------------- trajectories


def file_keys(trajectory_file: DataFrame, user_dir: DataFrame | None = None) -> DataFrame:
    """(path, first_key, n_files) of every path, or of those that lie in a ``user_dir`` folder.

    Only the path column is read. Keys do not depend on ``user_dir``. The files
    of one path have the keys that :func:`nth_key` counts up from its first.
    """
    bucket = F.pmod(F.xxhash64("path"), F.lit(KEY_BUCKETS))
    paths = trajectory_file.groupBy("path").agg(F.count(F.lit(1)).alias("n_files")).withColumn("bucket", bucket)
    before = F.sum("n_files").over(Window.partitionBy("bucket").orderBy("path").rowsBetween(Window.unboundedPreceding, -1))
    keys = paths.select("path", (F.coalesce(before, F.lit(0)) * KEY_BUCKETS + F.col("bucket")).alias("first_key"), "n_files")
    if user_dir is None:
        return keys
    users = user_dir.select(F.col("name").alias("user_id"))
    owned = keys.withColumn("user_id", F.regexp_extract("path", TRAJECTORY_PATH, 1)).join(users, "user_id", "left_semi")
    return owned.select("path", "first_key", "n_files")


def nth_key(nth: Column) -> Column:
    """Key of the ``nth`` file (from 1) of a path."""
    return F.col("first_key") + (nth - 1) * KEY_BUCKETS


def _nth_of_path(text_hash: Column) -> Column:
    """Number of a file (from 1) among those of its path; files with one text are interchangeable."""
    return F.row_number().over(Window.partitionBy("path").orderBy(text_hash))


def data_rows(text: Column) -> Column:
    """The data rows of a trajectory file, in file order: the lines after the
    preamble that are not blank once outer white space is removed."""
    lines = split_lines(text)
    after_preamble = F.slice(lines, PREAMBLE_LINES + 1, F.greatest(F.size(lines), F.lit(1)))
    return F.filter(after_preamble, lambda ln: strip_ws(ln) != "")


def _owner(path: str = "path") -> list[Column]:
    return [F.regexp_extract(path, TRAJECTORY_PATH, i).alias(n) for i, n in ((1, "user_id"), (2, "file_name"))]


def only_when(condition: Column) -> Column:
    """A generator that keeps a row when ``condition`` holds.

    Used in place of ``where`` right after an expensive projection: a filter
    would be pushed below that projection and evaluate its expressions twice,
    while a generator stays where it is.
    """
    return F.explode(F.when(condition, F.array(F.lit(True))))


def skipped_trajectory_files(trajectory_file: DataFrame, max_points: int = MAX_POINTS) -> DataFrame:
    """Files the load leaves out: more than ``max_points`` data rows, or none."""
    files = trajectory_file.select(*_owner(), data_rows(F.col("text")).alias("data")).withColumn("n_points", F.size("data").cast("long"))
    reason = (
        F.when(F.col("n_points") > F.lit(max_points), F.lit("too_many_points"))
        .when(F.col("n_points") == 0, F.lit("no_points"))
    )
    return files.select("user_id", "file_name", reason.alias("reason"), "n_points").select(
        "user_id", "file_name", "reason", "n_points", only_when(F.col("reason").isNotNull())
    ).drop("col")


def _fields(line: Column) -> Column:
    return F.split(strip_ws(line), ",", -1)


def is_number(field: Column) -> Column:
    """Whether a field is a decimal number. Spark's own cast would also take words such as NaN and suffixes such as 1d."""
    return F.trim(field).rlike(NUMBER)


def _number(field: Column) -> Column:
    """A field that ``_row_is_valid`` has accepted, as double; null when it is empty."""
    return F.trim(field).try_cast("double")


def _row_is_valid(line: Column) -> Column:
    """Seven fields with numbers for lat, lon, altitude and date_days; the first three may be empty."""
    f = _fields(line)
    valid = (F.size(f) == 7) & is_number(f[4])
    for i in (0, 1, 3):
        valid = valid & ((F.trim(f[i]) == "") | is_number(f[i]))
    return valid


def checked(line: Column) -> Column:
    """The line itself when it is a valid data row; otherwise the job fails."""
    return F.when(_row_is_valid(line), line).otherwise(
        F.raise_error(F.concat(F.lit("malformed trajectory row: "), line))
    )


def _row_time(line: Column) -> Column:
    f = _fields(line)
    return _time(F.concat_ws(" ", f[5], f[6]))


def file_lines(files: DataFrame, max_points: int = MAX_POINTS, keep_skipped: bool = False) -> DataFrame:
    """Data rows of the files with 1 to ``max_points`` of them, in file order.

    With ``keep_skipped``, each other file has one row without seq and line.

    Columns: those of ``files`` but its text, first_line, last_line (the file's
    first and last data rows), seq and line. The cap is applied inside the
    explode, so the parsed array is built once per file.
    """
    own = [c for c in files.columns if c != "text"]
    parsed = files.select(*own, data_rows(F.col("text")).alias("data"))
    within_cap = F.size("data").between(1, max_points)
    explode = F.posexplode_outer if keep_skipped else F.posexplode
    return parsed.select(
        *own,
        F.try_element_at("data", F.lit(1)).alias("first_line"),
        F.try_element_at("data", F.lit(-1)).alias("last_line"),
        explode(F.when(within_cap, F.col("data"))).alias("pos", "line"),
    ).select(*own, "first_line", "last_line", (F.col("pos") + 1).cast("int").alias("seq"), "line")


def activity_bounds(trajectory_file: DataFrame, user_dir: DataFrame, max_points: int = MAX_POINTS) -> DataFrame:
    """Key, owner, start, end and size of each kept file from its first and last data rows.

    A file's rows sit together in one task, so the partial hash aggregate
    leaves one short row per file before any shuffle; keys and folders are
    joined to those. Malformed rows are carried along and fail the job for kept
    files only. File order is kept, never sorted, so start may follow end.
    """
    malformed = F.when(~_row_is_valid(F.col("line")), F.col("line"))
    files = trajectory_file.select("path", "text", F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("file"))
    lines = file_lines(files, max_points, keep_skipped=True)
    # Times are read on every row, so an impossible one anywhere in a file counts as malformed too.
    f = _fields(F.col("line"))
    untimely = F.when(F.try_to_timestamp(F.concat_ws(" ", f[5], f[6]), F.lit(TIMESTAMP_FORMAT)).isNull(), F.col("line"))
    per_file = lines.groupBy("path", "text_hash", "file", "first_line", "last_line").agg(
        F.count("line").alias("n_points"), F.min(F.coalesce(malformed, untimely)).alias("malformed")
    )
    per_file = per_file.withColumn("nth", _nth_of_path(F.col("text_hash"))).where(F.col("n_points") > 0)
    kept = per_file.join(file_keys(trajectory_file, user_dir), "path")
    fine = F.when(F.col("malformed").isNull(), F.col("n_points")).otherwise(
        F.raise_error(F.concat(F.lit("malformed trajectory row: "), F.col("malformed")))
    )
    return kept.select(
        nth_key(F.col("nth")).alias("file_key"),
        *_owner(),
        fine.cast("long").alias("n_points"),
        _row_time(F.col("first_line")).alias("start_date_time"),
        _row_time(F.col("last_line")).alias("end_date_time"),
    )


def load_activities(
    user_dir: DataFrame,
    trajectory_file: DataFrame,
    label_file: DataFrame,
    max_points: int = MAX_POINTS,
    id_base: int | Column = 0,
) -> DataFrame:
    """One activity per kept file, with bounds, point count and matched mode.

    The mode is that of the label with the same user and exactly the same
    start and end; otherwise null. Only slim per-file rows reach the label join.
    """
    bounds = activity_bounds(trajectory_file, user_dir, max_points)
    labels = parse_labels(label_file)
    keys = ["user_id", "start_date_time", "end_date_time"]
    matched = bounds.join(labels, keys, "left")
    base = id_base if isinstance(id_base, Column) else F.lit(int(id_base))
    return matched.select(
        (base + F.col("file_key")).alias("id"),
        "user_id",
        "file_name",
        "transportation_mode",
        "start_date_time",
        "end_date_time",
        "n_points",
    )


def load_track_points(
    user_dir: DataFrame,
    trajectory_file: DataFrame,
    max_points: int = MAX_POINTS,
    activity_id_base: int | Column = 0,
    point_id_base: int | Column = 0,
) -> DataFrame:
    """One typed track point per data row of each kept file, linked to its activity.

    ``seq`` is the 1-based position among the file's data rows. Altitude is
    rounded half away from zero (492.5 gives 493, -776.5 gives -777); an empty
    field gives null. Coordinates and the -777 marker are kept as recorded. A
    malformed row fails the job. File texts meet their keys in a join on the
    path, which is uniform and also spreads the parsing.
    """
    stride = point_id_stride(max_points)
    a_base = activity_id_base if isinstance(activity_id_base, Column) else F.lit(int(activity_id_base))
    p_base = point_id_base if isinstance(point_id_base, Column) else F.lit(int(point_id_base))
    texts = trajectory_file.select("path", "text", _nth_of_path(F.xxhash64("text")).alias("nth"))
    files = texts.join(file_keys(trajectory_file, user_dir), "path")
    rows = file_lines(files.select(nth_key(F.col("nth")).alias("file_key"), *_owner(), "text"), max_points).select(
        "file_key", "user_id", "file_name", "seq", checked(F.col("line")).alias("line")
    )
    f = _fields(F.col("line"))
    return rows.select(
        (p_base + F.col("file_key") * F.lit(stride) + F.col("seq")).alias("id"),
        (a_base + F.col("file_key")).alias("activity_id"),
        "user_id",
        "file_name",
        "seq",
        _number(f[0]).alias("lat"),
        _number(f[1]).alias("lon"),
        F.round(_number(f[3])).cast("int").alias("altitude"),
        _number(f[4]).alias("date_days"),
        _row_time(F.col("line")).alias("date_time"),
    )


def file_index(trajectory_file: DataFrame, activity_id_base: int | Column = 0) -> DataFrame:
    """(activity_id, user_id, file_name) of every trajectory file, from the paths alone."""
    base = activity_id_base if isinstance(activity_id_base, Column) else F.lit(int(activity_id_base))
    files = file_keys(trajectory_file).select("path", "first_key", F.explode(F.sequence(F.lit(1), F.col("n_files"))).alias("nth"))
    return files.select((base + nth_key(F.col("nth"))).alias("activity_id"), *_owner())


def activities_from_points(track_point: DataFrame, files: DataFrame, label_file: DataFrame) -> DataFrame:
    """Activities of loaded track points: bounds and size per activity, owner and mode.

    For a load that has written its points already: the bounds are the times
    of the lowest and highest point id (first and last data rows), found by a
    partial aggregate over three columns, so the trajectory text is parsed
    only once per load. ``files`` is :func:`file_index` of the same files.
    """
    bounds = track_point.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min_by("date_time", "id").alias("start_date_time"),
        F.max_by("date_time", "id").alias("end_date_time"),
    )
    owned = bounds.join(files, "activity_id")
    keys = ["user_id", "start_date_time", "end_date_time"]
    return owned.join(parse_labels(label_file), keys, "left").select(
        F.col("activity_id").alias("id"),
        "user_id",
        "file_name",
        "transportation_mode",
        "start_date_time",
        "end_date_time",
        "n_points",
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Outer white space of a plain string strip, as a DuckDB character list.
_WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"
_ID_WS = "(' ' || chr(9) || chr(13) || chr(10))"

LOAD_USERS_SQL = f"""
SELECT DISTINCT d.name AS id,
       EXISTS (SELECT 1 FROM labeled_id_line l WHERE trim(l.text, {_ID_WS}) = d.name) AS has_labels
FROM user_dir d WHERE d.name IS NOT NULL
"""

LABEL_LINES_CTE = f"""
label_lines AS (
  SELECT user_id, i AS line_no, trim(line, {_WS}) AS line
  FROM (SELECT regexp_extract(path, '^Data/([^/]+)/labels\\.txt$', 1) AS user_id,
               generate_subscripts(string_split_regex(text, '\\r?\\n'), 1) AS i,
               unnest(string_split_regex(text, '\\r?\\n')) AS line
        FROM label_file)
  WHERE i > 1),
parsed_labels AS (
  SELECT user_id, line_no,
         strptime(replace(split_part(line, chr(9), 1), '/', '-'), '%Y-%m-%d %H:%M:%S') AS start_date_time,
         strptime(replace(split_part(line, chr(9), 2), '/', '-'), '%Y-%m-%d %H:%M:%S') AS end_date_time,
         split_part(line, chr(9), 3) AS transportation_mode
  FROM label_lines WHERE line <> '')
"""

PARSE_LABELS_SQL = f"""
WITH {LABEL_LINES_CTE}
SELECT user_id, start_date_time, end_date_time, arg_max(transportation_mode, line_no) AS transportation_mode
FROM parsed_labels GROUP BY user_id, start_date_time, end_date_time
"""

TRAJECTORY_FILES_CTE = f"""
traj AS (
  SELECT regexp_extract(path, '^Data/([^/]+)/Trajectory/(.+)$', 1) AS user_id,
         regexp_extract(path, '^Data/([^/]+)/Trajectory/(.+)$', 2) AS file_name,
         list_filter(string_split_regex(text, '\\r?\\n')[7:], lambda x: trim(x, {_WS}) <> '') AS data
  FROM trajectory_file)
"""

SKIPPED_TRAJECTORY_FILES_SQL = f"""
WITH {TRAJECTORY_FILES_CTE}
SELECT user_id, file_name,
       CASE WHEN len(data) > 2500 THEN 'too_many_points' ELSE 'no_points' END AS reason,
       CAST(len(data) AS BIGINT) AS n_points
FROM traj WHERE len(data) > 2500 OR len(data) = 0
"""

# Activities without their (open) id column.
LOAD_ACTIVITIES_WITHOUT_ID_SQL = f"""
WITH {TRAJECTORY_FILES_CTE}, {LABEL_LINES_CTE},
labels AS (SELECT user_id, start_date_time, end_date_time, arg_max(transportation_mode, line_no) AS mode
           FROM parsed_labels GROUP BY 1, 2, 3),
kept AS (
  SELECT user_id, file_name, CAST(len(data) AS BIGINT) AS n_points,
         strptime(split_part(trim(data[1], {_WS}), ',', 6) || ' ' || split_part(trim(data[1], {_WS}), ',', 7),
                  '%Y-%m-%d %H:%M:%S') AS start_date_time,
         strptime(split_part(trim(data[-1], {_WS}), ',', 6) || ' ' || split_part(trim(data[-1], {_WS}), ',', 7),
                  '%Y-%m-%d %H:%M:%S') AS end_date_time
  FROM traj WHERE len(data) BETWEEN 1 AND 2500 AND user_id IN (SELECT name FROM user_dir))
SELECT k.user_id, k.file_name, l.mode AS transportation_mode, k.start_date_time, k.end_date_time, k.n_points
FROM kept k LEFT JOIN labels l
  ON l.user_id = k.user_id AND l.start_date_time = k.start_date_time AND l.end_date_time = k.end_date_time
"""

# Track points without their (open) id and activity_id columns.
LOAD_TRACK_POINTS_WITHOUT_IDS_SQL = f"""
WITH {TRAJECTORY_FILES_CTE},
kept AS (SELECT * FROM traj WHERE len(data) BETWEEN 1 AND 2500 AND user_id IN (SELECT name FROM user_dir)),
rows AS (SELECT user_id, file_name, generate_subscripts(data, 1) AS seq, unnest(data) AS line FROM kept),
f AS (SELECT user_id, file_name, seq, string_split(trim(line, {_WS}), ',') AS v FROM rows)
SELECT user_id, file_name, CAST(seq AS INTEGER) AS seq,
       CAST(nullif(trim(v[1]), '') AS DOUBLE) AS lat, CAST(nullif(trim(v[2]), '') AS DOUBLE) AS lon,
       CAST(round(CAST(nullif(trim(v[4]), '') AS DOUBLE)) AS INTEGER) AS altitude,
       CAST(nullif(trim(v[5]), '') AS DOUBLE) AS date_days,
       strptime(v[6] || ' ' || v[7], '%Y-%m-%d %H:%M:%S') AS date_time
FROM f
"""
