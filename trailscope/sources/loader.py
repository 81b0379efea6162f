"""Writing loads into a store folder, published all-or-nothing.

A store folder holds data folders written by loads and a ``_commits`` table.
A load writes its three tables into a fresh folder of its own, checks them,
and only then appends one commit record: three rows (one per table, with the
data paths that make up the table and its row count), written by one Spark
job. A job's output becomes visible only when the job commits, so readers see
either all three tables of a load or none of them; folders of a load that
stopped before its commit are never read.

A load carries a ``run_id``. Running a load again with the same ``run_id``
returns the published result when that run had committed; otherwise it takes
over the tables that run had finished and writes the rest, so a restart neither
loses nor duplicates rows. Finished tables that do not pass the checks are
written anew, once. An append (``load_into_store``) publishes the paths
of the newest commit plus its own, so stored files are never rewritten.

Commits are numbered. A load publishes the number after the newest commit it
started from; when two loads claim one number, the smaller version id wins and
the other load fails without effect, so no append gets lost.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailscope.operators.quality import check_constraints, dedupe_activities, points_of
from trailscope.schema import STORE_TABLES
from trailscope.sources import raw
from trailscope.sources.store import RawTree, Store, table_path

COMMITS = "_commits"
FINISHED = "_finished"
# Stands in the log of finished tables in place of a table's name when the checks turned its path down.
REJECTED = "rejected"
TABLE_ORDER = ("gps_user", "activity", "track_point")
# Rules that block publishing; the coordinate range is only reported.
BLOCKING_RULES = ("primary_key", "foreign_key", "not_null")

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("paths", T.ArrayType(T.StringType())),
        T.StructField("n_rows", T.LongType()),
        T.StructField("max_id", T.LongType()),
        T.StructField("number", T.LongType()),
    ]
)
FINISHED_SCHEMA = "run_id string, table_name string, path string"

RESULT_SCHEMA = "table_name string, n_rows bigint"


class LoadError(RuntimeError):
    """A load was rejected; nothing was published."""


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for job output, from ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise LoadError("set spark.checkpoint.dir to a folder every executor can reach, or pass store_dir")
    return folder.rstrip("/")


def new_store_dir(spark: SparkSession, prefix: str = "trailscope-store") -> str:
    """A fresh store folder under the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


# ---------------------------------------------------------------- commit log


@dataclass(frozen=True)
class Commit:
    run_id: str
    version: str
    paths: dict[str, list[str]]
    n_rows: dict[str, int]
    max_id: dict[str, int | None]
    number: int = 1


def _read_log(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:  # nothing logged yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def latest_commit(spark: SparkSession, store_dir: str, run_id: str | None = None, number: int | None = None) -> Commit | None:
    """The newest commit of the store, of one run, or the one with a number; ``None`` when there is none.

    Only the three rows of one commit reach the driver.
    """
    commits = _read_log(spark, f"{store_dir}/{COMMITS}", COMMIT_SCHEMA)
    if commits is None:
        return None
    valid = commits.groupBy("number").agg(F.min("version").alias("version"))
    commits = commits.join(valid, ["number", "version"])
    if run_id is not None:
        commits = commits.where(F.col("run_id") == run_id)
    if number is not None:
        commits = commits.where(F.col("number") == number)
    newest = commits.select("number").orderBy(F.desc("number")).limit(1)
    rows = commits.join(newest, "number").collect()
    if not rows:
        return None
    return Commit(
        run_id=rows[0]["run_id"],
        version=rows[0]["version"],
        paths={r["table_name"]: list(r["paths"]) for r in rows},
        n_rows={r["table_name"]: int(r["n_rows"]) for r in rows},
        max_id={r["table_name"]: r["max_id"] for r in rows},
        number=int(rows[0]["number"]),
    )


def next_number(commit: Commit | None) -> int:
    return commit.number + 1 if commit else 1


def publish(spark: SparkSession, store_dir: str, commit: Commit) -> None:
    """Append a commit; fails when another load has published since this one read the store."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows = [
        (commit.run_id, commit.version, now, name, commit.paths[name], commit.n_rows[name], commit.max_id.get(name), commit.number)
        for name in TABLE_ORDER
    ]
    spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store_dir}/{COMMITS}")
    newest = latest_commit(spark, store_dir, commit.run_id)
    if newest is None or newest.version != commit.version:
        raise LoadError("another load was published meanwhile; run this one again")


def read_published(spark: SparkSession, store_dir: str, number: int | None = None) -> Store:
    """The store as of its newest commit, or as of an earlier one."""
    commit = latest_commit(spark, store_dir, number=number)
    if commit is None:
        raise LoadError(f"nothing published in {store_dir}" + (f" as number {number}" if number is not None else ""))
    return Store(*(spark.read.schema(STORE_TABLES[n]).parquet(*commit.paths[n]) for n in TABLE_ORDER))


def commit_counts(spark: SparkSession, commit: Commit) -> DataFrame:
    """One row per table of a commit: table_name, n_rows."""
    return spark.createDataFrame([(n, commit.n_rows[n]) for n in TABLE_ORDER], RESULT_SCHEMA)


# ---------------------------------------------------------------- writing


def write_table(df: DataFrame, path: str) -> None:
    """Write one table of a load; a rerun always targets a fresh folder."""
    df.write.mode("errorifexists").parquet(path)


def check_before_publish(
    spark: SparkSession, paths: dict[str, list[str]]
) -> tuple[dict[str, int], dict[str, int | None]]:
    """Check written tables; return their row counts and largest numeric ids."""
    return check_tables({n: spark.read.schema(STORE_TABLES[n]).parquet(*paths[n]) for n in TABLE_ORDER})


def check_tables(tables: dict[str, DataFrame]) -> tuple[dict[str, int], dict[str, int | None]]:
    """Reject tables that break a key, reference or required-column rule; return sizes and largest ids."""
    report = check_constraints(tables["gps_user"], tables["activity"], tables["track_point"]).collect()
    broken = [(r.table_name, r.rule, r.violations) for r in report if r.rule in BLOCKING_RULES and r.violations]
    if broken:
        raise LoadError(f"load rejected, constraint violations: {broken}")
    sizes = None
    for n in TABLE_ORDER:
        top = F.max("id") if n != "gps_user" else F.lit(None).cast("long")
        part = tables[n].agg(F.count(F.lit(1)).alias("n_rows"), top.alias("max_id")).select(
            F.lit(n).alias("table_name"), "n_rows", "max_id"
        )
        sizes = part if sizes is None else sizes.unionByName(part)
    rows = sizes.collect()
    return {r.table_name: int(r.n_rows) for r in rows}, {r.table_name: r.max_id for r in rows}


def _store_columns(df: DataFrame, name: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in STORE_TABLES[name].fields])


def _log_finished(spark: SparkSession, store_dir: str, rows: list[tuple[str, str, str]]) -> None:
    spark.createDataFrame(rows, FINISHED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store_dir}/{FINISHED}")


def finished_tables(spark: SparkSession, store_dir: str, run_key: str) -> dict[str, str]:
    """Path of each table that earlier attempts of a run have finished, without rejected ones."""
    log = _read_log(spark, f"{store_dir}/{FINISHED}", FINISHED_SCHEMA)
    rows = [] if log is None else log.where(F.col("run_id") == run_key).collect()
    rejected = {r.path for r in rows if r.table_name == REJECTED}
    return {r.table_name: r.path for r in rows if r.path not in rejected}


def write_load(
    spark: SparkSession, tree: RawTree, store_dir: str, run_id: str, max_points: int = raw.MAX_POINTS,
    activity_id_base: int = 0, point_id_base: int = 0,
) -> tuple[dict[str, list[str]], dict[str, int], dict[str, int | None]]:
    """Write the three tables of a raw tree into the store folder and check them; return their paths, sizes and largest ids.

    Every finished table is logged under ``run_id`` and its id bases; a later
    call with the same ones writes only what is missing. Rejected tables are
    never taken over: when an earlier attempt wrote some of them, all are
    written anew and checked again.

    Points are parsed from the trajectory text and written first; activities
    are then derived from the written points and a path-only file index, so
    the text is parsed once.
    """
    run_key = f"{run_id}:{activity_id_base}:{point_id_base}:{max_points}"
    done = finished_tables(spark, store_dir, run_key)
    resumed = bool(done)

    def written_once(name: str, rows: DataFrame) -> str:
        if name not in done:
            done[name] = f"{store_dir}/v-{uuid.uuid4().hex}/{name}"
            write_table(_store_columns(rows, name), done[name])
            _log_finished(spark, store_dir, [(run_key, name, done[name])])
        return done[name]

    points = raw.load_track_points(tree.user_dir, tree.trajectory_file, max_points, activity_id_base, point_id_base)
    written = spark.read.schema(STORE_TABLES["track_point"]).parquet(written_once("track_point", points))
    files = raw.file_index(tree.trajectory_file, activity_id_base)
    written_once("activity", raw.activities_from_points(written, files, tree.label_file))
    written_once("gps_user", raw.load_users(tree.user_dir, tree.labeled_id_line))
    paths = {name: [done[name]] for name in TABLE_ORDER}
    try:
        return paths, *check_before_publish(spark, paths)
    except LoadError:
        _log_finished(spark, store_dir, [(run_key, REJECTED, path) for path in done.values()])
        if not resumed:
            raise
    return write_load(spark, tree, store_dir, run_id, max_points, activity_id_base, point_id_base)


def load_dataset(
    spark: SparkSession,
    tree: RawTree,
    store_dir: str,
    max_points: int = raw.MAX_POINTS,
    run_id: str | None = None,
) -> DataFrame:
    """Load a whole raw tree into the store folder and publish it; return table sizes.

    With the ``run_id`` of an earlier run, a committed run is returned as it
    was published, and an unfinished one is finished.
    """
    run_id = run_id or uuid.uuid4().hex
    done = latest_commit(spark, store_dir, run_id)
    if done is not None:
        return commit_counts(spark, done)
    number = next_number(latest_commit(spark, store_dir))
    paths, counts, top = write_load(spark, tree, store_dir, run_id, max_points)
    commit = Commit(run_id, uuid.uuid4().hex, paths, counts, top, number)
    publish(spark, store_dir, commit)
    return commit_counts(spark, commit)


def load_into_store(
    spark: SparkSession,
    store: Store,
    stored_paths: dict[str, list[str]],
    tree: RawTree,
    store_dir: str,
    max_points: int = raw.MAX_POINTS,
    run_id: str | None = None,
) -> DataFrame:
    """Append a raw tree to a store; stored rows and ids stay as they are.

    The newest commit in ``store_dir`` is what the load adds to; ``store`` and
    ``stored_paths`` count only for a folder without commits.
    New activity ids start above the largest stored activity id and new point
    ids above the largest stored point id. A folder name that already is a
    stored user rejects the whole batch before anything is written.
    """
    run_id = run_id or uuid.uuid4().hex
    done = latest_commit(spark, store_dir, run_id)
    if done is not None:
        return commit_counts(spark, done)
    current = latest_commit(spark, store_dir)
    if current is not None:
        store, stored_paths = read_published(spark, store_dir), current.paths
    clash = tree.user_dir.select(F.col("name").alias("id")).join(store.gps_user.select("id"), "id", "left_semi")
    clashing = [r.id for r in clash.limit(5).collect()]
    if clashing:
        raise LoadError(f"users already stored, batch rejected: {clashing}")
    top_activity = store.activity.agg(F.max("id")).collect()[0][0]
    top_point = store.track_point.agg(F.max("id")).collect()[0][0]
    a_base = (top_activity if top_activity is not None else 0) + 1
    p_base = (top_point if top_point is not None else 0) + 1
    new_paths, new_counts, new_top = write_load(spark, tree, store_dir, run_id, max_points, a_base, p_base)
    stored_counts = {n: store.table(n).count() for n in TABLE_ORDER}
    stored_top = {"gps_user": None, "activity": top_activity, "track_point": top_point}
    commit = Commit(
        run_id,
        uuid.uuid4().hex,
        {n: list(stored_paths[n]) + new_paths[n] for n in TABLE_ORDER},
        {n: stored_counts[n] + new_counts[n] for n in TABLE_ORDER},
        {n: larger_id(stored_top[n], new_top[n]) for n in TABLE_ORDER},
        next_number(current),
    )
    publish(spark, store_dir, commit)
    return commit_counts(spark, commit)


def dedupe_store(
    spark: SparkSession, store: Store, stored_paths: dict[str, list[str]], store_dir: str, run_id: str | None = None
) -> DataFrame:
    """Publish a store without repeated activities; return the kept activity rows.

    One activity of each group of repeats is kept (the lowest id) and the
    points of the dropped ones are left out. Users are kept as stored.
    """
    run_id = run_id or uuid.uuid4().hex
    done = latest_commit(spark, store_dir, run_id)
    if done is None:
        number = next_number(latest_commit(spark, store_dir))
        kept = dedupe_activities(store.activity)
        version = uuid.uuid4().hex
        base = f"{store_dir}/v-{version}"
        write_table(kept, f"{base}/activity")
        kept_written = spark.read.schema(STORE_TABLES["activity"]).parquet(f"{base}/activity")
        write_table(points_of(store.track_point, kept_written), f"{base}/track_point")
        paths = {
            "gps_user": list(stored_paths["gps_user"]),
            "activity": [f"{base}/activity"],
            "track_point": [f"{base}/track_point"],
        }
        counts, top = check_before_publish(spark, paths)
        done = Commit(run_id, version, paths, counts, top, number)
        publish(spark, store_dir, done)
    return spark.read.schema(STORE_TABLES["activity"]).parquet(*done.paths["activity"])


def larger_id(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else max(a, b)


def store_paths(root: str) -> dict[str, list[str]]:
    """Paths of the three store tables kept as ``<root>/<table>.parquet``."""
    return {n: [table_path(root, n)] for n in TABLE_ORDER}


# Reference queries (DuckDB) for the sizes a load returns, from the raw tables.
LOAD_DATASET_SQL = f"""
WITH {raw.TRAJECTORY_FILES_CTE},
kept AS (SELECT * FROM traj WHERE len(data) BETWEEN 1 AND 2500 AND user_id IN (SELECT name FROM user_dir))
SELECT 'gps_user' AS table_name, (SELECT count(DISTINCT name) FROM user_dir) AS n_rows
UNION ALL SELECT 'activity', (SELECT count(*) FROM kept)
UNION ALL SELECT 'track_point', (SELECT CAST(coalesce(sum(len(data)), 0) AS BIGINT) FROM kept)
"""

LOAD_INTO_STORE_SQL = f"""
WITH new AS ({LOAD_DATASET_SQL}),
stored AS (
  SELECT 'gps_user' AS table_name, count(*) AS n_rows FROM gps_user
  UNION ALL SELECT 'activity', count(*) FROM activity
  UNION ALL SELECT 'track_point', count(*) FROM track_point)
SELECT s.table_name, CAST(s.n_rows + n.n_rows AS BIGINT) AS n_rows
FROM stored s JOIN new n ON n.table_name = s.table_name
"""
