"""Runnable loads: read the raw tree (and store) under ``root`` and publish a store.

The store folder defaults to a fresh folder under the cluster's shared folder
(``spark.checkpoint.dir``); pass ``store_dir`` to load into a chosen place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailscope.operators.users import user_report
from trailscope.sources import cleaning, loader, raw, versions
from trailscope.sources.store import RawTree, Store, read_raw_tree, read_store, read_table
from trailscope.sources.tree import read_tree


def load_dataset(
    spark: SparkSession, root: str, store_dir: str | None = None, max_points: int = raw.MAX_POINTS, run_id: str | None = None
) -> DataFrame:
    """Load the whole raw tree into a store and return each table's row count."""
    target = store_dir or loader.new_store_dir(spark)
    return loader.load_dataset(spark, read_raw_tree(spark, root), target, max_points, run_id)


def load_dataset_restart(
    spark: SparkSession, root: str, store_dir: str | None = None, max_points: int = raw.MAX_POINTS, run_id: str | None = None
) -> DataFrame:
    """Finish a load that may have stopped part way, or return it when it is complete.

    Store folder and run id default to names derived from the tree's files
    (their paths, sizes and times), so calling this again for an unchanged tree
    continues the same load, and a changed tree starts a new one.
    """
    tree = read_raw_tree(spark, root)
    rid = run_id or f"load-{tree_fingerprint(tree)}"
    target = store_dir or f"{loader.shared_folder(spark)}/trailscope-{rid}"
    return loader.load_dataset(spark, tree, target, max_points, f"{rid}-{max_points}")


def tree_fingerprint(tree: RawTree) -> str:
    """Hex digest of the files that hold the raw tree's tables."""
    digest = 0
    for table in (tree.user_dir, tree.labeled_id_line, tree.label_file, tree.trajectory_file):
        file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        files = table.select(file.alias("file")).distinct()
        digest = (digest * 31 + (files.agg(F.bit_xor(F.xxhash64("file"))).first()[0] or 0)) % (1 << 64)
    return f"{digest:016x}"


def load_into_store(
    spark: SparkSession, root: str, store_dir: str | None = None, max_points: int = raw.MAX_POINTS, run_id: str | None = None
) -> DataFrame:
    """Append the raw tree under ``root`` to a store; return table sizes after it.

    A ``store_dir`` that holds a published store grows; otherwise the load adds
    to the store tables under ``root``.
    """
    target = store_dir or loader.new_store_dir(spark)
    return loader.load_into_store(
        spark, read_store(spark, root), loader.store_paths(root), read_raw_tree(spark, root), target, max_points, run_id
    )


def dedupe_activities(spark: SparkSession, root: str, store_dir: str | None = None, run_id: str | None = None) -> DataFrame:
    """Publish the store under ``root`` without repeated activities; return the kept activities."""
    target = store_dir or loader.new_store_dir(spark)
    return loader.dedupe_store(spark, read_store(spark, root), loader.store_paths(root), target, run_id)


def load_dataset_folder(
    spark: SparkSession, dataset_dir: str, store_dir: str, max_points: int = raw.MAX_POINTS, run_id: str | None = None
) -> DataFrame:
    """Load a dataset folder on disk (``labeled_ids.txt`` and ``Data/``) into a store."""
    return loader.load_dataset(spark, read_tree(spark, dataset_dir), store_dir, max_points, run_id)


def load_tree_in_batches(
    spark: SparkSession, root: str, batches: int = 3, store_dir: str | None = None, max_points: int = raw.MAX_POINTS
) -> DataFrame:
    """Append the raw tree to the store in ``batches`` loads, a share of the users each.

    Returns every user of the final store with the number of activities and points.
    """
    target = store_dir or loader.new_store_dir(spark)
    tree = read_raw_tree(spark, root)

    def share(table: DataFrame, user: Column, batch: int) -> DataFrame:
        return table.where(F.pmod(F.xxhash64(user), F.lit(batches)) == batch)

    for batch in range(batches):
        part = RawTree(
            share(tree.user_dir, F.col("name"), batch),
            tree.labeled_id_line,
            share(tree.label_file, F.regexp_extract("path", raw.LABEL_PATH, 1), batch),
            share(tree.trajectory_file, F.regexp_extract("path", raw.TRAJECTORY_PATH, 1), batch),
        )
        loader.load_into_store(spark, read_store(spark, root), loader.store_paths(root), part, target, max_points)
    return user_sizes(loader.read_published(spark, target))


def user_sizes(store: Store) -> DataFrame:
    """Every user with flag, number of activities and number of points."""
    points = store.track_point.groupBy("activity_id").agg(F.count(F.lit(1)).alias("n")).withColumnRenamed("activity_id", "id")
    per_user = store.activity.join(points, "id", "left").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_activities"), F.sum("n").alias("n_points")
    )
    users = store.gps_user.withColumnRenamed("id", "user_id").join(per_user, "user_id", "left")
    return users.select("user_id", "has_labels", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_activities", "n_points")))


def build_clean_store(spark: SparkSession, root: str, store_dir: str | None = None, gap_seconds: int = 360) -> DataFrame:
    """Publish a cleaned copy of the store under ``root``; return its activities with their origin."""
    return cleaning.build_clean_store(spark, read_store(spark, root), store_dir or loader.new_store_dir(spark), gap_seconds)


def store_changes(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """What cleaning changes: publishes the store under ``root`` and its cleaned copy as two versions, and compares them."""
    target = store_dir or loader.new_store_dir(spark)
    older = versions.adopt_store(spark, loader.store_paths(root), target)
    build_clean_store(spark, root, target)
    return versions.store_changes(loader.read_published(spark, target, older), loader.read_published(spark, target, older + 1))


def load_with_quarantine(spark: SparkSession, root: str, store_dir: str | None = None, max_points: int = raw.MAX_POINTS) -> DataFrame:
    """Load the later files under ``root``, malformed ones set aside; return one row per file."""
    files, labels = (read_table(spark, root, name) for name in ("incoming_file", "label_file"))
    return cleaning.load_with_quarantine(spark, files, labels, store_dir or loader.new_store_dir(spark), max_points)


def tree_user_report(spark: SparkSession, root: str, store_dir: str | None = None, max_points: int = raw.MAX_POINTS) -> DataFrame:
    """Load the raw tree under ``root``, then return one row per user with the standard analyses' answers."""
    target = store_dir or loader.new_store_dir(spark)
    load_dataset(spark, root, target, max_points)
    store = loader.read_published(spark, target)
    return user_report(store.gps_user, store.activity, store.track_point)
