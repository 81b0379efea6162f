"""Published versions of a store: adopt existing tables as one, and compare any two."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailscope.schema import STORE_TABLES
from trailscope.sources import loader
from trailscope.sources.store import Store


def adopt_store(spark: SparkSession, paths: dict[str, list[str]], store_dir: str) -> int:
    """Publish tables that lie elsewhere as the next version of ``store_dir``, without copying them; return its number."""
    n_rows, max_id = {}, {}
    for name in loader.TABLE_ORDER:
        table = spark.read.schema(STORE_TABLES[name]).parquet(*paths[name])
        row = table.agg(F.count(F.lit(1)), F.max("id") if name != "gps_user" else F.lit(None).cast("long")).first()
        n_rows[name], max_id[name] = row[0], row[1]
    version = uuid.uuid4().hex
    number = loader.next_number(loader.latest_commit(spark, store_dir))
    loader.publish(spark, store_dir, loader.Commit(version, version, paths, n_rows, max_id, number))
    return number


def contents(store: Store) -> dict[str, DataFrame]:
    """The rows of each table without their keys: user_id first, then what the row says."""
    owners = store.activity.select(F.col("id").alias("activity_id"), "user_id")
    return {
        "gps_user": store.gps_user.select(F.col("id").alias("user_id"), "has_labels"),
        "activity": store.activity.select("user_id", "transportation_mode", "start_date_time", "end_date_time"),
        "track_point": store.track_point.join(owners, "activity_id").select("user_id", "lat", "lon", "altitude", "date_days", "date_time"),
    }


def store_changes(older: Store, newer: Store) -> DataFrame:
    """Rows that only one version has, per table and user: table_name, user_id, n_added, n_dropped.

    Rows compare by content, nulls being equal, and match one to one. Each table
    is grouped once by its whole content, so a user with very many rows is spread.
    """
    before, after = contents(older), contents(newer)
    changes = None
    for name in loader.TABLE_ORDER:
        both = before[name].withColumn("more", F.lit(-1)).union(after[name].withColumn("more", F.lit(1)))
        rows = both.groupBy(*before[name].columns).agg(F.sum("more").alias("more")).where("more <> 0")
        per_user = rows.groupBy("user_id").agg(
            F.sum(F.greatest("more", F.lit(0))).alias("n_added"), F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("n_dropped")
        )
        part = per_user.select(F.lit(name).alias("table_name"), "user_id", "n_added", "n_dropped")
        changes = part if changes is None else changes.union(part)
    return changes
