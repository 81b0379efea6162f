"""How busy map zones are: hotspots, and visitors over any range of days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailscope.operators.stays import mapped_points

ZONE = ["lat_cell", "lon_cell"]
SKETCH_BITS = 12  # 4096 registers: a standard error of about 1.6 %


def zone_of(cells_per_degree: int) -> list[Column]:
    """The map zone of a point with valid coordinates, as lat_cell and lon_cell."""
    return [F.floor(F.col(c) * cells_per_degree).cast("long").alias(f"{c}_cell") for c in ("lat", "lon")]


def zone_hotspots(track_point: DataFrame, cells_per_degree: int = 20, min_z: float = 1.96) -> DataFrame:
    """Zones that have, with their neighbours, more activities than chance explains (Getis-Ord statistic).

    A zone's sum over itself and its visited neighbours is compared with the mean
    and spread over all visited zones. Zones on either side of longitude 180 are
    not neighbours. Without a spread there are no hotspots.
    """
    visits = mapped_points(track_point).select(*zone_of(cells_per_degree), "activity_id").distinct()
    zones = visits.groupBy(*ZONE).agg(F.count("*").alias("n_activities"))
    n, mean, spread = zones.agg(F.count("*"), F.avg("n_activities"), F.stddev_pop("n_activities")).first()
    steps = F.array(*(F.lit(i) for i in (-1, 0, 1)))
    reached = zones.withColumn("up", F.explode(steps)).withColumn("right", F.explode(steps))
    around = reached.groupBy((F.col("lat_cell") + F.col("up")).alias("lat_cell"), (F.col("lon_cell") + F.col("right")).alias("lon_cell")).agg(
        F.count("*").alias("k"), F.sum("n_activities").alias("total")
    )
    k = F.col("k")
    divisor = F.lit(spread) * F.sqrt((n * k - k * k) / F.lit(max(n - 1, 1)))
    z_score = F.when(divisor > 0, (F.col("total") - k * F.lit(mean)) / divisor)
    return zones.join(around, ZONE).select(*ZONE, "n_activities", z_score.alias("z_score")).where(F.col("z_score") >= min_z)


def daily_visitors(activity: DataFrame, track_point: DataFrame, cells_per_degree: int = 20) -> DataFrame:
    """One summary of the users seen per zone and day: lat_cell, lon_cell, day, users (a sketch that can be merged)."""
    visits = mapped_points(track_point).select("activity_id", F.to_date("date_time").alias("day"), *zone_of(cells_per_degree)).distinct()
    owners = activity.select(F.col("id").alias("activity_id"), "user_id")
    return visits.join(owners, "activity_id").groupBy(*ZONE, "day").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))


def write_daily_visitors(visitors: DataFrame, folder: str) -> None:
    """Store the daily summaries so that a range of days reads only its own months."""
    visitors.withColumn("month", F.date_format("day", "yyyy-MM")).repartition("month", *ZONE).write.partitionBy("month").parquet(folder)


def zone_visitors(spark: SparkSession, folder: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Different users per zone from ``first_day`` to ``last_day``, both included, from stored daily summaries.

    Numbers of few users are exact, large ones are off by a few percent.
    """
    stored = "lat_cell long, lon_cell long, day date, users binary, month string"
    months = F.col("month").between(f"{first_day:%Y-%m}", f"{last_day:%Y-%m}")
    days = spark.read.schema(stored).parquet(folder).where(months & F.col("day").between(F.lit(first_day), F.lit(last_day)))
    return days.groupBy(*ZONE).agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users"))


ZONE_HOTSPOTS_SQL = """
WITH zones AS (SELECT CAST(floor(lat * 20) AS BIGINT) AS lat_cell, CAST(floor(lon * 20) AS BIGINT) AS lon_cell, count(DISTINCT activity_id) AS n_activities
               FROM track_point WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY ALL),
whole AS (SELECT count(*) AS n, avg(n_activities) AS m, stddev_pop(n_activities) AS s FROM zones),
sums AS (SELECT z.lat_cell, z.lon_cell, z.n_activities, count(*) AS k, sum(o.n_activities) AS t
         FROM zones z JOIN zones o ON abs(z.lat_cell - o.lat_cell) <= 1 AND abs(z.lon_cell - o.lon_cell) <= 1 GROUP BY ALL)
SELECT lat_cell, lon_cell, n_activities, (t - k * m) / (s * sqrt((n * k - k * k) / (n - 1))) AS z_score
FROM sums, whole WHERE s > 0 AND n > k AND (t - k * m) / (s * sqrt((n * k - k * k) / (n - 1))) >= 1.96
"""

# Exact numbers; the estimates stay near them.
ZONE_VISITORS_SQL = """
SELECT CAST(floor(lat * 20) AS BIGINT) AS lat_cell, CAST(floor(lon * 20) AS BIGINT) AS lon_cell, count(DISTINCT user_id) AS n_users
FROM track_point p JOIN activity a ON a.id = p.activity_id
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND CAST(date_time AS DATE) BETWEEN '2008-01-01' AND '2010-12-31' GROUP BY ALL
"""
