"""Naming the likely transport mode of activities from how their points move.

Each activity is described by its slow, middle and fast speeds. Every mode is
described by the mean and spread of these figures over its labelled activities,
and an activity gets the mode that explains its own figures best. What the
activity itself and its repeats taught is taken out of the sums first, so a label
never predicts itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailscope.operators.segments import track_segments

FIGURES = ("slow", "middle", "fast")
# Spread assumed for a mode, as if this many activities had shown it.
ASSUMED_SPREAD, ASSUMED_COUNT = 0.1, 2.0
SAME_TRIP = ("user_id", "start_date_time", "end_date_time")


def movement_figures(track_point: DataFrame) -> DataFrame:
    """Logarithms of the first quartile, median and 90th percentile of speed, for activities with a timed segment."""
    steps = track_segments(track_point).where((F.col("gap_seconds") > 0) & F.col("distance_km").isNotNull())
    speed = F.col("distance_km") * 3600 / F.col("gap_seconds")
    shares = {"slow": 0.25, "middle": 0.5, "fast": 0.9}
    return steps.groupBy("activity_id").agg(*(F.log1p(F.percentile_approx(speed, shares[f])).alias(f) for f in FIGURES))


def _sums() -> list[Column]:
    squares = [F.sum(F.col(f) * F.col(f)).alias(f"{f}_squares") for f in FIGURES]
    return [F.count(F.lit(1)).cast("double").alias("n"), *(F.sum(f).alias(f) for f in FIGURES), *squares]


def infer_transport_modes(activity: DataFrame, track_point: DataFrame) -> DataFrame:
    """One row per activity that moves: its stored mode and the mode its movement suggests.

    The driver sees one row of sums per mode. The prediction is null when no
    other activity has a mode.
    """
    trips = activity.withColumnRenamed("id", "activity_id").join(movement_figures(track_point), "activity_id")
    labelled = trips.where(F.col("transportation_mode").isNotNull())
    taught = labelled.groupBy("transportation_mode").agg(*_sums()).collect()
    names = ["n", *FIGURES, *(f"{f}_squares" for f in FIGURES)]
    own = labelled.groupBy(*SAME_TRIP, "transportation_mode").agg(*_sums())
    own = own.groupBy(*SAME_TRIP).agg(F.map_from_entries(F.collect_list(F.struct("transportation_mode", F.struct(*names)))).alias("own"))
    own = own.select(*(F.col(c).alias(f"same_{c}") for c in SAME_TRIP), "own")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"same_{c}")) for c in SAME_TRIP])
    total = F.array(*(F.struct(F.lit(r["transportation_mode"]).alias("mode"), *(F.lit(float(r[n])).alias(n) for n in names)) for r in taught))

    def fit(mode: Column) -> Column:
        mine = F.try_element_at("own", mode["mode"])
        rest = {n: mode[n] - F.coalesce(mine[n], F.lit(0.0)) for n in names}
        score = F.lit(0.0)
        for f in FIGURES:
            mean = rest[f] / rest["n"]
            spread = F.greatest(rest[f"{f}_squares"] - rest["n"] * mean * mean, F.lit(0.0))
            variance = (spread + ASSUMED_SPREAD * ASSUMED_COUNT) / (rest["n"] + ASSUMED_COUNT)
            score = score - F.log(variance) / 2 - (F.col(f) - mean) * (F.col(f) - mean) / (2 * variance)
        return F.when(rest["n"] > 0.5, F.struct(score.alias("score"), mode["mode"].alias("mode")))

    best = F.array_max(F.transform(total, fit))["mode"] if taught else F.lit(None).cast("string")
    return trips.join(own, same, "left").select("activity_id", "user_id", "transportation_mode", best.alias("predicted_mode"))
