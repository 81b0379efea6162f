"""trailscope: GPS-trajectory loading and mobility analyses on Apache Spark.

The store holds three tables: ``gps_user`` (who recorded), ``activity`` (one
recorded trip per trajectory file) and ``track_point`` (the points of each
trip). The raw tree is the per-user folder layout those tables are loaded
from. Every analysis is a function from DataFrames to a DataFrame, built from
Spark's own expressions so Catalyst can prune, push down and plan it.
"""

__all__ = ["schema", "functions", "sources", "operators", "plans", "streaming"]
