"""Reading the store and the raw-tree tables from Parquet.

A table named ``t`` lives at ``<root>/t.parquet`` (a file or a folder of
files). Tables are read with their declared schema, so a reader never infers
types and Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailscope.schema import ALL_TABLES, STORE_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one store or raw-tree table with its declared schema."""
    if name not in ALL_TABLES:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(ALL_TABLES)}")
    return spark.read.schema(ALL_TABLES[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Store:
    """The three store tables as DataFrames."""

    gps_user: DataFrame
    activity: DataFrame
    track_point: DataFrame

    def table(self, name: str) -> DataFrame:
        if name not in STORE_TABLES:
            raise ValueError(f"unknown store table {name!r}; expected one of {sorted(STORE_TABLES)}")
        return getattr(self, name)


@dataclass(frozen=True)
class RawTree:
    """The raw tree as tables: folder names, labelled-id lines and whole files."""

    user_dir: DataFrame
    labeled_id_line: DataFrame
    label_file: DataFrame
    trajectory_file: DataFrame


def read_store(spark: SparkSession, root: str) -> Store:
    return Store(*(read_table(spark, root, n) for n in ("gps_user", "activity", "track_point")))


def read_raw_tree(spark: SparkSession, root: str) -> RawTree:
    return RawTree(
        *(read_table(spark, root, n) for n in ("user_dir", "labeled_id_line", "label_file", "trajectory_file"))
    )


def scan_table(store: Store, table_name: str = "track_point") -> DataFrame:
    """Every row of a named store table, unchanged, typed as declared."""
    return store.table(table_name)


def table_counts(store: Store) -> DataFrame:
    """Row count of each of the three store tables, always three rows."""
    parts = [
        store.table(name).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name in ("gps_user", "activity", "track_point")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_COUNTS_SQL = """
SELECT 'gps_user' AS table_name, count(*) AS n_rows FROM gps_user
UNION ALL SELECT 'activity', count(*) FROM activity
UNION ALL SELECT 'track_point', count(*) FROM track_point
"""

SCAN_TABLE_SQL = "SELECT * FROM track_point"
