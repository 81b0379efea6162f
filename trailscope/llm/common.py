"""Helpers the text operators share: intermediate tables, word splitting, linked groups."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailscope.sources.store import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors reach, from ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a fresh local folder;
    any other session must name one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local") and not master.startswith("local-cluster"):
        folder = tempfile.mkdtemp(prefix="trailscope-llm-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table in the shared folder and read it back.

    Later steps then start from files, not from a recomputed plan, so a lost
    executor costs only its own tasks.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/llm-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def train_share(doc_id: str = "doc_id"):
    """True for the four fifths of documents that may teach a model; the rest is held out."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 != 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Texts of at most ``limit`` labelled documents that are not held out: doc_id, text, y (0 or 1).

    The choice follows a hash of doc_id, so it does not depend on file layout.
    Rows without a label or doc_id are left out; of repeated labels the larger counts.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & train_share())
        .groupBy("doc_id")
        .agg(F.max(F.col(label).cast("int")).alias("y"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")


def star_components(edges: DataFrame) -> DataFrame:
    """Connected components of links ``(a, b)`` between long ids, as ``(node, root)``; root is the smallest id.

    Alternates two steps until nothing changes: every node points its larger
    neighbours to its smallest neighbour, then every node points its smaller
    neighbours and itself there. Each round is two joins over the links, never
    a gathered group, and ends in a written table.
    """
    links = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _digest(links)
    while state[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = saved(larger.where("a != b").distinct(), "links")
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(smaller.union(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        after = _digest(links)
        if after == state:
            break
        state = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _digest(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
    return (row[0], row[1])


def merge_links(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position linked to each of ``size`` positions by the links a-b."""
    low = np.arange(size)
    while True:
        floor = np.minimum(low[a], low[b])
        new = low.copy()
        np.minimum.at(new, a, floor)
        np.minimum.at(new, b, floor)
        np.minimum.at(new, low[a], floor)
        np.minimum.at(new, low[b], floor)
        new = new[new]
        if np.array_equal(new, low):
            return low
        low = new
