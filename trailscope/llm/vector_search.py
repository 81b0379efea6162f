"""Nearest neighbours by largest inner product, found along several Hilbert curves.

Each curve projects the vectors to a few random directions, shifts the grid and
orders the vectors by their position on a Hilbert curve through it. The order is
cut into windows of equal size. A query looks at the windows around its own
position on every curve, and the best of all it saw are ranked by their exact
inner products. Equal vectors are searched once.

Vectors are searched in bands of similar length, each on curves of its own: next
to a far longer vector all others would fall into a few cells of the grid. Bands
with few vectors have fewer windows, down to one that holds them all.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailscope.llm.common import read_table, saved


@dataclass(frozen=True)
class Curves:
    """How the search looks. A query compares with ``curves * merged / windows`` of a large band's vectors, repeats included."""

    curves: int = 8
    windows: int = 16  # at most
    merged: int = 3
    directions: int = 4
    bits: int = 12
    chunk: int = 8192  # vectors of a window, and queries, that one group holds
    seed: int = 5


def hilbert_positions(grid: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of non-negative ``bits``-bit coordinates."""
    x = grid.astype(np.int64).T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):  # undo the turns and mirrorings of every level
        low = (1 << bit) - 1
        for i in range(n):
            mirrored = (x[i] >> bit) & 1 == 1
            swap = np.where(mirrored, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(mirrored, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1, (1 << bit) - 1, 0)
    x ^= flip
    position = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            position = (position << 1) | ((x[i] >> bit) & 1)
    return position


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def _along_curves(vectors: DataFrame, how: Curves) -> DataFrame:
    """Each vector once per curve: its columns, curve, position.

    A vector shorter than the longest of its band gets the missing length as one more
    coordinate, which turns the largest inner product into the nearest point.
    A query points in its own direction without that coordinate.
    """

    def run(batches):
        for batch in batches:
            dims = batch.column("dim").to_numpy(zero_copy_only=False)
            for dim in np.unique(dims):
                part = batch.filter(pa.array(dims == dim))
                x = _matrix(part.column("vector"))
                size = np.linalg.norm(x, axis=1, keepdims=True)
                longest = part.column("longest").to_numpy(zero_copy_only=False)[:, None]
                query = part.column("is_query").to_numpy(zero_copy_only=False)[:, None]
                x = np.where(query, np.hstack([x / size, 0 * size]), np.hstack([x / longest, np.sqrt(np.maximum(0, 1 - (size / longest) ** 2))]))
                rng = np.random.default_rng([how.seed, int(dim)])
                for curve in range(how.curves):
                    directions = np.linalg.qr(rng.normal(size=(dim + 1, min(how.directions, dim + 1))))[0]
                    spread = 4 / np.sqrt(dim + 1)  # most projections lie within four standard deviations
                    place = (x @ directions + rng.uniform(-0.2, 0.2, directions.shape[1]) * spread) / (2.4 * spread) + 0.5
                    grid = (np.clip(place, 0, 1 - 1e-9) * (1 << how.bits)).astype(np.int64)
                    columns = [pa.array(np.full(len(x), curve, np.int32)), pa.array(hilbert_positions(grid, how.bits))]
                    yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, "curve", "position"])

    return vectors.mapInArrow(run, "code long, is_query boolean, dim int, band int, longest double, vector array<float>, curve int, position long")


def nearest_neighbours(vectors: DataFrame, queries: str, k: int = 20, how: Curves = Curves()) -> DataFrame:
    """The ``k`` rows of largest inner product found for each query row: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; ``queries`` is a condition that picks
    the query rows. A query is never its own neighbour, equal scores rank by
    vec_id, and only vectors of equal length compare. Vectors that are null,
    empty, zero, or hold null or non-finite numbers take no part; neither do rows
    without a vec_id. Of rows that repeat a vec_id and vector one counts.
    """
    number = F.transform("embedding", lambda v: v.cast("float"))
    fine = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
    usable = vectors.where(F.col("vec_id").isNotNull() & fine).select("vec_id", number.alias("vector"), F.expr(queries).alias("is_query")).distinct()

    # Of equal vectors only the first k + 1 can be among k neighbours; the window's limit applies before the shuffle.
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    copies = usable.select("vec_id", "vector", nth.alias("nth")).where(F.col("nth") <= k + 1)
    asked = usable.groupBy("vector").agg(F.max("is_query").alias("is_query"))
    distinct = copies.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).join(asked, "vector")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v))
    band = F.round(F.log2(length)).cast("int")  # lengths around a power of two, so that unit vectors share a band
    distinct = saved(distinct.select(F.col("ids")[0].alias("code"), "ids", "is_query", F.size("vector").alias("dim"), band.alias("band"), "vector"), "vectors")

    # One short row per band: how many windows it has, and in how many chunks their vectors and queries come.
    bands = distinct.groupBy("dim", "band").agg(F.count("*").alias("n"), F.max(length).alias("longest"))
    bands = bands.join(distinct.groupBy("dim").agg(F.count_if("is_query").alias("n_queries")), "dim")
    enough = 4 * (k + 1)  # vectors a window holds at least, if there are so many
    bands = bands.withColumn("windows", F.greatest(F.lit(1), F.least(F.lit(how.windows), F.floor(F.col("n") / enough))))
    looks = F.col("n_queries") * F.least(F.lit(how.merged), "windows")
    chunks, query_chunks = (F.greatest(F.lit(1), F.ceil(n / (F.col("windows") * how.chunk))) for n in (F.col("n"), looks))
    bands = saved(bands.select("dim", "band", "longest", "windows", chunks.alias("chunks"), query_chunks.alias("query_chunks")), "bands")

    names = ["code", "is_query", "dim", "band", "longest", "vector"]
    rows = distinct.withColumn("is_query", F.lit(False)).join(F.broadcast(bands), ["dim", "band"]).select(names)
    asking = distinct.where("is_query").drop("band").join(F.broadcast(bands), "dim").select(names)  # every query looks in every band
    rows = saved(_along_curves(rows.union(asking), how), "curves").drop("longest")

    cuts = [i / how.windows for i in range(1, how.windows)]
    bounds = rows.where("NOT is_query").groupBy("dim", "band", "curve").agg(F.array_distinct(F.percentile_approx("position", cuts, 10_000)).alias("bounds"))
    placed = rows.join(F.broadcast(bounds), ["dim", "band", "curve"]).join(F.broadcast(bands.drop("longest")), ["dim", "band"])
    # A band whose windows are all looked at needs one curve only.
    placed = placed.where((F.col("curve") == 0) | (F.col("windows") > how.merged))
    window, last = (F.floor(n * F.col("windows") / how.windows).cast("int") for n in (F.size(F.filter("bounds", lambda b: b < F.col("position"))), F.size("bounds")))
    placed = placed.withColumn("window", window).withColumn("last", last).drop("bounds", "position", "windows")
    # Every chunk of a window's vectors meets every chunk of the queries that look there.
    first = F.greatest(F.lit(0), F.least(F.col("window") - how.merged // 2, F.col("last") - how.merged + 1))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        rows = rows.withColumn(own, F.pmod(F.xxhash64("code"), F.col(f"{own}s")))
        rows = rows.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)))
        return rows.select("code", "dim", "band", "curve", "window", "chunk", "query_chunk", "vector")

    candidates = dealt(placed.where("NOT is_query"), "chunk", "query_chunk")
    looking = placed.where("is_query").withColumn("window", F.explode(F.sequence(first, F.least(F.col("last"), first + how.merged - 1))))
    searching = dealt(looking, "query_chunk", "chunk")
    searching = searching.toDF(*searching.columns)  # columns of its own, apart from those of the candidates

    def compare(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query", "code", "score"]
        if not candidates.num_rows or not queries.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
        x, codes = _matrix(candidates.column("vector")), candidates.column("code").to_numpy()
        order = np.argsort(codes)  # ties then go to the smaller id
        x, codes = x[order], codes[order]
        out = []
        for start in range(0, queries.num_rows, 512):
            part = queries.slice(start, 512)
            q = _matrix(part.column("vector"))
            best = np.argsort(-(q @ x.T), axis=1, kind="stable")[:, : k + 1]
            scores = (x[best] * q[:, None, :]).sum(axis=2)
            out.append((np.repeat(part.column("code").to_numpy(), best.shape[1]), codes[best].ravel(), scores.ravel()))
        return pa.table([np.concatenate(c) for c in zip(*out)], names)

    keys = ["dim", "band", "curve", "window", "chunk", "query_chunk"]
    seen = candidates.groupBy(*keys).cogroup(searching.groupBy(*keys)).applyInArrow(compare, "query long, code long, score double")
    best_first = [F.desc("score"), F.asc("code")]
    seen = seen.groupBy("query", "code").agg(F.max("score").alias("score"))
    seen = seen.withColumn("nth", F.row_number().over(Window.partitionBy("query").orderBy(*best_first))).where(F.col("nth") <= k + 1)
    each = seen.join(distinct.select("code", "ids"), "code").select("query", "score", F.explode("ids").alias("vec_id"))
    each = each.withColumn("nth", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))).where(F.col("nth") <= k + 1)

    # Back from distinct vectors to the query rows that hold them.
    lists = each.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("found"))
    of_vector = distinct.where("is_query").select("vector", F.col("code").alias("query")).join(lists, "query")
    asking = usable.where("is_query").select(F.col("vec_id").alias("query_id"), "vector").join(of_vector, "vector")
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    return asking.select("query_id", F.posexplode(others).alias("i", "f")).select("query_id", (F.col("i") + 1).alias("rank"), "f.vec_id", "f.score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose vec_id is divisible by 20."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), "vec_id % 20 = 0")
