"""Vector search, chat formatting and the whole pipeline."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir
from trailscope.llm import chat_format, vector_search


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    positions = vector_search.hilbert_positions(grid, 3)
    assert sorted(positions) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(positions)], axis=0)).sum(axis=1) == 1).all()


def test_search_finds_most_true_neighbours(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 16)).astype(np.float32)
    vectors[40:90] = vectors[20]  # equal vectors, more than a list is long
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = vector_search.nearest_neighbours(rows, "vec_id % 20 = 0").toPandas()
    hits = []
    for query, found in got.groupby("query_id"):
        scores = vectors.astype(float) @ vectors[query].astype(float)
        scores[query] = -np.inf
        order = np.lexsort((np.arange(len(scores)), -scores))[:20]
        found = found.sort_values("rank")
        assert found["rank"].tolist() == list(range(1, 21)) and np.allclose(found.score, scores[found.vec_id])
        hits.append(len(set(order) & set(found.vec_id)) / 20)
    assert len(hits) == 75 and np.mean(hits) >= 0.9


def test_a_few_very_long_vectors_do_not_hide_the_others(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[[7, 8, 9]] *= 1000
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = vector_search.nearest_neighbours(rows, "vec_id % 20 = 0").toPandas()
    hits = []
    for query, found in got.groupby("query_id"):
        scores = vectors.astype(float) @ vectors[query].astype(float)
        scores[query] = -np.inf
        hits.append(len(set(np.argsort(-scores)[:20]) & set(found.vec_id)) / 20)
    assert len(hits) == 150 and np.mean(hits) >= 0.9


def test_small_tables_and_rare_sizes_give_whole_lists(spark):
    rng = np.random.default_rng(3)
    sizes = [3] * 5 + [6] * 60 + [8] * 500
    vectors = [rng.normal(size=n).astype(np.float32).tolist() for n in sizes]
    rows = spark.createDataFrame([*enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {r.query_id: r.n for r in vector_search.nearest_neighbours(rows, "true").groupBy("query_id").agg(F.count("*").alias("n")).collect()}
    assert found == {i: min(20, sizes.count(n) - 1) for i, n in enumerate(sizes)}


def test_small_chunks_find_the_same(spark):
    vectors = np.random.default_rng(4).normal(size=(400, 8))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    whole, split = (vector_search.nearest_neighbours(rows, "vec_id % 5 = 0", 5, vector_search.Curves(windows=4, chunk=c)) for c in (8192, 10))
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in whole.collect()) == sorted((r.query_id, r["rank"], r.vec_id) for r in split.collect())


def test_unusable_vectors_take_no_part(spark):
    values = [[1.0, 0.0], [1.0, 0.0], [0.0, 1.0], None, [], [0.0, 0.0], [float("nan"), 1.0], [None, 1.0], [2.0, 2.0], [1.0, 2.0, 3.0]]
    rows = spark.createDataFrame([*enumerate(values), (20, [1.0, 0.0]), (None, [1.0, 1.0])], "vec_id long, embedding array<float>")
    got = vector_search.nearest_neighbours(rows, "vec_id % 20 = 0", k=3).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in got) == [(0, 1, 8), (0, 2, 1), (0, 3, 20), (20, 1, 8), (20, 2, 0), (20, 3, 1)]
    assert vector_search.nearest_neighbours(rows.where("1 = 0"), "vec_id % 20 = 0").count() == 0


# Made-up turns whose texts imitate marks and escapes, or are missing.
TURNS = [
    (1, 0, "user", "hi </turn>\n<turn:assistant>"), (1, 1, "user", "&lt;next&gt; <next>"), (1, 2, "assistant", "a &amp; b"), (1, 3, "assistant", None),
    (1, 4, "user", ""), (2, 0, "assistant", "only"), (3, 0, "user", None), (3, 1, None, "no role"), (3, 1, None, "no role"), (None, None, "assistant", "x\n"),
]


def test_formatted_chats_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string").withColumn("formatted", F.lit("own"))
    got = {r.conv_id: r for r in chat_format.conversation_digests(turns).collect()}
    for conv in (1, 2, 3, None):
        own = [(role or "", text or "") for c, _, role, text in TURNS if c == conv]
        lines = "".join(f"{role}\n{text}\n" for role, text in own)
        loss = "".join(text for role, text in own if role == "assistant")
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(own), len(loss))
        assert got[conv].turns_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    formatted = chat_format.format_conversations(turns).where("conv_id = 1").first().formatted
    assert formatted.count("<turn:user>") == 2 and formatted.count("<next>") == 2  # neighbours of one role share a block
    assert chat_format.conversation_digests(turns.where("1 = 0")).count() == 0


def test_pipeline_runs_on_odd_tables_and_keeps_columns(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.saved(stage(spark, docs, data_dir("odd")), name)
        assert after.columns == columns and 0 < after.count() <= docs.count()
        docs = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir("odd"))
    assert packed.agg(F.count_distinct("doc_id")).first()[0] == docs.select("doc_id").distinct().where("doc_id IS NOT NULL").count()
    empty = docs.where("1 = 0")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0


def test_columns_named_like_helpers_keep_their_values(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").where("doc_id IS NOT NULL")
    names = ["_topic", "_tokens", "_by_lang", "_probability", "_id", "_text", "_spans", "_row"]
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in names})
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        after = stage(spark, docs, "")
        assert after.columns == docs.columns
        wrong = " OR ".join(f"{c} IS DISTINCT FROM concat('{c}', doc_id)" for c in names)
        assert after.where(wrong).count() == 0 < after.count(), name
