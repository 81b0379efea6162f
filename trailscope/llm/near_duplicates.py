"""Near-duplicate documents by SimHash fingerprints and a self-join of their binary trie.

A fingerprint has 64 bits, one per bit position of the shingles' XXH64 values:
set when more than half of the values have it set. Documents whose fingerprints
differ in at most ``max_bits`` bits are linked, and linked documents form groups.

The search works on distinct fingerprints, so copies cost one row. With up to
three differing bits, one of four 16-bit blocks is equal, and of the other 48
bits one of four 12-bit parts is equal too. Each fingerprint therefore joins 16
subtries, each named by 28 bits that its members share, and every close pair
meets in at least one of them. Inside a subtrie, pairs of trie nodes descend
together; a pair is dropped as soon as its differing bits exceed the budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailscope.llm.common import merge_links, read_table, saved, star_components

SEED = 42
MAX_BITS = 3
# Node pairs that descend at once; more are taken in turns, which bounds memory.
PAIRS_AT_ONCE = 1 << 18
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of one text; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z change, only ASCII blanks split
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    n = max(1, len(words) - shingle_words + 1)
    spans = map(slice, [0, *ends], [e - 1 for e in ends[min(shingle_words, len(words)) - 1 :]])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, HASHES_AT_ONCE):
        octets = hashes[i : i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row per document row: doc_id, text_hash, fp (the fingerprint's 64 bits as a long)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(fps.view(np.int64))], ["doc_id", "text_hash", "fp"])

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, text_hash long, fp long")


def close_pairs(fps: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints that differ in at most ``max_bits`` bits, inside each sorted group.

    A trie node is a range of sorted fingerprints with a common prefix. Each
    group starts as its root paired with itself.
    """
    zero = np.zeros(len(starts), np.int64)
    stack = [(63, starts, ends, starts, ends, zero)]
    set_before: dict[int, np.ndarray] = {}
    while stack:
        bit, *pairs = stack.pop()
        if len(pairs[0]) > PAIRS_AT_ONCE:
            half = len(pairs[0]) // 2
            stack += [(bit, *(x[:half] for x in pairs)), (bit, *(x[half:] for x in pairs))]
            continue
        a, a_end, b, b_end, diff = pairs
        leaves = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[leaves], b[leaves]
        near = (x != y) & (np.bitwise_count(fps[x] ^ fps[y]) <= max_bits)
        if near.any():
            yield x[near], y[near]
        a, a_end, b, b_end, diff = (v[~leaves] for v in pairs)
        if not len(a) or bit < 0:
            continue
        if bit not in set_before:
            ones = (fps >> np.uint64(bit)) & np.uint64(1)
            set_before[bit] = np.concatenate([[0], np.cumsum(ones, dtype=np.int64)])
        count = set_before[bit]
        a_mid, b_mid = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
        other = a != b  # a node paired with itself yields its two halves once
        down = [
            (a, a_mid, b, b_mid, diff),
            (a_mid, a_end, b_mid, b_end, diff),
            (a, a_mid, b_mid, b_end, diff + 1),
            tuple(v[other] for v in (a_mid, a_end, b, b_mid, diff + 1)),
        ]
        pairs = [np.concatenate(v) for v in zip(*down)]
        alive = (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= max_bits)
        stack.append((bit - 1, *(v[alive] for v in pairs)))


def _links(keys: np.ndarray, fps: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links inside the groups of equal key, each fingerprint to the smallest one it reaches there."""
    edge = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    starts, ends = np.concatenate([[0], edge]), np.concatenate([edge, [len(keys)]])
    many = ends - starts > 1
    low = np.arange(len(fps))
    for a, b in close_pairs(fps, starts[many], ends[many], max_bits):
        reached = merge_links(len(fps), np.concatenate([np.arange(len(fps)), a]), np.concatenate([low, b]))
        low = reached
    linked = np.flatnonzero(low != np.arange(len(fps)))
    return pa.RecordBatch.from_arrays([pa.array(fps[linked].view(np.int64)), pa.array(fps[low[linked]].view(np.int64))], ["a", "b"])


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect every pair of fingerprints at most ``max_bits`` (3 at most) bits apart."""
    if not 0 <= max_bits <= 3:
        raise ValueError("four blocks find fingerprints that differ in at most 3 bits")
    keys = []
    for block in range(4):
        equal = f"(shiftrightunsigned(fp, {16 * block}) & 65535)"
        # The other 48 bits, moved together.
        rest = f"((shiftrightunsigned(shiftrightunsigned(fp, {16 * block}), 16) << {16 * block}) | (fp & {(1 << 16 * block) - 1}))"
        keys += [f"(({equal} << 16) | ((shiftrightunsigned({rest}, {12 * part}) & 4095) << 4) | {4 * block + part})" for part in range(4)]
    rows = distinct.selectExpr("fp", f"explode(array({', '.join(keys)})) AS key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, fps = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy(zero_copy_only=False)])
            fps = np.concatenate([fps, batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint64)])
            done = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last group may go on in the next batch
            if done:
                yield _links(keys[:done], fps[:done], max_bits)
                keys, fps = keys[done:], fps[done:]
        if len(keys):
            yield _links(keys, fps, max_bits)

    # Flipping the top bit makes signed order the order of the unsigned bits, as the trie needs.
    ordered = rows.repartition("key").sortWithinPartitions("key", F.expr("fp ^ shiftleft(1L, 63)"))
    return ordered.mapInArrow(run, "a long, b long")


def smallest_of_groups(each: DataFrame, name: Column, max_bits: int) -> DataFrame:
    """For every fingerprint of ``each``: fp, component_id, the smallest ``name`` that links reach."""
    first = saved(each.groupBy("fp").agg(F.min(name).alias("first_id")), "distinct")
    groups = star_components(fingerprint_links(first.select("fp"), max_bits))
    members = groups.select(F.col("node").alias("fp"), "root").union(groups.select("root", "root").distinct())
    named = members.join(first, "fp")
    lowest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_linked = named.join(lowest, "root").select("fp", "component_id")
    return first.join(of_linked, "fp", "left").select("fp", F.coalesce("component_id", "first_id").alias("component_id"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document row: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest doc_id that links reach, the document's own
    included. Null and empty texts have the fingerprint zero and are linked like
    any others. Rows that repeat a doc_id each return a row; null doc_ids take
    part but never name a group. Columns other than doc_id and text are ignored.
    """
    each = saved(fingerprints(docs, shingle_words), "fingerprints")
    of_all = smallest_of_groups(each, F.col("doc_id"), max_bits)
    return each.join(of_all, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each set of near copies, all columns kept: the one of smallest doc_id.

    Rows are told apart by doc_id and text, so different texts under one doc_id
    all count, and rows without a doc_id are compared like any others; they stay
    only where no copy has a doc_id.
    """
    each = saved(fingerprints(docs, shingle_words), "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    first = smallest_of_groups(each, row, max_bits).select("component_id.*").distinct()
    first = first.select(F.coalesce("doc_id", F.lit(0)).alias("_id"), F.col("no_id").alias("_no_id"), F.col("text_hash").alias("_text"))
    own = {"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), "_no_id": F.col("doc_id").cast("long").isNull(), "_text": F.xxhash64("text")}
    rows = docs.select(F.struct("*").alias("_row"), *(value.alias(name) for name, value in own.items()))
    return rows.join(first, [*own], "left_semi").dropDuplicates([*own]).select("_row.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
