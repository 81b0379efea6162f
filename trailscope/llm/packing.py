"""Pack documents into training sequences of fixed length.

How many pieces of each length there are decides how well they pack, so the
plan is made on the length histogram alone. A configuration says how many
pieces of each length share a sequence. The linear program "cover all pieces
with the fewest configurations" is solved by multiplicative weights: lengths
that lag behind gain weight, and a knapsack finds the most valuable
configuration. Whole uses of each configuration are kept; the remaining pieces
are placed best-fit, longest first. Every piece then finds its place from its
rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailscope.llm.common import read_table, saved

CAPACITY = 1024
END_ID = 2
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"  # names the added tokens
# How the vocabulary splits text before merging: contractions, letters, numbers, other marks, blanks.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
CACHED_UNITS = 400_000
BEFORE_BLANK = re.compile(r"(?<=\S)(?= )")
BLANK_RUN = re.compile(r"\s ")


# ------------------------------------------------------------ tokens


class Vocabulary(NamedTuple):
    ranks: bytes  # the rank file
    added: tuple[tuple[str, int], ...] = ()  # tokens that are found as a whole, before the text is split, with their ids


class Units(dict):
    """Token bytes of text units; remembers what it has encoded, up to a bound.

    The tokenizer never joins a blank to the text before it, so a text may be
    cut in front of every blank that follows a non-blank, and equal units have
    equal tokens.
    """

    def __init__(self, encoding: tiktoken.Encoding, lead: str):
        self.encode, self.lead = encoding.encode_ordinary, lead

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= CACHED_UNITS:
            self.clear()
        found = self[unit] = np.array(self.encode(self.lead + unit), "<u4").tobytes()
        return found


@lru_cache(1)
def _units(vocabulary: Vocabulary) -> tuple[Units, Units, re.Pattern | None, dict[str, bytes]]:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.ranks.splitlines())}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
    added = {token: i.to_bytes(4, "little") for token, i in vocabulary.added}
    longest_first = "|".join(map(re.escape, sorted(added, key=len, reverse=True)))
    return Units(encoding, ""), Units(encoding, " "), re.compile(f"({longest_first})") if added else None, added


def token_bytes(text: str, vocabulary: Vocabulary) -> bytes:
    """Token ids of a text as little-endian 32-bit integers, with the end id last."""
    whole, after_blank, split, added = _units(vocabulary)
    ids = []
    for i, part in enumerate(split.split(text) if split else [text]):
        if i % 2:
            ids.append(added[part])
        elif BLANK_RUN.search(part):
            ids += map(whole.__getitem__, BEFORE_BLANK.split(part))
        elif part:
            first, *rest = part.split(" ")
            ids += [whole[first]] if first else []
            ids += map(after_blank.__getitem__, rest)
    return b"".join(ids) + END_ID.to_bytes(4, "little")


def token_pieces(docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, piece, start, length, ids_crc32, task, task_rank.

    Only longer documents are cut; their first piece takes the remainder.
    task_rank numbers the pieces of equal length within a task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = token_bytes(text.as_py() or "", vocabulary)
                total = len(ids) // 4
                starts = [0, *range(total % capacity or capacity, total, capacity)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], total])):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end]), task, seen[end - start]))
                    seen[end - start] += 1
            if rows:
                types = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "piece", "start", "length", "ids_crc32", "task", "task_rank"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, task_rank long"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


# ------------------------------------------------------------ the plan

Configuration = tuple[tuple[int, int], ...]  # (length, how many), longest first


def best_configuration(lengths: np.ndarray, values: np.ndarray, capacity: int) -> Configuration:
    """The configuration of greatest value that fits, by dynamic programming over the room left."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        n = fitting[room]
        if n:
            totals = values[:n] + best[room - lengths[:n]]
            last[room] = i = int(totals.argmax())
            best[room] = totals[i]
    chosen, room = Counter(), capacity
    while room > 0 and fitting[room]:
        length = int(lengths[last[room]])
        chosen[length] += 1
        room -= length
    return tuple(sorted(chosen.items(), reverse=True))


def fractional_plan(counts: np.ndarray, capacity: int, steps: int = 400, step: float = 0.2, rate: float = 30.0) -> dict[Configuration, float]:
    """Uses of configurations that cover no length more than it occurs, by multiplicative weights."""
    lengths = np.flatnonzero(counts)
    covered = np.zeros(capacity + 1)
    uses: Counter = Counter()
    for _ in range(steps):
        weights = lengths * np.exp(-rate * (covered[lengths] - covered[lengths].min()))
        chosen = best_configuration(lengths, weights, capacity)
        times = step * min(counts[length] / n for length, n in chosen)
        uses[chosen] += times
        for length, n in chosen:
            covered[length] += times * n / counts[length]
    most = max(1.0, covered.max())
    return {c: n / most for c, n in uses.items()}


def best_fit(counts: np.ndarray, capacity: int) -> Counter:
    """Place all pieces longest first, each where the least room is left; equal sequences are handled together."""
    open_: list[Counter] = [Counter() for _ in range(capacity + 1)]  # by room left
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            room = next((r for r in range(length, capacity) if open_[r]), None)
            config, n = next(iter(open_[room].items())) if room is not None else ((), left)
            used = min(n, left)
            if room is None:
                room = capacity
                used = -(-left // (capacity // length))
            else:
                del open_[room][config]
                if n > used:
                    open_[room][config] = n - used
            merged = Counter(dict(config))
            merged[length] += 1
            open_[room - length][tuple(sorted(merged.items(), reverse=True))] += used
            left -= used
    return sum(open_, Counter())


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[Configuration, int]]:
    """Configurations and how often each is used, so that every counted piece has exactly one place.

    Rounding leaves pieces over, and what it leaves may pack worse than the
    whole did; so the plan is also made without the linear program's part, and
    the one with fewer sequences counts.
    """
    counts = counts.astype(np.int64)
    full = Counter({((capacity, 1),): int(counts[capacity])})
    counts = np.where(np.arange(capacity + 1) < capacity, counts, 0)
    if not counts.any():
        return [(c, n) for c, n in full.items() if n]
    rounded, left = Counter(), counts.copy()
    for config, n in fractional_plan(counts, capacity).items():
        whole = min([int(n), *(int(left[length] // k) for length, k in config)])
        rounded[config] += whole
        for length, k in config:
            left[length] -= whole * k
    best = min(rounded + best_fit(left, capacity), best_fit(counts, capacity), key=Counter.total)
    return sorted((c, n) for c, n in (full + best).items() if n)


def placements(plan: list[tuple[Configuration, int]]) -> np.ndarray:
    """Rows (length, first rank, per sequence, first sequence, offset), sorted: where ranks from ``first rank`` on go."""
    rows, ranks, sequence = [], Counter(), 0
    for config, n in plan:
        offset = 0
        for length, k in config:
            rows.append((length, ranks[length], k, sequence, offset))
            ranks[length] += n * k
            offset += length * k
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


# ------------------------------------------------------------ the job


def pack(docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Null and empty texts consist of the end id alone. Rows that repeat a doc_id
    are packed each. Only the length histogram (at most ``capacity`` counts)
    reaches the driver; the plan's size depends on ``capacity``, not on the input.
    """
    pieces = saved(token_pieces(docs, vocabulary, capacity), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    table = placements(plan_sequences(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("task_rank"))
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            if batch.num_rows:
                length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
                row = table[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
                nth = rank - row[:, 1]
                places = [row[:, 3] + nth // row[:, 2], row[:, 4] + nth % row[:, 2] * length]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *map(pa.array, places)], [*names, "sequence_id", "offset"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.select(*names, "rank").mapInArrow(run, schema)


def vocabulary(folder: str | None = None) -> Vocabulary:
    """The tokenizer's ranks and added tokens, from ``folder`` or else the folder that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, VOCABULARY_FILE), "rb") as ranks, open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as tokenizer:
        return Vocabulary(ranks.read(), tuple((t["content"], t["id"]) for t in json.load(tokenizer)["added_tokens"]))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 1024 tokens."""
    return pack(read_table(spark, root, "documents"), vocabulary())
