"""Find what conversations share: a trie of all beginnings of conversations.

Training can process a shared beginning once. Each node stands for a sequence of
first turns and says how many conversations start with it, how many of them end
there and how much text its subtree saves.

Conversations are cut into shards by id. A shard keeps its turns as vertical
bitmaps: for every turn at every position, the set of conversations that have it
there. Going down from the root, the children of a node are the intersections of
its set with the sets of the next position. Nodes of different shards are equal if
their turns are; one of the shards owns such a node, so that sums over subtrees
count it once, and the shards' sums add up to the whole.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailscope.llm.common import saved

CONVERSATIONS = 4096  # of a shard
TURNS = 500_000  # of a shard, unless one conversation has more
SHARD_NODE = (
    "shard long, nth int, parent int, size int, node binary, depth long, conv_id long, n_convs long, chars long, has_children boolean, ends string"
)
SUMS = "node binary, parent_conv_id long, n_children long, n_leaves long, saved_chars long"


def shard_nodes(conversations: list[tuple[int, list[tuple[bytes, int]]]]) -> Iterator[tuple]:
    """Nodes of the given conversations, parents first: SHARD_NODE without the shard.

    A conversation is its id and its turns, each a digest and a number of
    characters. Ids must ascend.
    """
    holding: dict = defaultdict(int)  # (position, turn) -> conversations, one bit each
    ending: dict = defaultdict(int)  # number of turns -> conversations
    for i, (_, turns) in enumerate(conversations):
        ending[len(turns)] |= 1 << i
        for place in enumerate(turns):
            holding[place] |= 1 << i
    nodes, sizes = [], []
    todo = [((1 << len(conversations)) - 1, 0, b"", -1, 0)]
    while todo:
        members, depth, node, parent, chars = todo.pop()
        nth, first = len(nodes), (members & -members).bit_length() - 1
        ends = members & ending[depth] if depth in ending else 0
        left = members ^ ends
        listed = ",".join(str(conversations[i][0]) for i in ones(ends)) if ends else None
        nodes.append((nth, parent, node, depth, conversations[first][0], members.bit_count(), chars, left != 0, listed))
        sizes.append(1)
        while left:
            turn = conversations[(left & -left).bit_length() - 1][1][depth]
            child = left & holding[depth, turn]
            left ^= child
            todo.append((child, depth + 1, hashlib.md5(node + turn[0]).digest(), nth, turn[1]))
    for nth in range(len(nodes) - 1, 0, -1):
        sizes[nodes[nth][1]] += sizes[nth]
    for (nth, parent, *rest), size in zip(nodes, sizes):
        yield nth, parent, size, *rest


def ones(bits: int) -> Iterator[int]:
    """Positions of the bits that are set, ascending."""
    for at, byte in enumerate(bits.to_bytes(bits.bit_length() // 8 + 1, "little")):
        while byte:
            yield 8 * at + (byte & -byte).bit_length() - 1
            byte &= byte - 1


def shard_tries(turns: DataFrame) -> DataFrame:
    """A trie per shard of conversations, as rows of SHARD_NODE; shards ascend with conv_id."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)))
    short = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "position", F.when(F.col("position").isNotNull(), digest).alias("turn"), F.length(text).alias("chars")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, n_turns = TaskContext.get().partitionId() << 32, [], 0

        def built() -> pa.RecordBatch:
            rows = [(shard, *node) for node in shard_nodes(held)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for conv_id, position, turn, chars in zip(*(column.to_pylist() for column in batch.columns)):
                if not held or held[-1][0] != conv_id:
                    if len(held) == CONVERSATIONS or n_turns > TURNS:
                        yield built()
                        shard, held, n_turns = shard + 1, [], 0
                    held.append((conv_id, []))
                if position is not None:
                    held[-1][1].append((turn, chars))
                    n_turns += 1
        if held:
            yield built()

    names = [field.split()[0] for field in SHARD_NODE.split(", ")]
    types = [pa.int64(), *[pa.int32()] * 3, pa.binary(), *[pa.int64()] * 4, pa.bool_(), pa.string()]
    ordered = short.repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.col("position").asc_nulls_first(), "turn")
    return ordered.mapInArrow(run, SHARD_NODE)


def subtree_sums(shard: pa.Table) -> pa.Table:
    """What one shard adds to its nodes' sums, and the smallest conversation of each node's parent."""
    shard = shard.sort_by("nth")
    parent, size, owned, has_children = (shard.column(c).to_numpy() for c in ("parent", "size", "owned", "has_children"))
    first, n_convs, chars = (shard.column(c).to_numpy() for c in ("first_conv", "all_convs", "chars"))
    nth = np.arange(len(parent))

    def below(values: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(values))
        return total[nth + size] - total[nth]

    children = np.bincount(parent[1:][owned[1:]], minlength=len(parent))
    columns = [pa.array(first[parent], mask=parent < 0), children, below(owned & ~has_children), below(owned * (n_convs - 1) * chars)]
    return pa.table([shard.column("node"), *map(pa.array, columns)], ["node", "parent_conv_id", "n_children", "n_leaves", "saved_chars"])


def end_digests(nodes: DataFrame) -> DataFrame:
    """SHA-256 of the ids of all conversations that end at a node, ascending and joined by commas: node, ends_sha256.

    The shards' lists pass one by one, so a node where very many conversations end needs no memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for node, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
                if node == last:
                    digest.update(b"," + ends.encode())
                else:
                    done += [(last, digest.hexdigest())] if digest else []
                    last, digest = node, hashlib.sha256(ends.encode())
            if done:
                yield finished(done)
        if digest:
            yield finished([(last, digest.hexdigest())])

    def finished(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.string()))], ["node", "ends_sha256"])

    ended = nodes.where("ends is not null").select("node", "shard", "ends")
    return ended.repartition("node").sortWithinPartitions("node", "shard").mapInArrow(run, "node binary, ends_sha256 string")


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``turns`` has conv_id, position, role and text; a row without a position only
    says that its conversation exists. Turns count by role and text, null as
    empty; at equal positions the order follows the turns' content. Rows without
    a conv_id are left out. An empty table has no nodes.

    node identifies the beginning; depth is its number of turns; conv_id and
    n_convs are the smallest and the number of the conversations that start with
    it; parent_conv_id is the conv_id of the beginning one turn shorter;
    n_children and n_leaves count longer ones, by one turn and those that none
    continues; saved_chars is the text that the beginning and those below it
    spare if each is processed once; ends_sha256 is a digest of the
    conversations that end there.
    """
    nodes = saved(shard_tries(turns), "prefixes")
    merged = nodes.groupBy("node").agg(
        F.min("conv_id").alias("first_conv"),
        F.sum("n_convs").alias("all_convs"),
        F.min("shard").alias("owner"),
        F.max("has_children").alias("continued"),
        F.first("depth").alias("depth"),
    )
    merged = saved(merged, "merged-prefixes")
    known = nodes.select("node", "shard", "nth", "parent", "size", "chars").join(merged, "node")
    known = known.withColumn("owned", F.col("owner") == F.col("shard")).withColumnRenamed("continued", "has_children")
    sums = known.groupBy("shard").applyInArrow(subtree_sums, SUMS)
    totals = sums.groupBy("node").agg(
        F.first("parent_conv_id").alias("parent_conv_id"), *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_chars"))
    )
    found = merged.join(totals, "node").join(end_digests(nodes), "node", "left")
    return found.select(
        "node",
        F.col("first_conv").alias("conv_id"),
        "depth",
        "parent_conv_id",
        F.col("all_convs").alias("n_convs"),
        "n_children",
        "n_leaves",
        "saved_chars",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
