"""Align the tokens that two tokenizers make of the same text.

Both tokenizers cut a text's bytes into tokens. As sparse matrices, tokens have
a row each and a one for every byte they cover. The product of one matrix with
the other's transpose links tokens that overlap. Where both tokenizers end a
token, the text splits into groups; the product of the two token-group matrices
links all tokens that share a group. The matrices are kept as compressed rows,
and products add up rows of the second matrix for each row of the first.

Neither vocabulary joins a blank to what stands before it, so texts are cut in
front of such blanks, and the distinct units of many texts are aligned at once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailscope.llm.common import read_table, saved
from trailscope.llm.packing import BEFORE_BLANK, SPLIT, VOCABULARY_FILE

PIECE_FILE = "piece_bpe_32k.model"
UNITS_AT_ONCE = 5_000
DOCUMENTS_AT_ONCE = 512
BROADCAST_PAIRS = 2_000_000  # about 100 MB on an executor
LINK = pa.struct([(name, pa.int32()) for name in ("a", "b", "times", "overlaps")])
ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<a int, b int, times int, overlaps int>>"


class Rows(NamedTuple):
    """A sparse matrix of ones in compressed rows: row i has its columns at starts[i]:starts[i + 1]."""

    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def of_sizes(cls, sizes: np.ndarray) -> Rows:
        """Rows that cover successive columns, each as many as its size."""
        starts = np.concatenate([[0], np.cumsum(sizes)])
        return cls(starts, np.arange(starts[-1]))

    @classmethod
    def of_groups(cls, groups: np.ndarray) -> Rows:
        """One row per item, with a one at its group."""
        return cls(np.arange(len(groups) + 1), groups)

    def transposed(self, width: int) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        return Rows(np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=width))]), rows[order])

    def times(self, other: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Non-zero entries of the product, in row order: row, column, value."""
        first, sizes = other.starts[self.columns], np.diff(other.starts)[self.columns]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        columns = other.columns[np.repeat(first, sizes) + within]
        rows = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), sizes)
        entries = np.sort((rows << 32) + columns)
        starts = np.flatnonzero(np.diff(entries, prepend=-1))
        return entries[starts] >> 32, entries[starts] & 0xFFFFFFFF, np.diff(starts, append=len(entries))


def token_links(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links between two ways to cut the same bytes, given the tokens' sizes in bytes.

    Returns the group of every A token, the group of every B token, and the
    links: A position, B position, whether the two overlap.
    """
    a, b = Rows.of_sizes(a_sizes), Rows.of_sizes(b_sizes)
    width = int(a.starts[-1])
    ends = np.zeros((2, width + 1), bool)
    ends[0, a.starts[1:]] = ends[1, b.starts[1:]] = True
    common = np.flatnonzero(ends.all(0))
    a_groups, b_groups = np.searchsorted(common, a.starts[1:]), np.searchsorted(common, b.starts[1:])
    in_a, in_b, _ = Rows.of_groups(a_groups).times(Rows.of_groups(b_groups).transposed(len(common)))
    over_a, over_b, _ = a.times(b.transposed(width))
    # Tokens that overlap share a group, so the first links hold the second ones, in the same order.
    overlaps = np.zeros(len(in_a), bool)
    overlaps[np.searchsorted((in_a << 32) + in_b, (over_a << 32) + over_b)] = True
    return a_groups, b_groups, in_a, in_b, overlaps


class Aligner:
    """Aligns texts by two tokenizers, given as the content of a rank file and of a piece model."""

    def __init__(self, ranks: bytes, pieces: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("a piece joins words, so texts cannot be aligned unit by unit")
        self.a_bytes = [token for _, token in sorted((rank, token) for token, rank in table.items())]
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.array([len(token) for token in side]) for side in (self.a_bytes, self.b_bytes))
        self.blank = [names.index("▁")]  # a piece model puts no blank in front of nothing
        # Ids as text, followed by each of the marks that may come next.
        self.written = [f"{i}{mark}" for i in range(max(len(table), len(names))) for mark in ",|;"]

    def encode(self, units: list[str]) -> Iterator[tuple[list[str], list[int], list[int]]]:
        """Runs of units with the ids of both tokenizers; units that a tokenizer changes are left out."""
        text = "".join(units)
        a, b = self.a.encode_ordinary(text), self.b.encode(text[1:]) or self.blank
        if b"".join(map(self.a_bytes.__getitem__, a)) == text.encode() == b"".join(map(self.b_bytes.__getitem__, b)):
            yield units, a, b
        elif len(units) > 1:
            yield from self.encode(units[: len(units) // 2])
            yield from self.encode(units[len(units) // 2 :])

    def align_units(self, units: set[str]) -> tuple[dict[str, int], list[str], np.ndarray, Rows]:
        """Numbers the units that have tokens. Then by number: groups as text; counts of A tokens, B tokens and groups; link codes."""
        # White space at a unit's end would run into the next unit, so these are encoded alone.
        inside = [unit for unit in units if not unit[-1].isspace()]
        runs = [inside[i : i + UNITS_AT_ONCE] for i in range(0, len(inside), UNITS_AT_ONCE)] + [[unit] for unit in units if unit[-1].isspace()]
        runs = [found for run in runs for found in self.encode(run)]
        number = {unit: n for n, unit in enumerate(unit for run, _, _ in runs for unit in run)}
        if not number:
            return number, [], np.zeros((0, 3), np.int64), Rows.of_sizes(np.zeros(0, np.int64))
        a, b = (np.concatenate([run[side] for run in runs]).astype(np.int64) for side in (1, 2))
        a_groups, b_groups, in_a, in_b, overlaps = token_links(self.a_sizes[a], self.b_sizes[b])
        ends = np.cumsum([len(unit.encode()) for unit in number])
        last_a, last_b = (np.searchsorted(np.cumsum(sizes), ends) + 1 for sizes in (self.a_sizes[a], self.b_sizes[b]))
        counts = np.diff(np.stack([last_a, last_b, a_groups[last_a - 1] + 1], 1), axis=0, prepend=0)
        links = Rows(np.concatenate([[0], np.searchsorted(in_a, last_a)]), (a[in_a] << 25) + (b[in_b] << 1) + overlaps)
        # Each group's A ids and then its B ids, with the mark that follows each id.
        side = np.concatenate([2 * a_groups, 2 * b_groups + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        mark = np.where(np.diff(side, append=-1) == 0, 0, 1 + side % 2)
        written = list(map(self.written.__getitem__, (3 * np.concatenate([a, b])[order] + mark).tolist()))
        ends = [0, *(last_a + last_b).tolist()]
        return number, ["".join(written[i:j]) for i, j in zip(ends, ends[1:])], counts, links

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], pa.Array]:
        """Counts of A tokens, B tokens and groups, the groups as text, and the distinct links of every text."""
        cut = [BEFORE_BLANK.split(" " + text) if text else [] for text in texts]
        number, groups, counts, links = self.align_units({unit for units in cut for unit in units})
        cut = [[number.get(unit, -1) for unit in units] for units in cut]
        cut = [[] if -1 in units else units for units in cut]
        # The rows of texts in the text-unit matrix, with repeats; times the unit-link matrix they give the links of the texts.
        held = np.array([unit for units in cut for unit in units], np.int64)
        owner = np.repeat(np.arange(len(cut)), [len(units) for units in cut])
        totals = np.stack([np.bincount(owner, counts[held, i], len(cut)) for i in range(3)]).astype(np.int64)
        sizes = np.diff(links.starts)[held]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        found = (np.repeat(owner, sizes) << 49) + links.columns[np.repeat(links.starts[held], sizes) + within]
        found.sort()
        starts = np.flatnonzero(np.diff(found >> 1, prepend=-1))
        first = found[starts]
        overlaps = np.diff(np.append(0, np.cumsum(found & 1))[np.append(starts, len(found))])
        fields = [first >> 25 & 0xFFFFFF, first >> 1 & 0xFFFFFF, np.diff(starts, append=len(found)), overlaps]
        ends = np.searchsorted(first >> 49, np.arange(len(texts) + 1))
        pairs = pa.StructArray.from_arrays([pa.array(f.astype(np.int32)) for f in fields], fields=list(LINK))
        return totals, ["".join(map(groups.__getitem__, units))[:-1] for units in cut], pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pairs)


@lru_cache(1)
def _aligner(ranks: bytes, pieces: bytes) -> Aligner:
    return Aligner(ranks, pieces)


def align_texts(docs: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """One row per text: row (a number of its own), doc_id, n_a, n_b, n_groups, groups, links.

    ``ranks`` is the content of a byte-level rank file (tokenizer A), ``pieces``
    that of a piece model (tokenizer B); both encode the text with a blank in
    front. ``groups`` lists the ids of the groups, ``a1,a2|b1;a3|b2,b3``.
    ``links`` holds each distinct pair of ids that shares a group, how many
    times it does and how often the two overlap. Null and empty texts, and texts
    that a tokenizer does not give back byte by byte, have no tokens. Rows that
    repeat a doc_id are aligned each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, row = _aligner(ranks, pieces).align, TaskContext.get().partitionId() << 40
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(start, DOCUMENTS_AT_ONCE)
                counts, groups, links = align([text or "" for text in part.column("text").to_pylist()])
                columns = [np.arange(row, row + part.num_rows), part.column("doc_id"), *counts, groups]
                row += part.num_rows
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), links], ["row", "doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many texts hold each pair of ids linked: a, b, n_texts, best (no other b has more texts for this a)."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count("*").alias("n_texts"))
    highest = counts.groupBy("a").agg(F.max("n_texts").alias("highest"))
    return counts.join(highest, "a").select("a", "b", "n_texts", (F.col("n_texts") == F.col("highest")).alias("best"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Adds to each text how usual its links are in the whole corpus.

    n_links counts its linked token pairs, n_overlaps those that overlap, n_best
    those that are the most frequent for their A id; count_sum adds up in how
    many texts each occurs. ``aligned`` may lack or add columns beside row and links.
    """
    aligned = saved(aligned, "aligned")
    counts = saved(link_counts(aligned), "link-counts")
    # The pairs depend on the vocabularies more than on the corpus. As long as they fit, every executor gets them all, so the links stay where they are.
    counts = F.broadcast(counts) if counts.count() <= BROADCAST_PAIRS else counts.hint("merge")
    links = aligned.select("row", F.explode("links").alias("link")).select("row", "link.*")
    rated = links.join(counts, ["a", "b"]).groupBy("row").agg(
        F.sum("times").alias("n_links"),
        F.sum("overlaps").alias("n_overlaps"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_texts")).alias("count_sum"),
    )
    names = ["n_links", "n_overlaps", "n_best", "count_sum"]
    return aligned.drop("links").join(rated, "row", "left").fillna(0, names)


def tokenizer_files(folder: str | None = None) -> tuple[bytes, bytes]:
    """Contents of the rank file and the piece model in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, VOCABULARY_FILE), "rb") as ranks, open(os.path.join(folder, PIECE_FILE), "rb") as pieces:
        return ranks.read(), pieces.read()


def document_token_links(spark: SparkSession, root: str) -> DataFrame:
    """Token, group and link counts of every document, with a digest of its groups."""
    aligned = align_texts(read_table(spark, root, "documents"), *tokenizer_files())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rated = rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")
