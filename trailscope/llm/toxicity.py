"""Toxicity by the votes of the most similar labelled texts.

Texts are compared by the cosine of TF-IDF vectors over all their words. Terms
that tell toxic from harmless training texts apart weigh more; these are words
and beginnings of words, which also catch inflected and compound insults.

An inverted index finds the nearest labelled texts exactly. Similar texts form a
block, and the largest weight of each common term in a block bounds the cosine
with all its texts. Blocks are visited from the most promising one on; those that
cannot hold a neighbour are skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailscope.llm.common import labelled_sample, read_table, saved, train_share

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = range(4, 9)
PORTION = 4 << 20  # bytes of text whose words are counted together
COMMON = 1 / 24  # words in a larger share of the labelled texts are compared as a matrix
AT_ONCE = 128  # texts compared together
FINER = 2.0**24  # scale of what single precision leaves out of a weight
ROUNDING = 1e-5  # more than single precision can err in a cosine
BLOCK = 256  # labelled texts of a block, at most
FIRST_BLOCKS = 3  # visited before any block is skipped
TELLING_WEIGHT = 2.0  # a telling term counts as much as this many other terms of its rarity


def terms_of(word: str) -> list[str]:
    """A word and its beginnings, which end in a hyphen."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if n < len(word))]


def term_key(term: str) -> int:
    """The number that stands for a term in the index."""
    return xxhash.xxh3_64_intdigest(term) >> 1


def signature(text: str | None) -> int:
    """Smallest hash of the text's three-word runs; near copies mostly share it."""
    words = (text or "").split()
    return min((xxhash.xxh3_64_intdigest(" ".join(run)) >> 1 for run in zip(words, words[1:], words[2:])), default=xxhash.xxh3_64_intdigest(" ".join(words)) >> 1)


def telling_terms(texts: DataFrame, evidence: float = 4.0, times: float = 4.0, least: int = 8) -> list[str]:
    """Terms that occur in toxic texts more often than in others.

    A term must be in ``least`` texts, in a share of the toxic ones ``times``
    that of the others, and apart by ``evidence`` standard errors. Near copies
    count once, or one copied text would lend weight to all its words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for y, text in zip(batch.column("y").to_pylist(), batch.column("text")):
                seen[y].update({t for w in set(WORD.findall((text.as_py() or "").lower())) for t in terms_of(w)})
        for y in (0, 1):
            found = list(seen[y])
            for i in range(0, len(found), 100_000):
                part = found[i : i + 100_000]
                n = pa.array([seen[y][t] for t in part], pa.int64())
                none = pa.array(np.zeros(len(part), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), *((none, n) if y else (n, none))], ["term", "other", "toxic"])

    once = texts.dropDuplicates(["signature", "y"])
    n = {r["y"]: r["count"] for r in once.groupBy("y").count().collect()}
    sums = once.mapInArrow(run, "term string, other long, toxic long").groupBy("term").agg(F.sum("other").alias("b"), F.sum("toxic").alias("a"))
    toxic, other = n.get(1, 0) + 1, n.get(0, 0) + 1
    shares = sums.where(F.col("a") + F.col("b") >= least).select("term", ((F.col("a") + 0.5) / toxic).alias("p"), ((F.col("b") + 0.5) / other).alias("q"))
    error = F.sqrt(F.col("p") / toxic + F.col("q") / other)
    chosen = shares.where((F.col("p") > times * F.col("q")) & (F.col("p") - F.col("q") > evidence * error)).collect()
    return sorted(row["term"] for row in chosen)


def count_terms(texts: pa.Array, telling: frozenset[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each word and telling beginning occurs in each text: row of the text, key of the term and count, ordered by row.

    Texts are cut at blanks first, so that a piece which occurs many times is
    taken apart once.
    """
    pieces = pc.utf8_split_whitespace(texts)
    coded = pc.list_flatten(pieces).dictionary_encode()
    stems = {t[: BEGINNINGS.start] for t in telling}
    keys, sizes = [], []
    for piece in coded.dictionary.to_numpy(zero_copy_only=False):
        before = len(keys)
        for word in WORD.findall(piece.lower()):
            keys.append(term_key(word))
            if word[: BEGINNINGS.start] in stems:
                keys += [term_key(t) for t in terms_of(word)[1:] if t in telling]
        sizes.append(len(keys) - before)
    sizes, ends = np.array(sizes, np.int64), np.cumsum(sizes, dtype=np.int64)
    known, place = np.unique(np.array(keys, np.int64), return_inverse=True)
    piece = coded.indices.to_numpy()
    held = runs(ends[piece] - sizes[piece], sizes[piece])
    row = np.repeat(pc.list_parent_indices(pieces).to_numpy(), sizes[piece])
    pairs, counts = np.unique(row * len(known) + place[held], return_counts=True)
    row, place = np.divmod(pairs, max(1, len(known)))
    return row, known[place], counts


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of runs in a row, each given by its start and size."""
    return np.repeat(starts + sizes - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about PORTION bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // PORTION)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)]):
        yield batch.slice(start, end - start)


def similar_blocks(matrix: np.ndarray, least: int) -> list[np.ndarray]:
    """Columns in blocks of similar ones: halved along their main direction until at most BLOCK are left, or half of that would be under ``least``."""
    blocks, todo = [], [np.arange(matrix.shape[1])]
    while todo:
        columns = todo.pop()
        if len(columns) <= max(BLOCK, 2 * least):
            blocks.append(columns)
            continue
        apart = matrix[:, columns]
        apart -= apart.mean(axis=1, keepdims=True)
        along = np.cos(np.arange(len(columns)))
        for _ in range(4):
            along = apart.T @ (apart @ along)
            along /= np.sqrt(along @ along) or 1.0
        order = columns[np.argsort(along, kind="stable")]
        todo += [order[: len(order) // 2], order[len(order) // 2 :]]
    return blocks


class LabelledIndex:
    """Inverted index of labelled texts in blocks.

    ``keys`` and ``counts`` hold the terms of one text after the other, each term
    once a text; ``sizes`` says how many belong to each text. Inside, texts are
    in block order; ``text_at`` gives their given rows.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, sizes: np.ndarray, labels: np.ndarray, telling: list[str] = (), neighbours: int = 15):
        self.neighbours, self.labels, self.telling = neighbours, labels.astype(float), frozenset(telling)
        self.base = (self.labels.sum() + 0.01) / (len(labels) + 1)
        self.keys, place, texts_with = np.unique(keys, return_inverse=True, return_counts=True)
        self.idf = np.log((len(labels) + 1) / texts_with)
        self.idf[np.isin(self.keys, np.array([term_key(t) for t in telling], np.int64))] *= TELLING_WEIGHT
        text = np.repeat(np.arange(len(labels)), sizes)
        order = np.argsort(place, kind="stable")
        self.rows = text[order].astype(np.min_scalar_type(len(labels)))
        self.counts = counts[order].astype(np.min_scalar_type(counts.max(initial=0)))
        self.ends = np.concatenate([[0], np.cumsum(texts_with)])
        del text, order, place  # as long as all postings
        self.text_at, self.starts = np.arange(len(labels)), np.zeros(min(1, len(labels)), np.int64)
        self._weigh()
        blocks = similar_blocks(self.matrix, neighbours) if len(labels) else []
        if blocks:
            self.text_at = np.concatenate(blocks)
            self.starts = np.cumsum([0, *map(len, blocks[:-1])])
            del self.matrix, self.finer, self.weights  # before they are made anew
            self.rows = np.argsort(self.text_at).astype(self.rows.dtype)[self.rows]
            self._weigh()
        # Texts without a word speak for others without one.
        silent = self.labels[sizes == 0]
        self.silent = (silent.sum() + self.base) / (len(silent) + 1)

    def _weigh(self) -> None:
        """Unit TF-IDF weights of all terms in all texts; those of common terms also as a matrix."""
        texts_with = np.diff(self.ends)
        place = np.repeat(np.arange(len(self.keys)), texts_with)
        self.weights = (1 + np.log(self.counts, dtype=float)) * self.idf[place]
        self.weights /= np.sqrt(np.bincount(self.rows, self.weights**2, len(self.labels)))[self.rows]
        common = texts_with > COMMON * len(self.labels)
        self.column = np.where(common, np.cumsum(common) - 1, -1)  # of the matrix; -1 for all other terms
        held = common[place]
        self.matrix = np.zeros((common.sum(), len(self.labels)), np.float32, order="F")
        self.finer = np.zeros(self.matrix.shape, np.float16, order="F")  # what single precision leaves out, times FINER
        at, weights = (self.column[place[held]], self.rows[held]), self.weights[held]
        self.matrix[at] = weights
        self.finer[at] = (weights - self.matrix[at]) * FINER
        self.highest = np.maximum.reduceat(self.matrix, self.starts, axis=1) if len(self.labels) else self.matrix

    def __getstate__(self) -> dict:
        """Weights follow from the counts, which are far smaller to send to every task."""
        return {k: v for k, v in self.__dict__.items() if k not in ("weights", "column", "matrix", "finer", "highest")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._weigh()

    def places(self, terms: list[str]) -> list[int]:
        """Positions of the terms that some labelled text holds."""
        found, known = self.find(np.array([term_key(t) for t in terms], np.int64))
        return found[known].tolist()

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of term keys, and whether some labelled text holds them."""
        found = np.searchsorted(self.keys, keys)
        known = found < len(self.keys)
        known[known] = self.keys[found[known]] == keys[known]
        return found, known

    def known_terms(self, texts: pa.Array) -> list[dict[int, int]]:
        """For each text, how often it holds each term of the labelled texts, by position."""
        row, keys, counts = count_terms(texts, self.telling)
        places, known = self.find(keys)
        ends = np.searchsorted(row[known], np.arange(len(texts) + 1)).tolist()
        places, counts = places[known].tolist(), counts[known].tolist()
        return [dict(zip(places[a:b], counts[a:b])) for a, b in zip(ends, ends[1:])]

    def nearest(self, texts: list[dict[int, int]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, given as counts by position: rows and cosines of the ``neighbours`` most similar ones, ties to the smaller row.

        Single precision finds the texts that can be among them; only their
        cosines are summed up in double precision.
        """
        if not len(self.labels):
            yield from ((np.zeros(0, np.int64), np.zeros(0)) for _ in texts)
            return
        common, rest = np.zeros((len(texts), len(self.matrix))), np.zeros((len(texts), len(self.labels)))
        for i, counts in enumerate(texts):
            places = np.fromiter(counts, np.int64, len(counts))
            weights = (1 + np.log(np.fromiter(counts.values(), float, len(counts)))) * self.idf[places]
            weights /= np.sqrt(weights @ weights) or 1.0
            column = self.column[places]
            common[i, column[column >= 0]] = weights[column >= 0]
            places, weights = places[column < 0], weights[column < 0]
            if len(places):
                sizes = self.ends[places + 1] - self.ends[places]
                held = runs(self.ends[places], sizes)
                rest[i] = np.bincount(self.rows[held], self.weights[held] * np.repeat(weights, sizes), len(self.labels))
        short = common.astype(np.float32)
        bounds = short @ self.highest + np.maximum.reduceat(rest, self.starts, axis=1)
        cosines = np.full(rest.shape, -1, np.float32)  # of texts in visited blocks
        edges = [*self.starts.tolist(), len(self.labels)]

        def visit(wanted: np.ndarray) -> None:
            for block in np.flatnonzero(wanted.any(axis=0)).tolist():
                who, own = np.flatnonzero(wanted[:, block]), slice(edges[block], edges[block + 1])
                cosines[who, own] = short[who] @ self.matrix[:, own] + rest[who, own]

        promising = np.argsort(-bounds, axis=1, kind="stable")[:, :FIRST_BLOCKS]
        first = np.zeros(bounds.shape, bool)
        np.put_along_axis(first, promising, True, axis=1)
        visit(first)
        least = np.zeros(len(texts), np.float32)
        for i, blocks in enumerate(promising.tolist()):
            seen = np.concatenate([cosines[i, edges[b] : edges[b + 1]] for b in blocks])
            if len(seen) > self.neighbours:
                least[i] = np.partition(seen, -self.neighbours)[-self.neighbours] - ROUNDING
        visit(~first & (bounds >= least[:, None]))
        for i, found in enumerate(cosines):
            at = np.flatnonzero(found >= max(least[i], np.finfo(np.float32).tiny))
            if len(at) > self.neighbours:
                at = at[found[at] >= np.partition(found[at], -self.neighbours)[-self.neighbours] - ROUNDING]
            terms = np.flatnonzero(common[i])
            weights = (m[at[:, None], terms].astype(float) for m in (self.matrix.T, self.finer.T))
            exact, rows = (next(weights) + next(weights) / FINER) @ common[i, terms] + rest[i, at], self.text_at[at]
            best = np.lexsort((rows, -np.round(exact, 9)))[: self.neighbours]
            yield rows[best], exact[best]

    def scores(self, texts: list[dict[int, int]]) -> Iterator[tuple[float, int]]:
        """Toxic share of the neighbours' votes, weighted by closeness, with one vote for the base rate; and the number of neighbours."""
        for start in range(0, len(texts), AT_ONCE):
            part = texts[start : start + AT_ONCE]
            for counts, (rows, cosines) in zip(part, self.nearest(part)):
                weights = 1 / (1.05 - np.minimum(cosines, 1))
                score = (weights @ self.labels[rows] + self.base) / (weights.sum() + 1) if counts else self.silent
                yield float(score), len(rows)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, sample: int = 20_000) -> DataFrame:
    """One row per document row: doc_id, held_out, score (0 to 1), predicted, n_neighbours, evidence (the telling terms).

    At most ``sample`` labelled documents form the index, which bounds its size
    in every task. A fifth of the documents, by a hash of doc_id, is held out of
    it. Texts without a word of a labelled text, empty and null ones included,
    get the toxic share of labelled texts without words.
    """

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = pa.array([signature(t.as_py()) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("y"), signatures, batch.column("text")], ["y", "signature", "text"])

    chosen = labelled_sample(docs, labels, "toxic", sample).select("y", "text")
    taught = saved(chosen.mapInArrow(signed, "y int, signature long, text string"), "labelled")
    telling = telling_terms(taught)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in portions(whole)):
            row, keys, counts = count_terms(batch.column("text"), frozenset(telling))
            ends = pa.array(np.searchsorted(row, np.arange(len(batch) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(values, kind)) for values, kind in ((keys, pa.int64()), (counts, pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column("y"), *lists], ["y", "keys", "counts"])

    rows = taught.mapInArrow(counted, "y int, keys array<long>, counts array<int>").toArrow().combine_chunks()
    keys, counts = (pc.list_flatten(rows[name]).to_numpy() for name in ("keys", "counts"))
    index = LabelledIndex(keys, counts, pc.list_value_length(rows["keys"]).to_numpy(), rows["y"].to_numpy(), telling)
    names = {place: term for term in telling for place in index.places([term])}
    shared = docs.sparkSession.sparkContext.broadcast(index)  # unpacked once per worker, not per task; its size follows from ``sample``

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in (part for whole in batches for part in portions(whole)):
            texts = index.known_terms(batch.column("text"))
            found = [(score, int(score >= threshold), n, sorted(names[t] for t in names.keys() & counts.keys())) for counts, (score, n) in zip(texts, index.scores(texts))]
            columns = [pa.array([r[i] for r in found], t) for i, t in enumerate((pa.float64(), pa.int32(), pa.int32(), pa.list_(pa.string())))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), *columns], ["doc_id", "held_out", "score", "predicted", "n_neighbours", "evidence"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(~train_share(), F.lit(False)).alias("held_out"), F.col("text").cast("string"))
    return texts.mapInArrow(scored, "doc_id long, held_out boolean, score double, predicted int, n_neighbours int, evidence array<string>")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores for the whole ``documents`` table, learned from ``labels``."""
    return score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
