"""Quality rules: counts of repeats and symbols, and distance from how each language is usually written.

A text is compared with references built from all documents of each language
that has enough of them:
the shares of character classes, and the shares of the language's common words.
The Jensen-Shannon distance to the closest reference tells how unusual a text
is. Short texts vary by chance, so each comparison has a minimum length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailscope.llm.common import read_table, saved

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\v\f\r"
WINDOW = 8

# Byte classes: small letters, capitals, digits, blanks, sentence marks, emphasis, other ASCII, other scripts and accents.
CLASSES = 8
CLASS_OF = np.full(256, 6)
CLASS_OF[128:] = 7
LETTERS = [0, 1, 7]
for _class, _bytes in enumerate((bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", BLANKS, b".,;:'\"()-", b"!?")):
    CLASS_OF[list(_bytes)] = _class


@dataclass(frozen=True)
class Limits:
    """When a text counts as unlike its language.

    A limit is ``floor + chance / sqrt(length)``: what texts of that length
    differ by anyway. Texts under the minimum length are not compared.
    """

    common_share: float = 0.004  # a word is common when it makes up this share of a language's words
    class_floor: float = 0.13
    class_chance: float = 2.2
    min_bytes: int = 100
    word_floor: float = 0.09
    word_chance: float = 2.0
    min_words: int = 50
    # A language with fewer texts or words is no reference: its texts would be compared with themselves.
    reference_texts: int = 15
    reference_words: int = 2000


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words occurring twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(window):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + (ids[i : i + n] ^ (ids[i : i + n] >> np.uint64(29)))
    order = np.argsort(mixed, kind="stable")
    same = mixed[order[1:]] == mixed[order[:-1]]
    if not same.any():
        return 0
    again = np.zeros(len(words) + 1, np.int64)
    hits = np.zeros(n, bool)
    hits[order[1:][same]] = hits[order[:-1][same]] = True
    np.add.at(again, np.flatnonzero(hits), 1)
    np.add.at(again, np.flatnonzero(hits) + window, -1)
    return int((np.cumsum(again) > 0).sum())


def text_counts(text: str) -> tuple[list[bytes], dict[str, int]]:
    """The words of a text and its counts."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return words, {
        "n_words": len(words),
        "word_chars": len(text) - (len(raw) - len(raw.translate(None, BLANKS))),
        "n_symbols": len(raw) - len(raw.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
    }


def class_counts(text: str) -> np.ndarray:
    octets = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    return np.bincount(CLASS_OF, np.bincount(octets, minlength=256), CLASSES)


def any_letters(counts: np.ndarray) -> np.ndarray:
    """Class counts with all letters as one class, so that texts in other scripts can be compared."""
    others = [i for i in range(CLASSES) if i not in LETTERS]
    return np.column_stack([counts[:, LETTERS].sum(axis=1), counts[:, others]])


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) between rows of ``p`` and each row of ``q``."""
    p = p[:, None, :] / np.maximum(p.sum(axis=1), 1e-300)[:, None, None]
    q = q[None, :, :] / np.maximum(q.sum(axis=1), 1e-300)[None, :, None]
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)
    return np.sqrt(np.clip(parts.sum(axis=2) / 2, 0, 1))


def _by_language(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"), F.col("text").cast("string")).where("text IS NOT NULL")


def common_words(docs: DataFrame, limits: Limits) -> dict[str, list[bytes]]:
    """Every word that makes up at least ``common_share`` of its language's words over all documents.

    Languages too small for a reference are left out, and so are texts without a
    language, unless no text has one: then all count as one language.

    A task reports the words that reach a quarter of that share among its own
    words. A word left out everywhere cannot reach the share overall; what the
    silent tasks may add to a reported word is bounded the same way, so at most
    4 / (3 x share) words of a language come back, whatever the input size.
    """

    share = limits.common_share

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)
        texts: Counter = Counter()
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                texts[lang] += 1
                seen[lang].update(text.as_py().encode("utf-8", "replace").lower().split())
        rows = []
        for lang, words in seen.items():
            total = words.total()
            rows += [(lang, w, n, total, 0) for w, n in words.items() if n >= share * total / 4] + [(lang, None, total, total, texts[lang])]
        types = (pa.string(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)], ["lang", "word", "n", "reported", "texts"])

    parts = saved(_by_language(docs).mapInArrow(run, "lang string, word binary, n long, reported long, texts long"), "words")
    sums = parts.where("word IS NOT NULL").groupBy("lang", "word").agg(F.sum("n").alias("n"), F.sum("reported").alias("reported"))
    totals = parts.where("word IS NULL").groupBy("lang").agg(F.sum("n").alias("total"), F.sum("texts").alias("texts"))
    totals = totals.where((F.col("total") >= limits.reference_words) & (F.col("texts") >= limits.reference_texts))
    if not parts.where("lang <> ''").isEmpty():
        totals = totals.where("lang <> ''")
    most = F.col("n") + share / 4 * (F.col("total") - F.col("reported"))
    found: dict[str, list[bytes]] = {}
    for row in sums.join(totals, "lang").where(most >= share * F.col("total")).select("lang", "word").collect():
        found.setdefault(row["lang"], []).append(bytes(row["word"]))
    return {lang: sorted(words) for lang, words in found.items()}


def language_references(docs: DataFrame, words: dict[str, list[bytes]]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Per language in ``words``, over all its documents: character-class counts, and counts of its common words with all other words last."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        place = {lang: {w: i for i, w in enumerate(own)} for lang, own in words.items()}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                if lang in place:
                    text = text.as_py()
                    both = np.concatenate([class_counts(text), word_counts(text.encode("utf-8", "replace").lower().split(), place[lang])])
                    sums[lang] = sums[lang] + both if lang in sums else both
        rows = [(lang, i, float(n)) for lang, both in sums.items() for i, n in enumerate(both)]
        yield pa.RecordBatch.from_pylist([dict(zip(("lang", "bin", "n"), r)) for r in rows], pa.schema([("lang", pa.string()), ("bin", pa.int32()), ("n", pa.float64())]))

    sums = _by_language(docs).mapInArrow(run, "lang string, bin int, n double").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    out = {lang: np.zeros(CLASSES + len(own) + 1) for lang, own in words.items()}
    for row in sums.collect():
        out[row["lang"]][row["bin"]] = row["n"]
    return {lang: (both[:CLASSES], both[CLASSES:]) for lang, both in out.items()}


def word_counts(words: list[bytes], place: dict[bytes, int]) -> np.ndarray:
    """Counts of the words that have a place; the last bin holds all others."""
    found = Counter(filter(place.__contains__, words))
    counts = np.zeros(len(place) + 1)
    for word, n in found.items():
        counts[place[word]] = n
    counts[-1] = len(words) - found.total()
    return counts


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
Verdicts = tuple[np.ndarray, ...]


def text_judge(docs: DataFrame, limits: Limits = Limits()) -> Callable[[pa.Array, pa.Array], Verdicts]:
    """Learn the references from ``docs``; returns a function that judges a batch of texts with their languages.

    It gives the counts, both distances, words_compared, base_failed and kept.
    base_failed: fewer than 20 words, or over 30 % of the words in repeated
    windows. kept: not failed, and near enough to a language in character classes
    and in common words, where the text is long enough to tell. Other languages'
    words say nothing about a text whose own language is too small for a
    reference: words_compared is false then, and all letters count as one class.
    """
    words = common_words(docs, limits)
    references = language_references(docs, words)
    every = sorted({w for own in words.values() for w in own})
    place = {w: i for i, w in enumerate(every)}
    # For each language: where its words stand among all, and its reference counts.
    langs = [([place[w] for w in words[lang]], *references[lang]) for lang in sorted(words)]

    def distances(by_class: np.ndarray, by_word: np.ndarray, rare: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not langs:
            return np.zeros(len(by_class)), np.zeros(len(by_class))
        classes = np.stack([classes for _, classes, _ in langs])
        near = js_distance(by_class, classes).min(axis=1)
        near[rare] = js_distance(any_letters(by_class[rare]), any_letters(classes)).min(axis=1)
        each = []
        for own, _, reference in langs:
            common = by_word[:, own]
            rest = by_word.sum(axis=1, keepdims=True) - common.sum(axis=1, keepdims=True)
            each.append(js_distance(np.hstack([common, rest]), reference[None])[:, 0])
        return near, np.min(each, axis=0)

    def judge(texts: pa.Array, own_langs: pa.Array) -> Verdicts:
        rare = np.array([bool(langs) and lang not in (None, "") and str(lang) not in words for lang in own_langs.to_pylist()], bool)
        rows, by_class, by_word = [], [], []
        for value in texts:
            text = value.as_py() or ""
            own, counts = text_counts(text)
            rows.append([counts[n] for n in COUNTS])
            by_class.append(class_counts(text))
            by_word.append(word_counts([w.lower() for w in own], place))
        counts = np.array(rows, np.int64).reshape(-1, len(COUNTS))
        by_class = np.array(by_class, float).reshape(-1, CLASSES)
        n_words, n_bytes = counts[:, 0], by_class.sum(axis=1)
        class_distance, word_distance = distances(by_class, np.array(by_word).reshape(-1, len(place) + 1), rare)
        failed = (n_words < 20) | (100 * counts[:, 4] > 30 * n_words)
        odd = (n_bytes >= limits.min_bytes) & (class_distance > limits.class_floor + limits.class_chance / np.sqrt(np.maximum(n_bytes, 1)))
        odd |= ~rare & (n_words >= limits.min_words) & (word_distance > limits.word_floor + limits.word_chance / np.sqrt(np.maximum(n_words, 1)))
        return counts, class_distance, word_distance, ~rare, failed, ~failed & ~odd

    return judge


def judge_texts(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row per document row: doc_id, the counts, both distances, words_compared, base_failed and kept.

    Null and empty texts have no words and fail. Documents without a language
    are compared with the closest reference. Those of a language too small for a
    reference are judged by their counts and character classes. If no language is
    large enough, the counts alone decide.
    """
    judge = text_judge(docs, limits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, *rest = judge(batch.column("text"), batch.column("lang"))
            names = ["doc_id", *COUNTS, "class_distance", "word_distance", "words_compared", "base_failed", "kept"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, [*counts.T, *rest])], names)

    schema = "doc_id long, " + ", ".join(f"{n} long" for n in COUNTS) + ", class_distance double, word_distance double, words_compared boolean, base_failed boolean, kept boolean"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string")).mapInArrow(run, schema)


def keep_good_texts(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents whose verdict is kept, with all their columns."""
    judge = text_judge(docs, limits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(judge(batch.column("text"), batch.column("lang"))[-1]))

    return docs.mapInArrow(run, docs.schema)


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdicts for the whole ``documents`` table."""
    return judge_texts(read_table(spark, root, "documents"))
