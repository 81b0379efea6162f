"""Encode texts as byte-pair tokens with word ends, and decode them again.

Merging pairs step by step visits a word once per merge. Here each prefix of a
word is visited once instead: the last token of a prefix's encoding is unique,
so one table entry per prefix is enough. An automaton over all tokens names
those that end at a position; the right one is compatible with the last token
of the prefix before it, which means that merging their joined symbols gives
just these two. Following the entries back from the end of the word gives
exactly the ids that merging gives.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailscope.llm.common import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
# How normalized text splits into words: contractions, letters, single digits, other marks; white space is dropped.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
CACHED = 400_000
ROWS_AT_ONCE = 256


def byte_letters() -> dict[str, str]:
    """The letter that vocabulary files write for each byte: printable bytes stand for themselves, others follow from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): chr(b if b in printable else 256 + others.index(b)) for b in range(256)}


class PairMerges:
    """Tokens of single words, from a vocabulary and its ordered merges.

    A symbol is a byte; the last byte of a word is a symbol of its own. Spelled
    out, a word has one character per symbol, the last one shifted by 256.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        self.rank = {(vocabulary[a], vocabulary[b]): n for n, (a, b) in enumerate(merges)}
        self.parts = {vocabulary[a + b]: (n, vocabulary[a], vocabulary[b]) for n, (a, b) in reversed([*enumerate(merges)])}
        self.compatible = lru_cache(CACHED)(self._compatible)
        as_byte = str.maketrans({letter: byte for byte, letter in byte_letters().items()})
        self.ending = ahocorasick.Automaton()
        reached = set()
        for token, i in vocabulary.items():
            if i in self.parts:
                continue
            reached.add(i)
            self._add(token, i, as_byte)
        named = {i: token for token, i in vocabulary.items()}
        for i, (n, left, right) in sorted(self.parts.items(), key=lambda part: part[1]):
            # A token whose symbols merge in another way never appears in an encoding.
            if left in reached and right in reached and self._compatible(left, right, n):
                reached.add(i)
                self._add(named[i], i, as_byte)
        self.ending.make_automaton()

    def _add(self, token: str, i: int, as_byte: dict) -> None:
        symbols = token.removesuffix(WORD_END).translate(as_byte)
        if token.endswith(WORD_END):
            symbols = symbols[:-1] + chr(ord(symbols[-1]) + 256)
        self.ending.add_word(symbols, (i, len(symbols)))

    def _compatible(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether no merge joins the two tokens, looking only at merges earlier than ``before``.

        Goes back in time from the finished tokens: takes apart the one that
        was merged later and asks whether the symbols that then met at the
        border would have merged first. Of equal merges the leftmost goes first.
        """
        while True:
            if self.rank.get((left, right), before) < before:
                return False
            left_made, right_made = self.parts.get(left), self.parts.get(right)
            if left_made and (not right_made or left_made[0] > right_made[0]):
                before, left = left_made[0], left_made[2]
            elif right_made:
                before, right = right_made[0] + 0.5, right_made[1]
            else:
                return True

    def encode(self, word: str) -> list[int]:
        """Ids of one word."""
        symbols = word.encode("utf-8", "surrogatepass").decode("latin-1")
        symbols = symbols[:-1] + chr(ord(symbols[-1]) + 256)
        last, done, compatible = [(-1, 0)], 0, self.compatible  # of every prefix; -1 stands for nothing and goes with all
        for end, found in self.ending.iter(symbols):
            if end == done and compatible(last[end + 1 - found[1]][0], found[0]):
                last.append(found)
                done += 1
        ids, end = [], len(symbols)
        while end:
            token, size = last[end]
            ids.append(token)
            end -= size
        return ids[::-1]


class KnownWords(dict):
    """Ids of words as little-endian 32-bit integers; remembers what it has encoded, up to a bound."""

    def __init__(self, merges: PairMerges):
        self.encode = merges.encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED:
            self.clear()
        found = self[word] = array("I", self.encode(word)).tobytes()
        return found


class TextCodec:
    """Encodes whole texts and decodes ids, for one tokenizer file's content."""

    def __init__(self, content: str):
        file = json.loads(content)
        self.words = KnownWords(PairMerges(file["model"]["vocab"], file["model"]["merges"]))
        self.added = {token["content"]: token["id"].to_bytes(4, "little") for token in file["added_tokens"]}
        self.names = {i: token for token, i in file["model"]["vocab"].items()} | {t["id"]: t["content"] for t in file["added_tokens"]}
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers. Added tokens are found first, in the text as written."""
        found = []
        for i, part in enumerate(self.split.split(text) if self.split else [text]):
            if i % 2:
                found.append(self.added[part])
            else:
                # Sigma has two small forms; the vocabulary knows the one inside words.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += map(self.words.__getitem__, WORDS.findall(part))
        return b"".join(found)

    def decode(self, ids: list[int]) -> str:
        """Tokens as the vocabulary writes them, joined by blanks; unknown ids are left out."""
        return " ".join(filter(None, map(self.names.get, ids)))


@lru_cache(1)
def codec(content: str) -> TextCodec:
    return TextCodec(content)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Every text's token ids: doc_id, ids (array of int).

    ``tokenizer`` is the content of a tokenizer file. Null, empty and blank
    texts have no ids; rows that repeat a doc_id are encoded each; other columns
    are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(tokenizer).encode
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                ids = [encode(text or "") for text in rows.column("text").to_pylist()]
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``decoded`` to doc_id and ids: the tokens' text; null ids give an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = codec(tokenizer).decode
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                lists = rows.column("ids").fill_null([])
                ends, ids = lists.offsets.to_pylist(), lists.values.to_numpy(zero_copy_only=False)
                texts = [decode(ids[i:j].tolist()) for i, j in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def tokenizer_content(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def document_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of ids and decoded text, for every document."""
    tokenizer = tokenizer_content()
    decoded = decode_ids(encode_texts(read_table(spark, root, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
