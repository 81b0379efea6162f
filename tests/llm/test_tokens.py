"""Token encoding and token alignment against the tokenizer libraries and plain loops."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, documents
from trailscope.llm import bpe
from trailscope.llm import token_alignment as ta

# Made up for the tests: control tokens as text, mixed scripts, repeated letters, white space of all kinds.
TEXTS = [
    "Hello there, it's 2024!",
    "a<|endoftext|>B <|startoftext|> <s> </s>",
    " two  blanks \n\n\ttab and end  ",
    "aaaa aaaaa aaaaaaa " * 20,
    "ΑΣ ΣΟΦΟΣ İstanbul ﬁ ½ é é 日本語 😀\x00\x85 　x",
    "a piece mark ▁ inside",
]


def random_texts(n: int) -> list[str]:
    rng = random.Random(3)
    alphabets = ["ab ", "the an i", "hello wrd\n\t ", "éßü σλ's ", "0123 .,!?", "日本 語テ"]
    return ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(0, 40))) for _ in range(n)]


def test_encoding_equals_merging(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    texts = ODD_TEXTS + TEXTS + random_texts(2000)
    content = bpe.tokenizer_content()
    rows = bpe.decode_ids(bpe.encode_texts(documents(spark, texts), content), content).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.decoded == tokenizer.decode(expected, skip_special_tokens=False)


def test_encoding_of_an_empty_table(spark):
    docs = documents(spark, ["x"]).where(F.lit(False))
    assert bpe.encode_texts(docs, bpe.tokenizer_content()).count() == 0


def test_equal_merges_join_from_the_left():
    merges = bpe.PairMerges({"a": 0, "b": 1, "a</w>": 2, "b</w>": 3, "aa": 4, "aab</w>": 5}, [["a", "a"], ["aa", "b</w>"]])
    assert merges.encode("aaaab") == [4, 5]
    assert merges.encode("aaab") == [4, 0, 3]


def aligned_plainly(text: str | None, a: Tokenizer, b: sentencepiece.SentencePieceProcessor, a_bytes: dict) -> tuple:
    """Groups, and how often each pair of ids shares a group and overlaps, by comparing all tokens of a text."""
    whole = " " + (text or "")
    ids = a.encode(whole, add_special_tokens=False).ids, b.encode(text or "")
    names = [b.id_to_piece(i) for i in ids[1]]
    tokens = [a_bytes[i] for i in ids[0]], [bytes([int(n[3:5], 16)]) if n.startswith("<0x") else n.replace("▁", " ").encode() for n in names]
    if not text or b"".join(tokens[1]) != whole.encode():
        return "", {}, {}
    ends = [list(accumulate(map(len, side))) for side in tokens]
    starts = [[0, *side] for side in ends]
    groups, shared, overlaps, start = [], Counter(), Counter(), 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        x, y = ([k for k, e in enumerate(side) if start < e <= end] for side in ends)
        groups.append(",".join(str(ids[0][k]) for k in x) + "|" + ",".join(str(ids[1][k]) for k in y))
        for i in x:
            for j in y:
                shared[ids[0][i], ids[1][j]] += 1
                overlaps[ids[0][i], ids[1][j]] += starts[0][i] < ends[1][j] and starts[1][j] < ends[0][i]
        start = end
    return ";".join(groups), shared, overlaps


@pytest.fixture(scope="module")
def plain():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    letters = {letter: ord(byte) for byte, letter in bpe.byte_letters().items()}
    a_bytes = {i: bytes(letters.get(c, 0) for c in token) for token, i in a.get_vocab().items()}
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, ta.PIECE_FILE))
    return lambda text: aligned_plainly(text, a, b, a_bytes)


@pytest.mark.parametrize("broadcast_pairs", [ta.BROADCAST_PAIRS, 0])
def test_alignment_and_link_ratings(spark, plain, monkeypatch, broadcast_pairs):
    monkeypatch.setattr(ta, "BROADCAST_PAIRS", broadcast_pairs)
    texts = [t for t in ODD_TEXTS if len(t or "") < 1000] + TEXTS + random_texts(300)
    aligned = ta.align_texts(documents(spark, texts), *ta.tokenizer_files()).cache()
    expected = [plain(text) for text in texts]
    for row in aligned.collect():
        groups, shared, overlaps = expected[row.doc_id]
        assert row.groups == groups
        assert {(link.a, link.b): link.times for link in row.links} == shared
        assert {(link.a, link.b): link.overlaps for link in row.links} == overlaps

    holding = Counter(pair for _, shared, _ in expected for pair in shared)
    highest: Counter = Counter()
    for (a, _), n in holding.items():
        highest[a] = max(highest[a], n)
    rated = ta.rate_links(aligned.drop("groups")).collect()
    assert len(rated) == len(texts)
    for row in rated:
        _, shared, _ = expected[row.doc_id]
        assert row.n_links == sum(shared.values())
        assert row.n_best == sum(n for (a, b), n in shared.items() if holding[a, b] == highest[a])
        assert row.count_sum == sum(n * holding[pair] for pair, n in shared.items())


def test_long_texts_align(spark):
    rows = ta.align_texts(documents(spark, ["x" * 50_000, "word " * 30_000]), *ta.tokenizer_files()).orderBy("doc_id").collect()
    assert [sum(link.times for link in row.links) > 0 for row in rows] == [True, True]
    assert rows[1].n_groups == 30_001


def test_token_links_of_overlapping_and_separate_tokens():
    # |aa|bb|cc| against |a|abb|cc|: one group of two and two tokens, one of a single pair.
    a_groups, b_groups, in_a, in_b, overlaps = ta.token_links(np.array([2, 2, 2]), np.array([1, 3, 2]))
    assert a_groups.tolist() == [0, 0, 1] and b_groups.tolist() == [0, 0, 1]
    assert list(zip(in_a.tolist(), in_b.tolist(), overlaps.tolist())) == [(0, 0, True), (0, 1, True), (1, 0, False), (1, 1, True), (2, 2, True)]
