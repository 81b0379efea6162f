"""Operators over single documents and groups of documents, against brute force on small rows."""

from __future__ import annotations

import hashlib
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import DOCS, ODD_TEXTS, documents, prose
from trailscope.llm import licenses, mixing, near_duplicates, packing, personal_data, quality_ranking, text_rules, toxicity

BLANKS = r"[^\x20\x09-\x0D]+"


def training(spark, label: str, mark: str, n: int = 400):
    """Documents and labels; label 1 (or 0 for quality) goes to the texts with ``mark``."""
    rng = random.Random(3)
    marked = [rng.random() < 0.3 for _ in range(n)]
    texts = [prose(rng, "en", 60) for _ in range(n)]
    texts = [t.replace(" ", mark, 12) if m else t for t, m in zip(texts, marked)]
    labels = spark.createDataFrame([(i, int(m)) for i, m in enumerate(marked)], f"doc_id long, {label} int")
    return documents(spark, texts), labels, np.array(marked)


# ---------------------------------------------------------------- every operator on odd and empty tables


def each_operator(docs, labels):
    yield quality_ranking.rank_quality(docs, labels)
    yield toxicity.score_toxicity(docs, labels)
    yield text_rules.judge_texts(docs)
    yield near_duplicates.near_duplicate_groups(docs)
    yield personal_data.find_personal_data(docs)


def test_odd_rows_give_one_result_each_and_empty_tables_none(spark):
    docs = documents(spark, ODD_TEXTS).union(spark.createDataFrame([(None, "no id", None, None, None, "own"), (3, "same text here", "de", "src0", 14, "own")], DOCS + ", score string"))
    labels = spark.createDataFrame([(0, 1, 0), (3, 0, 1), (4, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for result in each_operator(docs, labels):
        assert result.count() == len(ODD_TEXTS) + 2
    for result in each_operator(docs.where("1 = 0"), labels.where("1 = 0")):
        assert result.count() == 0
    assert packing.pack(docs.where("1 = 0"), packing.vocabulary()).count() == 0
    assert packing.pack(docs, packing.vocabulary()).select("doc_id").where("doc_id IS NULL").count() == 1
    for empty in (docs.where("1 = 0"), docs):
        assert licenses.find_licences(empty).count() == 0
    assert mixing.sample_mixture(docs.where("1 = 0")).count() == 0
    assert set(mixing.sample_mixture(docs, budget=1.0, targets={"source": 1.0}).columns) >= {"score", "_probability"}


# ---------------------------------------------------------------- classifiers


def test_quality_ranking_separates_held_out_documents(spark):
    docs, labels, marked = training(spark, "quality", " ### ")
    got = quality_ranking.rank_quality(docs, labels.withColumn("quality", 1 - F.col("quality"))).toPandas().sort_values("doc_id")
    held_out = np.array([zlib.crc32(str(i).encode()) % 5 == 0 for i in range(len(marked))])
    assert (got.held_out.to_numpy() == held_out).all()
    assert ((got.predicted == 1).to_numpy() == ~marked)[held_out].mean() > 0.95
    assert ((got.score >= 0.3) == (got.predicted == 1)).all() and got.score.between(0, 1).all()


def test_toxicity_votes_separate_held_out_documents(spark):
    docs, labels, marked = training(spark, "toxic", " nastyword ")
    got = toxicity.score_toxicity(docs, labels).toPandas().sort_values("doc_id")
    assert ((got.predicted == 1).to_numpy() == marked)[got.held_out].mean() > 0.95


def test_a_copy_of_a_toxic_text_with_rare_words_is_toxic(spark):
    docs, labels, _ = training(spark, "toxic", " nastyword ")
    rare = "you are nothing but a vorkle gribbit and a smeddling quabfoot of the house"  # insults made up for the test
    both = spark.createDataFrame([(1000, rare, "en", "src0", 70), (1001, rare, "en", "src0", 70)], DOCS).withColumn("score", F.lit("own"))
    taught = next(i for i in (1000, 1001) if zlib.crc32(str(i).encode()) % 5)
    got = toxicity.score_toxicity(docs.union(both), labels.union(spark.createDataFrame([(taught, 1)], labels.schema)))
    assert [r.predicted for r in got.where("doc_id >= 1000").collect()] == [1, 1]


def test_words_are_counted_in_whole_texts_but_each_piece_is_taken_apart_once(monkeypatch):
    texts = [*ODD_TEXTS, "ΟΔΟΣ\x1cİstanbul, don't\u2003x²-Y_z", "same texting\u00a0texting text"]
    expected = []
    for text in texts:
        words = Counter(toxicity.WORD.findall((text or "").lower()))
        expected.append({toxicity.term_key(w): n for w, n in words.items()})
    expected[-1][toxicity.term_key("text-")] = 2
    taken = []
    key = toxicity.term_key
    monkeypatch.setattr(toxicity, "term_key", lambda term: taken.append(term) or key(term))
    row, keys, counts = toxicity.count_terms(pa.array(texts), frozenset(["text-"]))
    found = [{} for _ in texts]
    for i, k, n in zip(row.tolist(), keys.tolist(), counts.tolist()):
        found[i][k] = n
    assert found == expected
    assert taken.count("word") == 1 and taken.count("same") == 1


def test_search_equals_comparing_with_every_text():
    rng = random.Random(1)
    words = [*"abcdefgh", *(f"rare{i}" for i in range(300))]
    texts = [{t: rng.randint(1, 4) for t in [*rng.sample(words[:8], rng.randint(1, 4)), *rng.sample(words[8:], rng.randint(0, 3))]} for _ in range(900)]
    keys, counts = (np.array([x for t in texts for x in part(t)]) for part in (lambda t: map(toxicity.term_key, t), dict.values))
    index = toxicity.LabelledIndex(keys, counts, np.array([len(t) for t in texts]), np.array([i % 2 for i in range(900)]), ["a", "rare7"])
    assert 0 < len(index.matrix) < len(index.keys)
    holding = Counter(w for t in texts for w in t)
    idf = {w: np.log(901 / n) * (toxicity.TELLING_WEIGHT if w in ("a", "rare7") else 1) for w, n in holding.items()}
    every = np.array([[(1 + np.log(t[w])) * idf[w] if w in t else 0 for w in idf] for t in texts])
    every /= np.linalg.norm(every, axis=1, keepdims=True)
    found = index.nearest([{index.places([w])[0]: n for w, n in t.items()} for t in texts[:60]])
    for query, (rows, cosines) in zip(every, found):
        best = np.lexsort((np.arange(900), -np.round(every @ query, 9)))[: index.neighbours]
        assert np.allclose(cosines, (every @ query)[best], atol=1e-8)


# ---------------------------------------------------------------- rules


@pytest.mark.parametrize("n", [1, 14, 15])
@pytest.mark.parametrize("letters", ["aeiostrlmn", "аеиострлмн"], ids=["latin", "cyrillic"])
def test_good_texts_of_a_rare_language_stay(spark, n, letters):
    """Made-up words of a third language beside many texts of two others; junk under the same tag still goes."""
    rng = random.Random(n)
    common = ["".join(rng.choices(letters, k=k)) for k in (1, 2, 2, 3, 3, 4)]
    rare = [" ".join(rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices(letters, k=6)) for _ in range(150)) + "." for _ in range(n)]
    junk = " ".join("".join(rng.choices("#*$%&|<>0123456789", k=6)) for _ in range(150))
    known = [(i, prose(rng, lang, 150), lang) for i, lang in enumerate(["en", "de"] * 75)]
    rows = [*known, *((1000 + i, text, "xx") for i, text in enumerate(rare)), (2000, junk, "yy")]
    found = {r.doc_id: r for r in text_rules.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[1000 + i].kept for i in range(n)) and not found[2000].kept
    assert found[1000].words_compared == (n >= 15) and found[0].words_compared


def test_counts_equal_a_plain_reading():
    rng = random.Random(5)
    for n in (0, 1, 8, 9, 40, 300):
        text = "\n".join(" ".join(rng.choices(["a", "bé", "c|d", "#", "<e>"], k=rng.randint(0, 9))) for _ in range(n // 4 + 1))
        words = re.findall(BLANKS, text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if re.search(BLANKS, line)]
        _, got = text_rules.text_counts(text)
        assert got == {
            "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered),
        }


def test_unusual_texts_go_and_usual_ones_stay(spark):
    rng = random.Random(8)
    usual = [prose(rng, "en" if i % 2 else "de", 40 + 3 * i) for i in range(150)]
    unusual = [prose(rng, "en", 150).upper().replace(" ", "!! ") for _ in range(8)] + [prose(rng, "de", 150).replace(" ", " | ") for _ in range(8)]
    docs = documents(spark, usual + unusual)
    kept = {r.doc_id for r in text_rules.keep_good_texts(docs).collect()}
    assert len(kept & set(range(150))) >= 147 and not kept & set(range(150, 166))
    assert text_rules.keep_good_texts(docs).columns == docs.columns


def test_junk_is_no_reference_for_itself(spark):
    rng = random.Random(9)
    usual = [prose(rng, "en" if i % 2 else "de", 40 + 3 * i) for i in range(150)]
    junk = [prose(rng, "en", 150).upper().replace(" ", "!! ") for _ in range(30)]
    lang = F.when(F.col("doc_id") == 150, "xx").when(F.col("doc_id") < 150, F.col("lang"))  # one of a language of its own, the others without one
    kept = {r.doc_id for r in text_rules.keep_good_texts(documents(spark, usual + junk).withColumn("lang", lang)).collect()}
    assert len(kept & set(range(150))) >= 147 and not kept & set(range(150, 180))


# ---------------------------------------------------------------- near duplicates


def test_groups_equal_comparing_all_fingerprints(spark):
    rng = random.Random(2)
    texts = [prose(rng, "en", 80) for _ in range(60)]
    texts += [t + " more" for t in texts[:25]] + [t.upper() for t in texts[:10]] + ["", None, "one", "two words"]
    got = near_duplicates.near_duplicate_groups(documents(spark, texts)).toPandas().sort_values("doc_id")
    fps = [int(x, 16) for x in got.fingerprint]
    assert fps == [near_duplicates.fingerprint(t) for t in texts]
    want = list(range(len(fps)))
    for _ in fps:  # smallest id reachable, by spreading it along the links
        want = [min(want[j] for j, b in enumerate(fps) if (a ^ b).bit_count() <= 3) for a in fps]
    assert got.component_id.tolist() == want
    assert near_duplicates.keep_one_of_each_group(documents(spark, texts)).count() == len(set(want))


def test_rows_are_told_apart_without_unique_ids(spark):
    rng = random.Random(7)
    a, b, c, d = (prose(rng, "en", 80) for _ in range(4))
    rows = [(i, t, "en", "src0", len(t)) for i, t in [(1, a), (1, b), (1, b), (2, a), (None, c), (None, c), (None, d), (None, a)]]
    kept = near_duplicates.keep_one_of_each_group(spark.createDataFrame(rows, DOCS)).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(1, a), (1, b), (None, c), (None, d)])


@pytest.mark.parametrize("max_bits", [0, 1, 3])
def test_trie_pairs_equal_all_pairs(max_bits):
    rng = np.random.default_rng(max_bits)
    fps = np.unique(rng.integers(0, 1 << 12, 500).astype(np.uint64) | np.uint64(1 << 63))
    found = {frozenset(p) for a, b in near_duplicates.close_pairs(fps, np.array([0]), np.array([len(fps)]), max_bits) for p in zip(a.tolist(), b.tolist())}
    want = {frozenset((i, j)) for i in range(len(fps)) for j in range(i) if int(fps[i] ^ fps[j]).bit_count() <= max_bits}
    assert found == want


# ---------------------------------------------------------------- personal data


def plain_spans(text):
    """The base finds by plain regular expressions."""
    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 12 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15),
    }
    found = []
    for order, (kind, (regex, good)) in enumerate(patterns.items()):
        for m in re.finditer(regex, text or ""):
            if good(m.group(), re.sub(r"\D", "", m.group())):
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(f[2] for f in sorted(found))


# Made-up addresses and numbers; the card numbers are public test numbers.
PERSONAL = [
    "write to a.b@c.example.com_d@e.org or +1 (555) 010-4477 now", "1.2.3.4.5.6.7.8 and 999.1.1.1", "4111 1111 1111 1111, 4111-1111-1111-1112",
    "é😀 x@y.de 010.0.0.255 \x01 5500005555555559 \x02", "+1 (((( 5", "a@b", "4111111111111111 4111111111111111", "1" * 3000, "a." * 3000 + "@", "@".join("ab" * 500),
]


def test_base_finds_equal_plain_patterns_and_masks_hide_them(spark):
    docs = documents(spark, PERSONAL + ODD_TEXTS)
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    for i, text in enumerate(PERSONAL + ODD_TEXTS):
        assert got[i].base_sha256 == hashlib.sha256(plain_spans(text).encode()).hexdigest()
        assert set(filter(None, plain_spans(text).split(","))) <= set(got[i].spans.split(","))
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[0] == "write to [EMAIL][EMAIL] or [PHONE] now"
    assert masked[3] == "é😀 [EMAIL] [IP] \x01 [CARD] \x02"
    assert all(masked[len(PERSONAL) + i] == t for i, t in enumerate(ODD_TEXTS))


# ---------------------------------------------------------------- packing


def test_token_ids_equal_the_tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    import os

    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = [t or "" for t in ODD_TEXTS] + ["  a", "a  b  ", "x\n y", "it's  we'll 'S", "é　 ö 12", "\n\n a", "a   b\r\n c", "日本 語 "]
    for text in texts:
        ids = np.frombuffer(packing.token_bytes(text, packing.vocabulary()), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


def test_added_tokens_inside_texts_keep_their_ids():
    tokenizers = pytest.importorskip("tokenizers")
    import os

    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up texts around the mark.
    for text in ["<|endoftext|>", "one <|endoftext|> two", "a  <|endoftext|><|endoftext|>\n b", "<|endoftext|", " <|endoftext|>  c"]:
        ids = np.frombuffer(packing.token_bytes(text, packing.vocabulary()), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


def test_every_token_has_one_place(spark):
    rng = random.Random(4)
    texts = [prose(rng, "en", rng.choice([3, 50, 200, 900])) for _ in range(120)] + [None, ""]
    got = packing.pack(documents(spark, texts), packing.vocabulary(), capacity=256).toPandas().sort_values(["sequence_id", "offset"])
    assert ((got.groupby("sequence_id").length.cumsum() - got.length) == got.offset).all()
    assert got.groupby("sequence_id").length.sum().max() <= 256
    assert got.sequence_id.nunique() <= 1.03 * got.length.sum() / 256 + 1
    for doc_id, pieces in got.sort_values("piece").groupby("doc_id"):
        ids = packing.token_bytes(texts[doc_id] or "", packing.vocabulary())
        assert pieces.length.sum() == len(ids) // 4 and (pieces.length.iloc[1:] == 256).all()
        assert [zlib.crc32(ids[4 * s : 4 * (s + n)]) for s, n in zip(pieces.start, pieces.length)] == pieces.ids_crc32.tolist()


# ---------------------------------------------------------------- mixing and licences


def test_mixture_reaches_stated_shares(spark):
    rows = [(i, "word " * 20, "en" if i % 4 else "de", f"src{i % 5}", 100) for i in range(20_000)]
    drawn = mixing.sample_mixture(spark.createDataFrame(rows, DOCS), {"lang": {"en": 0.5, "de": 0.5}, "source": 1.0}, budget=0.4)
    tokens = {r["lang"]: r["n"] for r in drawn.groupBy("lang").agg(F.sum("_tokens").alias("n")).collect()}
    assert tokens["de"] / (tokens["de"] + tokens["en"]) == pytest.approx(0.5, abs=0.02)
    by_source = [r["count"] for r in drawn.groupBy("source").count().collect()]
    assert max(by_source) / min(by_source) < 1.12
    assert drawn.count() == pytest.approx(8000, rel=0.05)


def test_licences_are_named_and_ordinary_text_is_not(spark):
    rng = random.Random(6)
    texts = [prose(rng, "en", 50) for _ in range(40)] + ["The driver showed a license to the office."]
    notices = {"apache": "Licensed under the Apache License, Version 2.0.", "mit": "released under the MIT license", "gpl": "under the terms of the GNU General Public License", "cc-nc": "Licensed under CC BY-NC 4.0."}
    found = licenses.find_licences(documents(spark, texts + [f"{texts[0]}\n{n}" for n in notices.values()])).collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in sorted(found)] == [(len(texts) + i, 1, f) for i, f in enumerate(notices)]
    assert all(r.confirmed for r in found)


def test_reserved_rights_and_rarer_licences_are_found(spark):
    rng = random.Random(6)
    texts = [prose(rng, "en", 50) for _ in range(40)] + ["All seats were reserved for the guests of the hotel."]
    notices = {"All rights reserved.": "reserved", "Licensed under the Eclipse Public License": "epl", "Licensed under the Quabfoot License.": "other"}  # the last one is made up
    found = licenses.find_licences(documents(spark, texts + [f"{texts[0]}\n{n}" for n in notices])).collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in sorted(found)] == [(len(texts) + i, 1, f) for i, f in enumerate(notices.values())]


def test_short_licence_tags_are_found(spark):
    rng = random.Random(6)
    texts = [prose(rng, "en", 50) for _ in range(40)] + ["She met him at MIT in the spring.", "Wir gingen mit dem Hund."]
    tags = {"License: MIT": "mit", "License: GPL": "gpl", "SPDX-License-Identifier: Apache-2.0": "apache", "CC-BY-4.0": "cc"}
    found = licenses.find_licences(documents(spark, texts + [f"{texts[0]}\n{t}" for t in tags])).collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in sorted(found)] == [(len(texts) + i, 1, f) for i, f in enumerate(tags.values())]


def test_unreachable_shares_are_reported(spark):
    rows = [(i, "word " * 40, "en" if i % 10 else "de", "a", 0) for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    with pytest.raises(ValueError, match="lang de: 0.5000 wanted, 0.12"):
        mixing.sample_mixture(docs, {"lang": {"en": 0.5, "de": 0.5}}, budget=0.8)
    with pytest.raises(ValueError, match="lang fr"):
        mixing.sample_mixture(docs, {"lang": {"en": 0.5, "fr": 0.5}}, budget=0.2)


def test_fitted_cells_equal_a_plain_fit(spark):
    tokens = np.array([[400, 100, 50], [300, 200, 80]], float)
    cells = spark.createDataFrame([(f"s{i}", f"l{j}", int(tokens[i, j])) for i in range(2) for j in range(3)], "source string, lang string, _tokens long")
    targets = {"source": {"s0": 0.4, "s1": 0.6}, "lang": {"l0": 0.5, "l1": 0.3, "l2": 0.2}}
    got = {(r.source, r.lang): r._wanted for r in mixing.fit_cells(cells, targets, 0.4, 1e-6).collect()}
    fitted, total = tokens.copy(), tokens.sum() * 0.4
    for _ in range(100):
        fitted *= np.array([[0.4], [0.6]]) * total / fitted.sum(axis=1, keepdims=True)
        fitted *= np.array([0.5, 0.3, 0.2]) * total / fitted.sum(axis=0)
    assert (fitted < tokens).all()
    assert np.allclose([[got[f"s{i}", f"l{j}"] for j in range(3)] for i in range(2)], fitted, rtol=1e-3)


def test_reliabilities_are_recovered_from_votes():
    """Made-up votes of labelers that are right at known rates; the third never votes no."""
    rng = np.random.default_rng(5)
    real = rng.random(40_000) < 0.4
    # Chances of voting 0, 1 and nothing, on real candidates and on others.
    known = np.array([[[0.1, 0.9, 0], [0.2, 0.8, 0], [0, 0.7, 0.3], [0.15, 0.85, 0]], [[0.8, 0.2, 0], [0.9, 0.1, 0], [0, 0.1, 0.9], [0.7, 0.3, 0]]])
    votes = np.stack([np.where(real, *(rng.choice([0, 1, -1], len(real), p=known[k, j]) for k in (0, 1))) for j in range(4)], axis=1)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    _, chances = personal_data.estimate_reliability(patterns, counts.astype(float))
    assert np.abs(chances - known).max() < 0.03


def test_texts_with_thousands_of_finds(spark):
    """Made-up addresses, more than one block of them."""
    texts = ["".join(f"é to bob{i}@site.org now" for i in range(n)) for n in (63, 64, 65, 3000)]
    masked = personal_data.mask_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in masked] == ["é to [EMAIL] now" * n for n in (63, 64, 65, 3000)]


@pytest.mark.parametrize("mark", ["", "# ", " * "])
def test_wrapped_headers_are_one_notice_each(spark, mark):
    rng = random.Random(6)
    texts = [prose(rng, "en", 50) for _ in range(40)]
    wrapped = {f: "\n".join(mark + line for line in textwrap.wrap(h, 72)) for f, (h,) in licenses.HEADERS.items()}
    found = licenses.find_licences(documents(spark, texts + [f"{texts[0]}\n{h}\n\n{texts[1]}" for h in wrapped.values()])).collect()
    assert sorted((r.doc_id, r.paragraph, r.family, r.confirmed) for r in found) == [(40 + i, 1, f, True) for i, f in enumerate(wrapped)]
