"""Small made-up tables for the text operators."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the of and to in is that for was on with as by at from house river stone light paper north winter garden".split(),
    "de": "der die und in den von zu das mit sich des auf haus fluss stein licht papier norden winter garten".split(),
}


def prose(rng: random.Random, lang: str, n: int) -> str:
    """Random words of one language, mostly common ones, in sentences."""
    words = [rng.choice(WORDS[lang]) if rng.random() < 0.7 else "".join(rng.choices("abdefgiklmnorstu", k=7)) for _ in range(n)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(words))


def documents(spark, texts):
    """A documents table with doc_id 0, 1, ... and an extra column whose name an operator also uses."""
    from pyspark.sql import functions as F

    rows = [(i, t, "en" if i % 2 else "de", f"src{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumn("score", F.lit("own"))


# Made up for the tests: null, empty, blank, a repeated text, control characters, a very long word and a very long text.
ODD_TEXTS = [None, "", " \n\t ", "same text here", "same text here", "\x01 a \x02 \x1c b", "x" * 50_000, "word " * 30_000, "é😀 ü"]
