"""Find and mask personal data with labelers that vote and learn from each other.

Patterns propose candidates. Four labelers look at each one: its form (check
digits, number ranges), lists of what real values start or end with, the words
before it, and its edges. Expectation-maximisation estimates from the votes
alone how reliable each labeler is, and a logistic classifier trained on those
estimates decides. Matches of the four base patterns that pass their form check
always count; the classifier adds further finds. Text is only touched by Spark
expressions; the driver sees a table of vote patterns of fixed size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailscope.llm.common import read_table, saved

START, END, OTHER = "\u0001", "\u0002", "\u0003"
CONTEXT = 24


@dataclass(frozen=True)
class Pattern:
    kind: str
    regex: str
    sign: str  # a text without this cannot hold the pattern
    base: bool = True


# Possessive repeats and the look-behinds keep matching linear on long runs; they change no match.
PATTERNS = (
    Pattern("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Pattern("ip", r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}", "."),
    Pattern("card", r"[0-9](?:[ -]?[0-9])++", ""),
    Pattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+"),
    # Further finds: one of several card numbers in a row, phone numbers without a country, credentials.
    Pattern("card", r"[0-9](?<![0-9][0-9])[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])", "", False),
    Pattern("phone", r"\(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4}(?![0-9])", "-", False),
    Pattern("secret", r"[A-Za-z0-9_/+-](?<![A-Za-z0-9_/+-]{2})[A-Za-z0-9_/+-]{15,}+", "=", False),
)
ANY_SIGN = "[0-9@]"
KINDS = ("email", "ip", "card", "phone", "secret")

OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
# What real values look like at their telling end, and words that announce them.
KNOWN = {
    "email": r"(?i)\.(com|org|net|edu|gov|mil|int|info|biz|name|app|dev|io|ai|eu|at|au|be|br|ca|ch|cn|cz|de|dk|es|fi|fr|gr|hu|ie|il|in|it|jp|kr|mx|nl|no|nz|pl|pt|ro|ru|se|sg|tr|tw|ua|uk|us|za)$",
    "ip": r"^(?!0|127\.|255\.)",
    # Numbers of the large card issuers.
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|3[0689]|35|6011|64[4-9]|65|62|5[06-8]|6[37])",
    "phone": r"^(\+(1|7|2[07]|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?[2-9])",
    "secret": r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]",
}
ANNOUNCED = {
    "email": r"(?i)(mail|contact|write|from|to)\W*$",
    "ip": r"(?i)(\bip|address|host|server|from)\W*$",
    "card": r"(?i)(card|visa|mastercard|account|paid)\W*$",
    "phone": r"(?i)(phone|tel|call|mobile|fax|contact)\W*$",
    "secret": r"(?i)(token|secret|password|key)\W*$",
}
LABELERS = ("form", "known", "announced", "edges")
CANDIDATE = "struct<kind:string,start:int,end:int,base:boolean,form:int,known:int,announced:int,edges:int>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check."""
    ones = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(ones, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def well_formed(kind: Column, match: Column, before: Column) -> Column:
    """The form check of each kind; a secret must be assigned to something."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    n = F.length(digits)
    return (
        F.when(kind == "ip", match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
        .when(kind == "card", F.when(n.between(12, 19), luhn(digits)).otherwise(False))
        .when(kind == "phone", n.between(9, 15))
        .when(kind == "secret", before.rlike(r"[A-Za-z] ?= ?[\"']?$"))
        .otherwise(True)
    )


def before_each(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each integer of an array, what ``join`` makes of zero and all integers before it, and last of all integers.

    An accumulator is copied at every step, so long arrays are joined in blocks.
    """
    size = 64

    def run(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.array(start), lambda done, v: F.concat(done, F.array(join(F.element_at(done, -1), v))))

    def of_blocks(blocks: Column) -> Column:
        whole = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), join))
        return let(run(whole, F.lit(0)), lambda starts: F.concat(
            F.flatten(F.transform(blocks, lambda block, i: F.slice(run(block, starts[i]), F.lit(1), F.size(block)))), F.array(F.element_at(starts, -1))
        ))

    def in_blocks(values: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(values) / size).cast("int"))
        return let(F.transform(numbers, lambda b: F.slice(values, b * size + 1, F.lit(size))), of_blocks)

    return let(values, in_blocks)


def _matches(text: Column, number: int, pattern: Pattern) -> Column:
    """Candidates of one pattern as structs with code-point offsets; the match is wrapped in marks, then cut out."""
    empty = F.expr("CAST(array() AS array<struct<pattern:int,start:int,end:int,match:string,before:string,after:string>>)")

    def collect(parts: Column) -> Column:
        """Every part but the first holds a match, its end mark and the text up to the next match."""
        lengths = F.transform(parts, lambda part, i: F.length(part) - F.when(i > 0, 1).otherwise(0))

        def found(starts: Column) -> Column:
            def one(part: Column, i: Column) -> Column:
                match = F.substring_index(part, END, 1)
                before = F.right(F.substring_index(F.get(parts, i - 1), END, -1), F.lit(CONTEXT))
                after = F.substring(part, F.length(match) + 2, F.lit(1))
                return F.struct(F.lit(number).alias("pattern"), starts[i].alias("start"), (starts[i] + F.length(match)).alias("end"), match.alias("match"), before.alias("before"), after.alias("after"))

            return F.slice(F.transform(parts, one), F.lit(2), F.size(parts))

        return F.when(F.size(parts) > 1, let(before_each(lengths, lambda a, b: a + b), found)).otherwise(empty)

    parts = F.split(F.regexp_replace(text, pattern.regex, f"{START}$0{END}"), START, -1)
    return F.when(text.contains(pattern.sign), let(parts, collect)).otherwise(empty)


def candidates(text: Column) -> Column:
    """All candidates in a text, each with kind, offsets, whether it is a base find, and the labelers' votes (1, 0, or -1 for none)."""
    kinds = F.array(*(F.lit(p.kind) for p in PATTERNS))

    def by_kind(table: dict[str, str], kind: Column, value: Column) -> Column:
        test = F.lit(False)
        for name, regex in table.items():
            test = F.when(kind == name, value.rlike(regex)).otherwise(test)
        return test

    def judged(c: Column) -> Column:
        kind = kinds[c["pattern"]]
        form = well_formed(kind, c["match"], c["before"])
        clean = F.concat(F.right(c["before"], F.lit(1)), c["after"]).rlike(r"^[^\p{L}0-9]*$")
        votes = (
            form.cast("int"),
            by_kind(KNOWN, kind, c["match"]).cast("int"),
            F.when(by_kind(ANNOUNCED, kind, c["before"]), 1).otherwise(-1),
            clean.cast("int"),
        )
        base = form & (c["pattern"] < sum(p.base for p in PATTERNS))
        return F.struct(kind.alias("kind"), c["start"].alias("start"), c["end"].alias("end"), base.alias("base"), *(v.alias(n) for v, n in zip(votes, LABELERS)))

    def search(plain: Column) -> Column:
        found = F.concat(*(_matches(plain, i, p) for i, p in enumerate(PATTERNS)))
        # Shorter digit runs are no card numbers and would only fill the table.
        return F.transform(F.filter(found, lambda c: (kinds[c["pattern"]] != "card") | (F.length(c["match"]) >= 12)), judged)

    marked = text.contains(START) | text.contains(END)
    plain = F.when(marked, F.translate(text, START + END, OTHER + OTHER)).otherwise(text)
    return F.when(text.rlike(ANY_SIGN), let(plain, search)).otherwise(F.expr(f"CAST(array() AS array<{CANDIDATE}>)"))


def estimate_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """How likely each vote pattern is real, and how labelers vote on real and other candidates.

    ``votes`` has a row per pattern and a column per labeler, with 1, 0 or -1 for
    no vote. Staying silent is an outcome like any other, so a labeler that only
    ever agrees is judged by where it does. The second result holds, for real (0)
    and other (1) candidates, each labeler's chance of voting 0, 1 and nothing.
    """
    # Imagined votes: two of three cast are right, as labelers are taken to be better than chance.
    imagined = np.array([[1, 2, 1.5], [2, 1, 1.5]])
    real = np.clip((votes == 1).sum(axis=1) / np.maximum((votes >= 0).sum(axis=1), 1), 0.1, 0.9)  # start from the majority
    outcomes = np.stack([votes == 0, votes == 1, votes == -1], axis=2).astype(float)
    for _ in range(rounds):
        weights = np.stack([counts * real, counts * (1 - real)])
        chances = np.einsum("kp,pjo->kjo", weights, outcomes) + imagined[:, None]
        chances /= chances.sum(axis=2, keepdims=True)
        share = (weights[0].sum() + 1) / (counts.sum() + 2)
        odds = np.log(share / (1 - share)) + np.einsum("pjo,jo->p", outcomes, np.log(chances[0] / chances[1]))
        real = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return real, chances


def learn_votes(found: DataFrame) -> dict[str, float]:
    """Weights of the span classifier from all candidates in ``found.spans``.

    Expectation-maximisation runs over the distinct vote patterns with their
    counts: at most 5 kinds x 3^4 rows. Without candidates all weights are zero.
    """
    votes = found.select(F.explode("spans").alias("s")).groupBy("s.kind", *(f"s.{n}" for n in LABELERS)).count()
    rows = sorted(map(tuple, votes.collect()))
    names = [*(f"kind={k}" for k in KINDS), *(f"{n}={v}" for n in LABELERS for v in (0, 1))]
    if not rows:
        return dict.fromkeys(names, 0.0)
    n = np.array([r[-1] for r in rows], float)
    v = np.array([r[1:-1] for r in rows])
    real, _ = estimate_reliability(v, n)
    x = np.hstack([np.array([[r[0] == k for k in KINDS] for r in rows], float), *(np.stack([v[:, j] == 0, v[:, j] == 1], axis=1) for j in range(len(LABELERS)))])
    weights, share = np.zeros(x.shape[1]), n / n.sum()
    for _ in range(3000):
        guess = 1 / (1 + np.exp(-x @ weights))
        weights += x.T @ (share * (real - guess)) - 1e-4 * weights
    return dict(zip(names, map(float, weights)))


def decided(spans: Column, weights: dict[str, float]) -> Column:
    """The spans that count: base finds, and others the classifier accepts that overlap no base find."""

    def accepted(s: Column, base: Column) -> Column:
        total = F.lit(0.0)
        for name, weight in weights.items():
            column, value = name.split("=")
            total = total + F.when(s[column].cast("string") == value, weight).otherwise(0.0)
        apart = ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        return s["base"] | ((s["form"] == 1) & (total > 0) & apart)

    return let(F.filter(spans, lambda s: s["base"]), lambda base: F.filter(spans, lambda s: accepted(s, base)))


def described(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    order = F.array(*map(F.lit, KINDS))
    rows = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["end"], F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("text")))
    return F.array_join(F.transform(F.sort_array(rows), lambda r: r["text"]), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document row: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    Counts and hash cover the base finds, ``spans`` all finds. Offsets are code
    points, ends exclusive. Null and empty texts have no finds; repeated rows
    are treated alike.
    """
    found = saved(docs.select(F.col("doc_id").cast("long"), candidates(F.col("text")).alias("spans")), "spans")
    weights = learn_votes(found)
    base = F.filter("spans", lambda s: s["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(described(base), 256).alias("base_sha256"), described(decided(F.col("spans"), weights)).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with every find in ``text`` replaced by its kind in brackets, such as ``[EMAIL]``.

    Overlapping finds are replaced together, by the first one's kind. Other
    columns and texts without finds stay as they are; null texts stay null.
    """
    weights = learn_votes(saved(docs.select(candidates(F.col("text")).alias("spans")), "spans"))
    text = F.col("text")
    chosen = let(candidates(text), lambda found: decided(found, weights))
    spans = F.sort_array(F.transform(chosen, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def masked(spans: Column) -> Column:
        def pieces(ends: Column) -> Column:
            """Text since the last find and the mask; nothing for finds that begin inside an earlier one."""
            def piece(s: Column, i: Column) -> Column:
                mask = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
                return F.when(s["start"] >= ends[i], F.concat(F.substring(text, ends[i] + 1, s["start"] - ends[i]), mask)).otherwise("")

            return F.concat(F.array_join(F.transform(spans, piece), ""), F.substring(text, F.element_at(ends, -1) + 1, F.length(text)))

        return let(before_each(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b)), pieces)

    marked = docs.select(F.struct("*").alias("_row"), "text", spans.alias("_spans"))
    return marked.select(F.col("_row").withField("text", F.when(F.size("_spans") > 0, masked(F.col("_spans"))).otherwise(text)).alias("_row")).select("_row.*")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return find_personal_data(read_table(spark, root, "documents"))
