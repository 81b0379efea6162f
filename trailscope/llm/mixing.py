"""Sample documents so that sources, languages and topics reach target shares of the tokens.

Documents are summed into cells, one per combination of the margins' values.
Iterative proportional fitting scales the cells to each margin's targets in
turn until all fit; no cell may ask for more tokens than it has. The fitted
share of a cell is the probability with which each of its documents is drawn.
Everything runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailscope.llm.common import read_table, saved

SWEEPS_AT_ONCE = 4
MOST_SWEEPS = 40
# Production targets: shares are levelled by an exponent below one, so small groups gain and large ones lose.
TARGETS = {"source": 0.8, "lang": 0.8, "topic": 0.9}
BUDGET = 0.8


def token_estimate(text: Column) -> Column:
    """Tokens of a text at four bytes each, with one for the end of the document."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4) + 1


def topic_of(text: Column) -> Column:
    """Coarse kind of content, by the first sign found: notice, table, contact, code or prose."""
    text = F.coalesce(text, F.lit(""))
    signs = {"notice": text.contains("icensed under") | text.contains(" License"), "table": text.contains(" | "), "contact": text.contains("@"), "code": text.contains(" = ")}
    topic = F.lit("prose")
    for name, sign in reversed(signs.items()):
        topic = F.when(sign, name).otherwise(topic)
    return topic


def _goals(cells: DataFrame, margin: str, target: float | Mapping[str, float], wanted: float) -> DataFrame:
    """Tokens to draw per value of a margin, ``wanted`` in all: ``_value``, ``_goal_<margin>``.

    A levelled margin asks no value for more tokens than it has; what such
    values lack is spread over the others.
    """
    sums = cells.groupBy(F.col(margin).alias("_value")).agg(F.sum("_tokens").cast("double").alias("_sum"))
    if isinstance(target, Mapping):
        stated = F.create_map(*(F.lit(x) for pair in target.items() for x in pair)) if target else F.lit(None)
        share = F.coalesce(F.try_element_at(stated, F.col("_value")), F.lit(0.0)) / (sum(target.values()) or 1.0)
        return sums.select("_value", (share * wanted).alias(f"_goal_{margin}"))
    level, factor, full = F.pow("_sum", F.lit(float(target))), 0.0, -1
    while True:
        short = F.col("_sum") <= factor * level
        used, rest, n = sums.agg(F.sum(F.when(short, F.col("_sum"))), F.sum(F.when(~short, level)), F.count_if(short)).first()
        if n == full or not rest:
            return sums.select("_value", F.least(F.col("_sum"), factor * level).alias(f"_goal_{margin}"))
        factor, full = (wanted - (used or 0.0)) / rest, n


def fit_cells(cells: DataFrame, targets: Mapping[str, float | Mapping[str, float]], budget: float, tolerance: float = 1e-3) -> DataFrame:
    """Cells with ``_wanted`` tokens, raked to the targets of every margin.

    ``budget`` is the share of all tokens to draw. Sweeps stop when none moves a
    cell's probability by more than ``tolerance``, or after 40 sweeps. For each
    margin, ``_goal_<margin>`` and ``_reached_<margin>`` are the wanted and the
    fitted tokens of the cell's value there.
    """
    total = cells.agg(F.sum("_tokens")).first()[0] or 0
    for margin, target in targets.items():
        goals = _goals(cells, margin, target, budget * total)
        cells = cells.join(goals, F.col(margin).eqNullSafe(F.col("_value"))).drop("_value")
    fitted = cells.withColumn("_wanted", F.col("_tokens").cast("double"))
    for _ in range(0, MOST_SWEEPS, SWEEPS_AT_ONCE):
        for sweep in range(SWEEPS_AT_ONCE):
            if sweep == SWEEPS_AT_ONCE - 1:
                fitted = fitted.withColumn("_before", F.col("_wanted"))
            for margin in targets:
                reached = F.sum("_wanted").over(Window.partitionBy(margin))
                scaled = F.col("_wanted") * F.col(f"_goal_{margin}") / F.greatest(reached, F.lit(1e-9))
                fitted = fitted.withColumn("_wanted", F.least(F.col("_tokens").cast("double"), scaled))
        fitted = saved(fitted, "cells")
        moved = fitted.agg(F.max(F.abs(F.col("_wanted") - F.col("_before")) / F.col("_tokens"))).first()[0]
        fitted = fitted.drop("_before")
        if (moved or 0) <= tolerance:
            break
    return fitted.withColumns({f"_reached_{m}": F.sum("_wanted").over(Window.partitionBy(m)) for m in targets})


def shares(fitted: DataFrame, targets: Mapping[str, float | Mapping[str, float]], budget: float) -> DataFrame:
    """Wanted and reached share of the tokens to draw, one row per margin and value: margin, value, wanted, reached.

    Stated values that no document has are listed too, with nothing reached.
    """
    total = (fitted.agg(F.sum("_tokens")).first()[0] or 0) * budget or 1.0
    found = None
    for margin, target in targets.items():
        rows = fitted.groupBy(F.col(margin).alias("value")).agg((F.max(f"_goal_{margin}") / total).alias("wanted"), (F.sum("_wanted") / total).alias("reached"))
        if isinstance(target, Mapping) and target:
            stated = fitted.sparkSession.createDataFrame([(v, t / sum(target.values())) for v, t in target.items()], "value string, stated double")
            rows = rows.join(stated, "value", "full").select("value", F.coalesce("stated", "wanted").alias("wanted"), F.coalesce("reached", F.lit(0.0)).alias("reached"))
        rows = rows.select(F.lit(margin).alias("margin"), "value", "wanted", "reached")
        found = rows if found is None else found.union(rows)
    return found


def _drawn(docs: DataFrame, targets: Mapping[str, float | Mapping[str, float]], budget: float, seed: int, allowed_miss: float, topic: Column | None) -> DataFrame:
    """The drawn rows as one struct ``_row``, with _topic, _tokens, _probability and _miss."""
    margins = {m: f"_by_{m}" for m in targets}
    if topic is None:
        topic = F.col("topic").cast("string") if "topic" in docs.columns else topic_of(F.col("text"))
    known = {m: topic if m == "topic" else F.col(m).cast("string") for m in targets}
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    draw = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / F.lit(float(1 << 53))
    marked = docs.select(F.struct("*").alias("_row"), *(known[m].alias(margins[m]) for m in targets), token_estimate(F.col("text")).alias("_tokens"), draw.alias("_draw"))
    cells = saved(marked.groupBy(*margins.values()).agg(F.sum("_tokens").alias("_tokens")), "cells")
    by_cell = {margins[m]: t for m, t in targets.items()}
    fitted = fit_cells(cells, by_cell, budget)
    stated = {m: t for m, t in by_cell.items() if isinstance(t, Mapping)}
    if stated and cells.take(1):
        gap = F.abs(F.col("wanted") - F.col("reached"))
        worst = shares(fitted, stated, budget).where(gap > allowed_miss).orderBy(gap.desc()).limit(5).collect()
        if worst:
            raise ValueError("the documents cannot give these shares at this budget: " + ", ".join(f"{r.margin[4:]} {r.value}: {r.wanted:.4f} wanted, {r.reached:.4f} reached" for r in worst))
    gaps = [F.abs(F.col(f"_goal_{m}") - F.col(f"_reached_{m}")) / F.greatest(F.col(f"_goal_{m}"), F.lit(1e-9)) for m in by_cell]
    miss = F.array_max(F.array(*gaps))
    rates = fitted.select(*(F.col(c).alias(f"{c}_of") for c in by_cell), (F.col("_wanted") / F.col("_tokens")).alias("_probability"), miss.alias("_miss"))
    same = F.lit(True)
    for column in by_cell:
        same = same & F.col(column).eqNullSafe(F.col(f"{column}_of"))
    drawn = marked.join(rates, same).where(F.col("_draw") < F.col("_probability"))
    return drawn.select("_row", *([F.col("_by_topic").alias("_topic")] if "topic" in targets else []), "_tokens", "_probability", "_miss")


def sample_mixture(
    docs: DataFrame, targets: Mapping[str, float | Mapping[str, float]] = TARGETS, budget: float = BUDGET, seed: int = 11, allowed_miss: float = 0.01, topic: Column | None = None
) -> DataFrame:
    """The drawn documents, with ``_topic``, ``_tokens``, ``_probability`` and ``_miss`` beside their own columns.

    A target is an exponent that levels the margin's present shares, or a map of
    wanted shares by value; values it leaves out are not drawn. Levelled shares
    give way where a value has too few tokens. A stated share that the documents
    miss by more than ``allowed_miss`` is an error. ``_miss`` is the largest
    relative gap between the fitted and the wanted tokens of the row's values.

    The topic is ``topic`` if given, else the documents' column of that name,
    else a coarse kind of content. ``_tokens`` is an estimate from the text's
    bytes. Own columns with any of these names stay and take the place of ours.

    The draw depends on doc_id and ``seed`` alone (on the text where doc_id is
    null), so rows that repeat a document share its fate. Null values of a
    margin form a group of their own; null and empty texts count one token.
    """
    drawn = _drawn(docs, targets, budget, seed, allowed_miss, topic)
    return drawn.select("_row.*", *(c for c in drawn.columns[1:] if c not in docs.columns))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mixture drawn from the whole ``documents`` table: doc_id, source, lang, topic, estimated_tokens, probability, miss."""
    drawn = _drawn(read_table(spark, root, "documents"), TARGETS, BUDGET, 11, 0.01, None)
    return drawn.select(
        "_row.doc_id", "_row.source", "_row.lang", F.col("_topic").alias("topic"), F.col("_tokens").alias("estimated_tokens"), F.col("_probability").alias("probability"), F.col("_miss").alias("miss")
    )
