"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All stages but
the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailscope.llm.common import read_table, saved
from trailscope.llm.mixing import sample_mixture
from trailscope.llm.near_duplicates import keep_one_of_each_group
from trailscope.llm.packing import pack, vocabulary
from trailscope.llm.personal_data import mask_personal_data
from trailscope.llm.text_rules import keep_good_texts


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat themselves or look unlike their language."""
    return keep_good_texts(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_group(docs)


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask personal data in the texts; ``n_chars`` follows the new text."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Draw documents so that sources, languages and topics reach their target shares."""
    return sample_mixture(docs).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return pack(docs, vocabulary())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("mixture", mixture),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table under ``root``; returns the packed pieces."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name)
    return docs
