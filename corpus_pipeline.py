"""A training corpus from raw documents, in stages that are each written before the next reads them.

Documents that fail the quality rules go, one of each group of near-duplicates
stays, passages repeated across documents are cut, sources are mixed to target
weights, and what remains is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm import jobs
from framewise.llm.mixing import mix
from framewise.llm.packing import pack
from framewise.llm.quality_rules import judge, measure
from framewise.llm.repeats import without_repeats
from framewise.llm.simhash import keep_one_of_each
from framewise.sources.tables import read_table, staged

#: Part of the remaining words that goes into the mix; no document is taken twice.
MIX_SHARE = 0.9


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return judge(measure(docs)).where("kept").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each(docs, jobs.SHINGLE_WORDS, jobs.MAX_BITS)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with repeated passages cut out; those of which nothing is left go."""
    cut = without_repeats(docs, jobs.REPEAT_WORDS).where("n_removed < n_words or n_removed = 0")
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix(docs, jobs.mix_levels(), jobs.MIX_WEIGHTS, MIX_SHARE, max_epochs=1).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack(docs, jobs.vocabulary(), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents, each one written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
