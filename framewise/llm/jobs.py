"""Jobs on the corpus tables: each takes (spark, data_dir) and works on whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm import (
    alignment,
    collocations,
    hamming,
    licenses,
    mixing,
    packing,
    quality_model,
    quality_rules,
    repeats,
    retrieval_packing,
    sharding,
    simhash,
    warc,
)
from framewise.llm.words import GAP
from framewise.sources.tables import read_table, staged, work_dir

SEQUENCE_TOKENS = 2048
SHINGLE_WORDS = 3
MAX_BITS = 2
SHARDS = 40
REPEAT_WORDS = 50
NEIGHBOURS = 10

#: Target weights by domain, language and source; what isn't listed weighs 1.
MIX_WEIGHTS = (
    {"article": 6.0, "longread": 3.0, "snippet": 1.0},
    {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0, "": 0.5},
    {},
)


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_levels() -> dict:
    return {"domain": mixing.length_domain(F.col("text")), "language": F.col("lang"), "origin": F.col("source")}


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences."""
    return packing.pack(read_table(spark, data_dir, "documents"), vocabulary(), SEQUENCE_TOKENS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, in hexadecimal, and its group of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BITS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot in a reproducible shuffle, with its size and checksum."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.shuffled_shards(sized, ["doc_id", "text_crc32"], SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def weighted_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents taken into a mix as large as the corpus, with repeats numbered by epoch."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"), mix_levels(), MIX_WEIGHTS, budget_share=1.0)
    return mixed.select("doc_id", "domain", "language", "origin", "epoch", mixing.token_count(F.col("text")).alias("tokens"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words cut from every document as repeated elsewhere, and a digest of the words kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), GAP, " "))
    return repeats.without_repeats(docs, REPEAT_WORDS).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"), "removed"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances from the language's look, and the verdict on every document."""
    measured = quality_rules.measure(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang"))
    return quality_rules.judge(measured.drop("text")).drop("lang")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every page to web archives, reads them back, and describes each page's record."""
    path = work_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    read = warc.read_archives(spark, path).withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload")
    read = staged(read, "archived")
    # A revisit has the payload of the response that it names; a page may be archived more than once.
    named = read.where("refers_to is not null").select("refers_to", "payload_digest").distinct()
    responses = read.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("size"))
    sizes = responses.join(named, ["refers_to", "payload_digest"], "left_semi").distinct()
    return read.join(sizes, ["refers_to", "payload_digest"], "left").select(
        "page_id", F.coalesce("payload_bytes", "size").alias("payload_bytes"), "payload_digest", "record_type", "refers_to", "url"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score; a quarter of the ids is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_model.score(docs, quality_model.fit(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def nearest_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors, by their sign codes, to every vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), hamming.sign_code(F.col("embedding")).alias("code"))
    return hamming.top_k(vectors, vectors.where(F.col("id") % 100 == 0), NEIGHBOURS)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document's tokens of a byte-level and a sentencepiece vocabulary lie to each other."""
    docs = read_table(spark, data_dir, "documents")
    return alignment.align_tokens(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))


def sequences_of_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of similar documents."""
    return retrieval_packing.pack_with_neighbours(read_table(spark, data_dir, "documents"), vocabulary(), SEQUENCE_TOKENS)


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in every language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
