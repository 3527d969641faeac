"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before it kept and the folder of the input tables, and returns
documents with the same columns; the last returns where every piece goes.
``run`` writes what each step returns before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import exact_dedup, mixing, near_dedup, packing, quality_rules
from pitwall.llm.queries import END_OF_TEXT, SEQUENCE_TOKENS, word_tokenizer
from pitwall.llm.store import new_folder, stored


def _kept(docs: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``decide`` keeps.

    It gets them with a ``key`` that sorts like ``doc_id`` but tells apart rows
    whose ids are null or shared.
    """
    key = F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias("key")
    rows = stored(docs.select(key, F.struct(*docs.columns).alias("doc")), "keyed-documents")
    decisions = decide(rows.select("key", F.col("doc.text").alias("text")))
    chosen = decisions.where("kept").select(F.col("key.row").alias("row"))
    return rows.join(chosen, F.col("key.row") == F.col("row"), "left_semi").select("doc.*")


def reject_poor_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    model = quality_rules.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_rules.keep_good(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of the documents that are equal but for white space."""
    key_type = f"struct<doc_id:{docs.schema['doc_id'].dataType.simpleString()},row:bigint>"
    index = exact_dedup.DigestIndex(spark, new_folder(spark, "digest-index"), id_type=key_type)
    return _kept(docs, lambda rows: exact_dedup.deduplicate(rows, index, "documents", "key"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _kept(docs, lambda rows: near_dedup.near_groups(rows, "key"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents as often as the weights of their sources ask for."""
    # Ids may be shared by different texts, so those count too.  Repeated rows are taken alike.
    key = F.struct("doc_id", "source", F.xxhash64("text").alias("text"))
    rows = docs.select(key.alias("key"), F.struct(*docs.columns).alias("doc"))
    mixed = mixing.mix(rows.select("key", "doc.source", "doc.text"), id_col="key").where(F.col("copies") > 0)
    copies = mixed.groupBy("key").agg(F.max("copies").cast("int").alias("copies"))
    again = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return rows.join(copies, "key").select("doc", again).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in sequences of 4096 tokens."""
    return packing.pack(docs, word_tokenizer(), SEQUENCE_TOKENS, END_OF_TEXT)


STAGES = [
    ("quality rules", reject_poor_text),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
