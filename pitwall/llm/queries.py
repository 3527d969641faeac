"""The corpus operators applied to the tables of a folder, with production settings.

Each function takes the session and the folder that holds ``documents.parquet``
and, where it learns, ``labels.parquet``; search reads ``benchmark.parquet`` too,
and archives are made of ``pages.parquet``.  Tokenizer files come from the folder
that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (
    exact_dedup,
    licenses,
    mixing,
    near_dedup,
    packing,
    quality_model,
    quality_rules,
    repeats,
    search,
    token_counts,
    warc,
)
from pitwall.llm.store import new_folder

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document goes in sequences of 4096 tokens."""
    return packing.pack(_documents(spark, folder), word_tokenizer(), SEQUENCE_TOKENS, END_OF_TEXT)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from every document."""
    return mixing.mix(_documents(spark, folder))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices that stand in the documents."""
    return licenses.find_notices(_documents(spark, folder))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that repeat in the corpus."""
    return repeats.remove_repeats(_documents(spark, folder)).drop("kept")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document is in."""
    return near_dedup.near_groups(_documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A learned quality score for every document."""
    return quality_model.classify(_documents(spark, folder), _labels(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text figures of every document and whether the quality rules keep it."""
    docs = _documents(spark, folder)
    return quality_rules.judge(docs, quality_rules.train(docs, _labels(spark, folder)))


def field_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens that each field of every document takes in a training record."""
    return token_counts.count_tokens(_documents(spark, folder), word_tokenizer())


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which of equal documents stays, found through a new digest index."""
    index = exact_dedup.DigestIndex(spark, new_folder(spark, "digest-index"))
    return exact_dedup.deduplicate(_documents(spark, folder), index, "documents")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.search(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives of all pages hold for each page, read back from them.

    The digest is of the payload as it was read; a page that repeats another has that page's.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    records = warc.read_archives(warc.write_archives(pages, new_folder(spark, "pages")))
    revisit = F.col("record_type") == "revisit"
    id_type = pages.schema["page_id"].dataType
    return records.select(
        warc.row_id(F.col("record_id")).cast(id_type).alias("page_id"),
        "payload_bytes",
        F.when(revisit, F.col("payload_digest")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type",
        warc.row_id(F.col("refers_to")).cast(id_type).alias("refers_to"),
    )
