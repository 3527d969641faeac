"""A bounded sample of labelled documents to fit a model on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on, at most.
SAMPLE = 4000


def held_out(id_col: Column | str) -> Column:
    """Every fifth id by checksum is kept from training."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, id_col: str, text_col: str, size: int = SAMPLE) -> DataFrame:
    """Texts of at most ``size`` labelled documents outside the held-out part, with ``label``.

    The sample is a fixed pseudo-random one of all labels.  It has at most
    ``size`` rows, so it is sent to every task.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull() & ~held_out(id_col))
        .select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(size)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("text", "label")
