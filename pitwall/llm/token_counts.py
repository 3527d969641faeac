"""Token counts per field of a record, by the tokens' places in the text.

The fields are joined as they are in a training example and encoded together,
once.  Each token has a place in the joined text, and fields are intervals of
it, so a token is counted where it begins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tokens import WordEncoder, read_definition


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    fields: Sequence[str] = ("source", "lang", "text"),
    separator: str = ":",
    id_col: str = "doc_id",
) -> DataFrame:
    """One row per row of ``docs`` and field: ``field``, ``n_chars`` and ``n_tokens``.

    A token that runs over the end of a field belongs to the field of its
    first character; separators belong to the field before them, and their
    characters are not counted.  Null fields are empty.  The counts of a row
    add up to the tokens of its joined text.
    """
    definition = read_definition(tokenizer_path)
    id_type = docs.schema[id_col].dataType.simpleString()
    names = pa.array(fields)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(definition)
        for batch in batches:
            chars, tokens = [], []
            for values in zip(*[column.to_pylist() for column in batch.columns[1:]]):
                values = [v or "" for v in values]
                lengths = [len(v) for v in values]
                # Each field's interval ends after its separator; the last is open.
                ends = np.cumsum([n + len(separator) for n in lengths[:-1]])
                starts = encoder.token_starts(separator.join(values))
                chars += lengths
                tokens.append(np.bincount(np.searchsorted(ends, starts, "right"), minlength=len(fields)))
            rows = np.repeat(np.arange(len(batch)), len(fields))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows)),
                    names.take(pa.array(np.tile(np.arange(len(fields)), len(batch)))),
                    pa.array(chars, pa.int64()),
                    pa.array(np.concatenate(tokens) if tokens else [], pa.int64()),
                ],
                ["id", "field", "n_chars", "n_tokens"],
            )

    columns = [F.col(id_col).alias("id"), *[F.col(f).cast("string").alias(f"f{k}") for k, f in enumerate(fields)]]
    return (
        docs.select(*columns)
        .mapInArrow(count, f"id {id_type}, field string, n_chars bigint, n_tokens bigint")
        .withColumnRenamed("id", id_col)
    )
