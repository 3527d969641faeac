"""Quality rules: fixed limits on simple text figures, then an n-gram classifier.

The classifier is a logistic regression over hashed word and character
n-grams.  It learns from labelled documents, its probabilities are calibrated
on labelled documents it has not seen, and a fixed threshold decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.labelled import SAMPLE, labelled_sample
from pitwall.llm.words import Words, mix, sliced_words, windows

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Keep a document whose probability of being good is at least this.
THRESHOLD = 0.5

#: Buckets of word n-grams, and as many of character n-grams.
_BUCKETS = 2048
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[bounds])


def _within(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that differ between texts."""
    return hashes ^ mix(text.astype(np.uint64) + np.uint64(1))


def base_figures(words: Words) -> dict[str, np.ndarray]:
    """Per text: words, characters in words, symbols, repeated lines, words in repeated 3-word runs."""
    data, bounds, n = words.data, words.bounds, len(words.counts)
    is_first_byte = (data & 0xC0) != 0x80
    in_word = np.zeros(len(data) + 1, np.int8)
    np.add.at(in_word, words.start, 1)
    np.add.at(in_word, words.end, -1)
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)

    # Lines end at a line break or with their text.
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate((bounds[:-1], breaks + 1))
    ends = np.concatenate((breaks, bounds[1:]))
    starts.sort()
    ends.sort()
    has_word = np.searchsorted(words.start, starts) < np.searchsorted(words.start, ends)
    starts, ends = starts[has_word], ends[has_word]
    line_text = np.searchsorted(bounds, starts, "right") - 1
    _, kept = np.unique(_within(line_text, words.strings.between(starts, ends - starts)), return_index=True)
    lines, distinct = np.bincount(line_text, minlength=n), np.bincount(line_text[kept], minlength=n)

    text = words.texts
    runs, at = windows(words, 3)
    _, which, times = np.unique(_within(text[at], runs), return_inverse=True, return_counts=True)
    again = at[times[which] > 1]
    repeated = np.zeros(len(text) + 2, bool)
    for k in range(3):
        repeated[again + k] = True
    return {
        "n_words": words.counts.astype(np.int64),
        "word_chars": _sums(is_first_byte & in_word, bounds),
        "n_symbols": _sums(_IS_SYMBOL[data], bounds),
        "n_dup_lines": lines - distinct,
        "n_repeat_words": np.bincount(text[repeated[: len(text)]], minlength=n),
    }


def ngram_features(words: Words) -> np.ndarray:
    """Per text the square roots of its shares of hashed n-grams.

    Words and pairs of words fill the first half, runs of four bytes the rest.
    """
    n, text, data = len(words.counts), words.texts, words.data
    pairs, at = windows(words, 2)
    word_grams = np.concatenate((words.hashes, pairs)) % np.uint64(_BUCKETS)
    halves = [(np.concatenate((text, text[at])), word_grams)]
    if len(data) > 3:
        runs = data[:-3].astype(np.uint64)
        for k in (1, 2, 3):
            runs = runs * np.uint64(256) + data[k : len(data) - 3 + k]
        owner = np.repeat(np.arange(n), np.diff(words.bounds))
        inside = owner[:-3] == owner[3:]
        halves.append((owner[:-3][inside], (runs[inside] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 11)))
    else:
        halves.append((np.zeros(0, np.int64), np.zeros(0, np.uint64)))
    found = []
    for owner, bucket in halves:
        cells = owner * _BUCKETS + bucket.astype(np.int64)
        counts = np.bincount(cells, minlength=n * _BUCKETS).reshape(n, _BUCKETS).astype(np.float32)
        found.append(np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)))
    return np.hstack(found)


@dataclass(frozen=True)
class NgramModel:
    """Weights on the n-gram features; the calibration is folded into them."""

    weights: np.ndarray
    bias: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -30, 30)))


def _fit(features: np.ndarray, labels: np.ndarray, penalty: float, steps: int, rate: float) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient descent with momentum and step sizes per weight."""
    weights = np.zeros(features.shape[1] + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        score = features @ weights[:-1].astype(features.dtype) + weights[-1]
        miss = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels
        slope = np.append(miss.astype(features.dtype) @ features / len(labels) + penalty * weights[:-1], miss.mean())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def fit_ngram_model(features: np.ndarray, labels: np.ndarray) -> NgramModel:
    """Fit on four fifths of the rows and calibrate on the others."""
    if len(set(labels.tolist())) < 2:
        # Nothing to tell apart: everything is as likely as its label was.
        return NgramModel(np.zeros(2 * _BUCKETS, np.float32), 30.0 if labels.sum() or not len(labels) else -30.0)
    test = np.arange(len(labels)) % 5 == 0
    weights, bias = _fit(features[~test], labels[~test], 1e-5, 400, 0.05)
    scores = (features[test] @ weights + bias)[:, None]
    if len(set(labels[test].tolist())) == 2:
        slope, shift = _fit(scores, labels[test], 1e-3, 2000, 0.02)
        weights, bias = weights * slope[0], bias * slope[0] + shift
    return NgramModel(weights.astype(np.float32), float(bias))


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE
) -> NgramModel:
    """Learn ``labels.quality`` (1: good) from at most ``sample`` labelled documents."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x.tobytes() for words in sliced_words(batch.column(0)) for x in ngram_features(words)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["features", "label"])

    chosen = labelled_sample(docs, labels, "quality", id_col, text_col, sample)
    rows = chosen.mapInArrow(featurize, "features binary, label int").toArrow()
    # In an order of their own, so that reruns fit the same model.
    order = pc.sort_indices(rows, sort_keys=[("features", "ascending"), ("label", "ascending")]).to_numpy()
    order = order[np.random.default_rng(5).permutation(len(rows))]
    # Filled row by row and the table let go, so that no third copy of the features is held at once.
    features = np.empty((len(rows), 2 * _BUCKETS), np.float32)
    for place, row in enumerate(order.tolist()):
        features[place] = np.frombuffer(rows["features"][row].as_buffer(), np.float32)
    answers = rows["label"].to_numpy().astype(np.float64)[order]
    del rows
    return fit_ngram_model(features, answers)


def judge(
    docs: DataFrame, model: NgramModel, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Figures and verdict for every document.

    Returns the id, the figures of ``base_figures``, ``base_failed`` (fewer
    than 50 words, or more than half of them in repeated runs), the
    ``probability`` of being good and ``kept``.  A null text has no words and
    fails; ids may be null or repeated, other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for words in sliced_words(batch.column(1)):
                figures = base_figures(words)
                figures["probability"] = model.probability(ngram_features(words)).astype(np.float64)
                n = len(words.counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, n), *map(pa.array, figures.values())], ["id", *figures]
                )
                at += n

    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    schema = f"id {id_type}, " + ", ".join(f"{n} bigint" for n in names) + ", probability double"
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(score, schema)
        .select(F.col("id").alias(id_col), *names, failed.alias("base_failed"), "probability")
        .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= threshold))
    )


def keep_good(docs: DataFrame, model: NgramModel, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns and without a shuffle."""
    at = docs.columns.index(text_col)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for words in sliced_words(batch.column(at)):
                figures = base_figures(words)
                n = figures["n_words"]
                failed = (n < LEAST_WORDS) | (100 * figures["n_repeat_words"] > MOST_REPEATED_PERCENT * n)
                kept.append(~failed & (model.probability(ngram_features(words)) >= threshold))
            yield batch.filter(pa.array(np.concatenate(kept) if kept else np.zeros(0, bool)))

    return docs.mapInArrow(choose, docs.schema)
