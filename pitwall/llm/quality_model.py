"""Quality classifier on random-indexing word vectors.

Every word has a fixed sparse random code.  A word's vector is the sum of the
codes of the words near it, gathered over the whole corpus, so words used
alike have similar vectors.  Documents pool the vectors of their words, and a
small network with one hidden layer turns that into a probability, calibrated
by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.labelled import held_out, labelled_sample
from pitwall.llm.words import Words, sliced_words

#: Labelled documents that the network is fitted on, at most.
SAMPLE = 20_000
#: Predict label 1 from this probability on.
THRESHOLD = 0.3

#: Words share vectors by hash; frequent words rarely meet in one of these many.
_VECTORS = 1 << 14
_WIDTH = 32
_NEAR = 2
_HIDDEN = 32


def _codes() -> tuple[np.ndarray, np.ndarray]:
    """Per word bucket the two places of its code, and their signs."""
    random = np.random.default_rng(7)
    return random.integers(0, _WIDTH, (_VECTORS, 2)), random.choice([-1.0, 1.0], (_VECTORS, 2))


def _buckets(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(50)).astype(np.int64)


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Vectors of all word buckets over every document, frequent words weighing less.

    Tasks add up what they see and Spark sums it by bucket, so the result and
    what each task sends have a fixed size.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = _codes()
        sums = np.zeros(_VECTORS * _WIDTH)
        counts = np.zeros(_VECTORS)
        for batch in batches:
            for words in sliced_words(batch.column(0)):
                bucket, text = _buckets(words), words.texts
                counts += np.bincount(bucket, minlength=_VECTORS)
                for gap in range(1, _NEAR + 1):
                    together = text[gap:] == text[:-gap]
                    left, right = bucket[:-gap][together], bucket[gap:][together]
                    for word, other in ((left, right), (right, left)):
                        for k in range(2):
                            cells = word * _WIDTH + places[other, k]
                            sums += np.bincount(cells, signs[other, k], minlength=len(sums))
        seen = np.flatnonzero(counts)
        columns = [pa.array(seen), pa.array(counts[seen]), *map(pa.array, sums.reshape(-1, _WIDTH)[seen].T)]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "n", *names])

    names = [f"v{k}" for k in range(_WIDTH)]
    schema = "bucket bigint, n double, " + ", ".join(f"{v} double" for v in names)
    # One row per bucket: a fixed number, whatever the corpus.
    rows = (
        docs.select(F.col(text_col).alias("text"))
        .mapInArrow(gather, schema)
        .groupBy("bucket")
        .agg(*[F.sum(c).alias(c) for c in ("n", *names)])
        .toArrow()
    )
    vectors = np.zeros((_VECTORS, _WIDTH), np.float32)
    if len(rows):
        sums = np.column_stack([rows[v].to_numpy() for v in names])
        share = rows["n"].to_numpy() / rows["n"].to_numpy().sum()
        length = np.maximum(np.linalg.norm(sums, axis=1), 1e-9)
        vectors[rows["bucket"].to_numpy()] = sums * (1e-3 / (1e-3 + share) / length)[:, None]
    return vectors


def pool(words: Words, vectors: np.ndarray) -> np.ndarray:
    """Per text the mean and the spread of its words' vectors, and its length on a log scale."""
    n = words.counts[:, None]
    own = vectors[_buckets(words)]
    some = n[:, 0] > 0
    total, squares = np.zeros((2, len(n), _WIDTH), np.float32)
    if len(own):
        at = words.first[:-1][some]
        total[some] = np.add.reduceat(own, at, axis=0)
        squares[some] = np.add.reduceat(own * own, at, axis=0)
    mean = total / np.maximum(n, 1)
    spread = np.sqrt(np.maximum(squares / np.maximum(n, 1) - mean**2, 0))
    return np.hstack([mean, spread, np.log1p(n)]).astype(np.float32)


@dataclass(frozen=True)
class Network:
    """One hidden layer over standardized inputs; ``temperature`` divides the score."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def score(self, inputs: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((inputs - self.centre) / self.scale @ w1 + b1) @ w2 + b2[0]

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.score(inputs) / self.temperature, -30, 30)))


def fit_network(inputs: np.ndarray, labels: np.ndarray, steps: int = 1500, rate: float = 0.01) -> Network:
    """Fit on four fifths of the rows and find the temperature on the others."""
    random = np.random.default_rng(11)
    wide = inputs.shape[1]
    if len(set(labels.tolist())) < 2:
        score = 30.0 if labels.sum() or not len(labels) else -30.0
        flat = (np.zeros((wide, 1)), np.zeros(1), np.zeros(1), np.array([score]))
        return Network(np.zeros(wide), np.ones(wide), flat)
    test = np.arange(len(labels)) % 5 == 0
    centre, scale = inputs[~test].mean(0), inputs[~test].std(0) + 1e-3
    x, y = (inputs[~test] - centre) / scale, labels[~test]
    weights = [random.normal(0, wide**-0.5, (wide, _HIDDEN)), np.zeros(_HIDDEN), np.zeros(_HIDDEN), np.zeros(1)]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        w1, b1, w2, b2 = weights
        hidden = np.tanh(x @ w1 + b1)
        miss = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2[0], -30, 30))) - y) / len(y)
        back = np.outer(miss, w2) * (1 - hidden**2)
        slopes = [x.T @ back + 1e-4 * w1, back.sum(0), hidden.T @ miss + 1e-4 * w2, np.array([miss.sum()])]
        for w, mean, square, slope in zip(weights, means, squares, slopes):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            w -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    fitted = Network(centre, scale, tuple(weights))
    scores = fitted.score(inputs[test])
    choices = np.geomspace(0.25, 8, 61)
    sides = np.where(labels[test] > 0, 1, -1)
    losses = [np.logaddexp(0, -sides * scores / t).mean() for t in choices]
    return Network(centre, scale, fitted.weights, float(choices[int(np.argmin(losses))]))


def train(
    docs: DataFrame,
    labels: DataFrame,
    vectors: np.ndarray,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample: int = SAMPLE,
) -> Network:
    """Learn ``labels.quality`` from at most ``sample`` documents outside the held-out part."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x.tobytes() for words in sliced_words(batch.column(0)) for x in pool(words, vectors)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["inputs", "label"])

    chosen = labelled_sample(docs, labels, "quality", id_col, text_col, sample)
    rows = chosen.mapInArrow(featurize, "inputs binary, label int").toArrow()
    # In an order of their own, so that reruns fit the same network.
    rows = rows.sort_by([("inputs", "ascending"), ("label", "ascending")])
    order = np.random.default_rng(5).permutation(len(rows))
    inputs = np.frombuffer(b"".join(rows["inputs"].to_pylist()), np.float32).reshape(-1, 2 * _WIDTH + 1)
    return fit_network(inputs[order].astype(np.float64), rows["label"].to_numpy().astype(np.float64)[order])


def classify(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """A quality score for every document, learned from ``labels``.

    Returns the id, ``held_out`` (its label was not learned from), ``score``
    (probability of label 1) and ``predicted``.  A null text is an empty one
    and gets a score too; ids may be null or repeated, and of the columns of
    ``docs`` only id and text are read.
    """
    vectors = word_vectors(docs, text_col)
    network = train(docs, labels, vectors, id_col, text_col)
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [network.probability(pool(words, vectors)) for words in sliced_words(batch.column(1))]
            scores = np.concatenate(found) if found else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])

    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(score, f"id {id_type}, score double")
        .select(
            F.col("id").alias(id_col),
            held_out("id").alias("held_out"),
            "score",
            (F.col("score") >= threshold).cast("int").alias("predicted"),
        )
    )
