"""Toxicity scores from subword embeddings.

A text is the bag of its subwords: the byte n-grams of each lower-cased word with its borders.
Their embeddings are averaged and fed to a linear softmax over two classes; embeddings and
output layer are trained together. A misspelt or inflected insult shares most of its n-grams
with the spellings seen in training, so it moves the score in the same direction.

Training takes a bounded sample of labelled documents and runs in numpy; as average and softmax
are linear up to the last step, the trained model folds into one weight per subword bucket,
which is all that scoring needs. Scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.text import Texts, pieces

SIZES = (4, 5, 6, 7)  # subword lengths in bytes, borders included
BUCKET_BITS = 18
DIMENSIONS = 4
SAMPLE_ROWS = 3_000  # most documents of each class that training takes
SAMPLE_CHARS = 20_000  # longer texts are left out of the training sample (never out of scoring)
LEAST_DEVIATIONS = 4.0  # how far a subword's share of toxic texts must lie from the average, in deviations


@dataclass(frozen=True)
class Model:
    """``weights[b]`` is what one subword of bucket ``b`` adds to the log-odds sum of its text."""

    weights: np.ndarray  # float32
    bias: float

    def scores(self, texts: Texts) -> np.ndarray:
        """Probability of class 1; a text without subwords scores by the bias alone."""
        sums, counts = np.zeros(len(texts)), np.zeros(len(texts))
        for buckets, valid in subwords(texts):
            found = np.zeros(len(texts.data) + 1)
            np.cumsum(self.weights[buckets] * valid, out=found[1:len(buckets) + 1])
            found[len(buckets) + 1:] = found[len(buckets)]
            sums += found[texts.bounds[1:]] - found[texts.bounds[:-1]]
            marks = np.zeros(len(texts.data), dtype=bool)
            marks[:len(valid)] = valid
            counts += texts.totals(marks)
        return 1 / (1 + np.exp(-np.clip(sums / np.maximum(counts, 1) + self.bias, -500, 500)))


def subwords(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each subword length, the bucket of the bytes that start at every offset, and whether
    they form a subword: blanks only at its borders."""
    data = np.where(texts.spaces, np.uint8(0x20), texts.data).astype(np.uint32)
    letters = ~texts.spaces
    value = data[:len(data)]
    inner = np.ones(len(data), dtype=bool)
    for size in range(2, max(SIZES) + 1):
        n = max(0, len(data) - size + 1)
        value = value[:n] * np.uint32(0x01000193) + data[size - 1:size - 1 + n]
        if size > 2:
            inner = inner[:n] & letters[size - 2:size - 2 + n]
        if size in SIZES:
            mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            mixed ^= mixed >> np.uint32(13)
            yield (mixed * np.uint32(0x297A2D39)) >> np.uint32(32 - BUCKET_BITS), inner[:n]


def _bags(column: pa.Array, used: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For a few texts at a time: text index, bucket and count of each of the ``used`` buckets
    in each text, and the texts' numbers of subwords."""
    done = 0
    for piece in pieces(pa.RecordBatch.from_arrays([column], ["text"]), limit=1 << 19):
        texts = Texts.of(piece.column("text"), lower=True)
        owner = np.repeat(np.arange(done, done + len(texts), dtype=np.int64), np.diff(texts.bounds))
        totals, keys = np.zeros(len(texts), np.int64), []
        for buckets, valid in subwords(texts):
            totals += np.bincount(owner[:len(valid)][valid] - done, minlength=len(texts))
            chosen = np.flatnonzero(valid & used[buckets])
            keys.append((owner[chosen] << BUCKET_BITS) | buckets[chosen])
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        yield (keys >> BUCKET_BITS).astype(np.int32), (keys & ((1 << BUCKET_BITS) - 1)).astype(np.int32), counts, totals
        done += len(texts)


def train(column: pa.Array, labels: np.ndarray, epochs: int = 100, rate: float = 1.0, decay: float = 1e-4,
          seed: int = 7) -> Model:
    """Fit embeddings and softmax to texts labelled 0 or 1, both classes weighing alike.

    With one class only (or no rows) the model is constant: that class, or 0.5 for no rows. It
    is 0.5 too when no subword sets the classes apart.
    """
    labels = np.asarray(labels, dtype=np.float32)
    if not len(labels) or labels.min() == labels.max():
        return Model(np.zeros(1 << BUCKET_BITS, np.float32), 0.0 if not len(labels) else 10.0 * (2 * labels[0] - 1))
    # Subwords that the labels do not set apart are chance: learning them is learning by heart.
    size = 1 << BUCKET_BITS
    frequency, toxic = np.zeros(size), np.zeros(size)
    for owner, bucket, _, _ in _bags(column, np.ones(size, dtype=bool)):
        frequency += np.bincount(bucket, minlength=size)
        toxic += np.bincount(bucket[labels[owner] > 0], minlength=size)
    expected = frequency * labels.mean()
    deviation = np.sqrt(np.maximum(expected * (1 - labels.mean()) * (1 - frequency / (len(labels) + 1)), 0.25))
    chosen = np.abs(toxic - expected) > LEAST_DEVIATIONS * deviation
    used = np.flatnonzero(chosen)
    owner, bucket, counts, totals = (np.concatenate(x) for x in zip(*_bags(column, chosen)))
    if not len(owner):
        return Model(np.zeros(size, np.float32), 0.0)
    bucket = np.searchsorted(used, bucket)
    share = (counts / totals[owner]).astype(np.float32)
    # Shares are tiny and differ by orders of magnitude between subwords. With unit root mean
    # square over the texts that hold a subword, its slope grows with how many toxic texts
    # share it, so few plain gradient steps pick up recurring subwords before chance ones.
    scale = np.sqrt(np.bincount(bucket, weights=share**2, minlength=len(used)) / frequency[used])
    scale = np.maximum(scale, 1e-12) * np.sqrt(len(share) / len(labels))
    share = (share / scale[bucket]).astype(np.float32)

    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.001, (DIMENSIONS, len(used))).astype(np.float32)
    output = rng.normal(0, 1, DIMENSIONS).astype(np.float32)
    bias, speeds = 0.0, [np.zeros_like(vectors), np.zeros_like(output)]
    weight = np.where(labels > 0, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    for _ in range(epochs):
        hidden = np.stack([np.bincount(owner, weights=share * v[bucket], minlength=len(labels)) for v in vectors])
        error = (1 / (1 + np.exp(-(output @ hidden + bias))) - labels) * weight
        pull = np.bincount(bucket, weights=share * error.astype(np.float32)[owner], minlength=len(used))
        slopes = np.outer(output, pull) + decay * vectors, hidden @ error + decay * output
        for value, slope, speed in zip((vectors, output), slopes, speeds):
            speed *= 0.8
            speed -= rate * slope
            value += speed
        bias -= rate * float(error.sum())
    weights = np.zeros(size, np.float32)
    weights[used] = (output @ vectors) / scale
    return Model(weights, bias)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> DataFrame:
    """At most SAMPLE_ROWS texts of each class, the same ones whenever the input is the same.
    Rows without text, label or id are no examples."""
    wanted = labels.filter(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("_label"))
    order = F.xxhash64("doc_id")
    chosen = [wanted.filter(F.col("_label") == k).orderBy(order, "doc_id").limit(SAMPLE_ROWS) for k in (0, 1)]
    return (docs.select("doc_id", "text").filter(F.length("text") <= SAMPLE_CHARS)
            .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "_label"))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> Model:
    """Train on ``labelled_sample``; the rows come to the driver, which their bound allows."""
    sample = labelled_sample(docs, labels, label).toArrow().sort_by("text")  # the same order in every run
    return train(sample.column("text").combine_chunks(), sample.column("_label").to_numpy())


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, by id, that training leaves aside for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on). NULL and empty texts get
    the score of a text without words. Columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(column: pa.Array) -> pa.Array:
        found = [shared.value.scores(Texts.of(piece.column("text"), lower=True))
                 for piece in pieces(pa.RecordBatch.from_arrays([column], ["text"]))]
        return pa.array(np.concatenate(found or [np.zeros(0)]))

    return docs.withColumn("score", scores("text")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
