"""Text quality by compression: does a text pack better beside good or beside bad writing?

Zstandard dictionaries are trained on good and on bad labelled texts. A text is compressed with one of
each kind; the dictionary of the kind it resembles saves more bytes. The difference in size per byte of
text becomes a probability through a logistic curve fitted to texts that the dictionaries never saw.

Training takes a bounded sample of labelled documents. Scoring reads every text whole, in blocks that
are compressed on their own, so that the dictionaries count as much at the end of a long text as at its
start.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.text import pieces
from roadlens.llm.toxicity import labelled_sample

FOLDS = 3  # pairs of dictionaries; each leaves out one part of the sample, which calibrates it
DICTIONARY_BYTES = 32_000
MATERIAL_BYTES = 1_200_000  # most text of each class that one dictionary is trained on
BLOCK_BYTES = 1_000
LEVEL = 3
TYPICAL_BYTES = 50  # a text counts as this many bytes longer, at the typical difference


class Pair:
    """Compressors for good and for bad text."""

    def __init__(self, good: list[bytes], bad: list[bytes]):
        self._contents = _dictionary(good), _dictionary(bad)

    @cached_property
    def _compressors(self) -> list[zstd.ZstdCompressor]:
        return [zstd.ZstdCompressor(LEVEL, dict_data=zstd.ZstdCompressionDict(content), write_dict_id=False,
                                    write_content_size=False) for content in self._contents]

    def __getstate__(self):
        return {"_contents": self._contents}  # compressors stay in their process

    def difference(self, text: bytes) -> int:
        """How many bytes fewer the text takes beside good writing than beside bad."""
        good, bad = (sum(len(compressor.compress(text[at:at + BLOCK_BYTES])) for at in range(0, len(text), BLOCK_BYTES))
                     for compressor in self._compressors)
        return bad - good


def _dictionary(texts: list[bytes]) -> bytes:
    samples, room = [], MATERIAL_BYTES
    for block in (text[at:at + 2 * BLOCK_BYTES] for text in texts for at in range(0, len(text), 2 * BLOCK_BYTES)):
        if room <= 0:
            break
        samples.append(block)
        room -= len(block)
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstd.ZstdError:  # too little text to train on: it serves as the dictionary itself
        return b"".join(samples)[-DICTIONARY_BYTES:]


@dataclass(frozen=True)
class Model:
    """Pairs of dictionaries, the typical difference per byte, and the curve from difference to
    probability."""

    pairs: list[Pair]
    typical: float
    slope: float
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        encoded = [(text or "").encode() for text in texts]
        values = [sum(pair.difference(text) for pair in self.pairs) / max(1, len(self.pairs)) for text in encoded]
        shares = _shares(np.array(values), np.array([len(text) for text in encoded]), self.typical)
        return _curve(self.slope * shares + self.bias)


def _shares(differences: np.ndarray, lengths: np.ndarray, typical: float) -> np.ndarray:
    return (differences + TYPICAL_BYTES * typical) / (lengths + TYPICAL_BYTES)


def _curve(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -500, 500)))


def train(texts: list[str], labels: np.ndarray, share_good: float | None = None) -> Model:
    """Fit to texts labelled 0 or 1. ``share_good`` is the share of class 1 among all documents,
    where the given texts don't show it.

    With one class only (or no rows) every text gets that class (or 0.5).
    """
    labels = np.asarray(labels)
    if not len(labels) or labels.min() == labels.max():
        return Model([], 0.0, 0.0, 0.0 if not len(labels) else 10.0 * (2 * int(labels[0]) - 1))
    order = np.random.default_rng(5).permutation(len(labels))
    encoded, labels = [texts[i].encode() for i in order], labels[order]
    # Rows of each class take turns, so every fold holds both.
    fold = np.zeros(len(labels), dtype=np.int64)
    for label in (0, 1):
        fold[labels == label] = np.arange((labels == label).sum()) % FOLDS
    pairs, differences = [], np.zeros(len(labels))
    for k in range(FOLDS):
        good, bad = ([t for t, y, f in zip(encoded, labels, fold) if y == label and f != k] for label in (1, 0))
        pairs.append(Pair(good, bad))
        for i in np.flatnonzero(fold == k):
            differences[i] = pairs[k].difference(encoded[i])
    lengths = np.array([len(text) for text in encoded])
    typical = float(np.median(differences[labels == 1] / np.maximum(lengths[labels == 1], 1)))
    share = labels.mean() if share_good is None else share_good
    weights = np.where(labels == 1, share / labels.mean(), (1 - share) / (1 - labels.mean()))
    return Model(pairs, typical, *_fit_curve(_shares(differences, lengths, typical), labels, weights))


def _fit_curve(values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and bias of a slightly damped logistic regression on one value, by Newton steps."""
    middle, width = values.mean(), values.std() or 1.0
    inputs = np.stack([(values - middle) / width, np.ones(len(values))])
    damping, found = np.diag([0.1, 1e-3]), np.zeros(2)
    for _ in range(50):
        guess = _curve(found @ inputs)
        slope = inputs @ (weights * (guess - labels)) + damping @ found
        found -= np.linalg.solve((inputs * (weights * np.maximum(guess * (1 - guess), 1e-3))) @ inputs.T + damping, slope)
    return float(found[0] / width), float(found[1] - found[0] * middle / width)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality") -> Model:
    """Train on ``toxicity.labelled_sample``, whose bounded rows come to the driver. Labels other
    than 0 and 1, and labels of unknown documents, are left out."""
    counts = dict(labels.filter(F.col(label).isin(0, 1)).groupBy(label).count().collect())
    sample = labelled_sample(docs, labels, label).toArrow().sort_by("text")  # the same order in every run
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return train(sample.column("text").to_pylist(), sample.column("_label").to_numpy(), share)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by id, that training leaves aside for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score(docs: DataFrame, model: Model, good_from: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (the probability of class 1) and ``predicted`` (1 from ``good_from`` on).

    NULL and empty texts get the score of a typical good text, as they hold nothing bad. Columns of
    these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(column: pa.Array) -> pa.Array:
        found = [shared.value.scores(piece.column("text").to_pylist())
                 for piece in pieces(pa.RecordBatch.from_arrays([column], ["text"]))]
        return pa.array(np.concatenate(found or [np.zeros(0)]))

    return docs.withColumn("score", scores("text")).withColumn("predicted", (F.col("score") >= good_from).cast("int"))
