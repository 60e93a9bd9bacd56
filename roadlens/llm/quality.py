"""Document quality: fixed rules on word statistics, then robust multivariate outliers.

Each text gets counts of words, symbols, repeated lines and repeated word windows. Documents
that pass the fixed rules are compared with others of their language and source: the minimum
covariance determinant (MCD) method finds centre and spread of the most concentrated part of
the group, and a document whose transformed statistics lie too far from it (Mahalanobis
distance) is rejected. Contaminated groups therefore do not widen their own limits.

The estimate is distributed. One concentration step bins the documents of every group by their
present distance and sums counts, values and products per bin; the next estimate comes from the
nearest bins that hold the wanted share. No group is gathered: a task sees at most one row per
bin, however many documents a source has.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.store import stored
from roadlens.llm.text import Texts, mix, pieces, windows

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals",
          "n_marks")
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?;:=_~^@/\\{}[]"

# Transformed statistics and the least standard deviation each is given. A statistic that is the
# same in most documents (no symbols at all, say) would otherwise reject the slightest departure.
STATISTICS: dict[str, tuple[str, float]] = {
    "_word_length": ("log(word_chars / n_words)", 0.06),
    "_symbols": ("sqrt(n_symbols / n_words)", 0.06),
    "_repeated_lines": ("sqrt(n_dup_lines / n_lines)", 0.12),
    "_repeated_words": ("sqrt(n_repeat_words / n_words)", 0.10),
    "_capitals": ("sqrt(n_capitals / word_chars)", 0.04),
    "_marks": ("sqrt(n_marks / n_words)", 0.06),
}
NAMES = list(STATISTICS)
FLOORS = np.array([floor for _, floor in STATISTICS.values()])

GROUP_SHARE = 0.7  # share of a group that the estimate rests on
STEPS = 5  # concentration steps
PRIOR_DOCUMENTS = 20  # weight of the corpus-wide spread in every group, in documents
# Share of normally distributed documents that stay; real statistics have heavier tails.
CONFIDENCE = 1 - 1e-12
_BINS_PER_DOUBLING = 16


def _flags(chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


_IS_SYMBOL, _IS_MARK = _flags(SYMBOLS), _flags(MARKS)
_IS_CAPITAL = _flags(bytes(range(ord("A"), ord("Z") + 1)))


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts of each text, by name (see ``count_words``)."""
    texts = Texts.of(column)
    n, data = len(texts), texts.data
    starts, ends = texts.words
    word_texts = texts.word_texts
    out = {"n_words": texts.word_counts,
           "word_chars": texts.totals(((data & 0xC0) != 0x80) & ~texts.spaces),
           "n_symbols": texts.totals(_IS_SYMBOL[data]),
           "n_capitals": texts.totals(_IS_CAPITAL[data]),
           "n_marks": texts.totals(_IS_MARK[data])}

    # A line ends at a line feed or at its text's end (the blank that follows each text).
    line_ends = np.union1d(np.flatnonzero(data == 0x0A), texts.bounds[1:] - 1)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1]).astype(np.int64)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_texts = np.searchsorted(texts.bounds, line_starts, side="right") - 1
    out["n_lines"] = np.bincount(line_texts, minlength=n)
    repeated = _repeats(texts.hashes(line_starts, line_ends), line_texts, later_only=True)
    out["n_dup_lines"] = np.bincount(line_texts[repeated], minlength=n)

    keys, first = windows(texts.hashes(starts, ends), word_texts, 3)
    first = first[_repeats(keys, word_texts[first], later_only=False)]
    covered = np.zeros(len(starts), dtype=bool)
    for k in range(3):
        covered[first + k] = True
    out["n_repeat_words"] = np.bincount(word_texts[covered], minlength=n)
    return out


def _repeats(keys: np.ndarray, texts: np.ndarray, later_only: bool) -> np.ndarray:
    """Marks entries whose key occurs elsewhere in the same text (``later_only``: earlier)."""
    with np.errstate(over="ignore"):
        keys = keys ^ mix(texts.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:][same]] = True
    if not later_only:
        out[order[:-1][same]] = True
    return out


def count_words(docs: DataFrame) -> DataFrame:
    """``docs`` with its counts: words are runs of characters other than ASCII white space.

    n_words; word_chars: code points in words; n_symbols: characters of ``#*$%&|<>``; n_lines:
    lines with a word; n_dup_lines: those equal to an earlier line; n_repeat_words: words inside
    any three-word window that the text holds at least twice; n_capitals, n_marks: A-Z, and
    punctuation unusual in prose. NULL and empty texts count zero everywhere. Columns of these
    names are replaced.
    """

    @F.arrow_udf(", ".join(f"{c} bigint" for c in COUNTS))
    def counts(column: pa.Array) -> pa.Array:
        found = [text_counts(piece.column("text")) for piece in pieces(pa.RecordBatch.from_arrays([column], ["text"]))]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([f[c] for f in found] or [np.zeros(0)]), pa.int64()) for c in COUNTS], list(COUNTS))

    counted = docs.drop(*COUNTS)
    return counted.withColumn("_counts", counts("text")).select(*counted.columns, "_counts.*")


def base_failed(least_words: int = 50) -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _chi2_quantile(share: float, freedom: int) -> float:
    """Wilson and Hilferty's approximation."""
    k = 2 / (9 * freedom)
    return freedom * (1 - k + NormalDist().inv_cdf(share) * k ** 0.5) ** 3


def _chi2_share(value: float, freedom: int) -> float:
    k = 2 / (9 * freedom)
    return NormalDist().cdf(((value / freedom) ** (1 / 3) - 1 + k) / k ** 0.5)


def _distance() -> Column:
    """Squared Mahalanobis distance from ``_centre`` under the row-major matrix ``_precision``."""
    d = len(NAMES)
    gaps = [F.col(c) - F.col("_centre")[i] for i, c in enumerate(NAMES)]
    terms = [gaps[i] * gaps[j] * F.col("_precision")[i * d + j] * (1 if i == j else 2)
             for i in range(d) for j in range(i, d)]
    return F.greatest(sum(terms[1:], terms[0]), F.lit(0.0))


def _concentrate(keys: list[str], middle: np.ndarray, spread: np.ndarray):
    """The next estimate of one group from its binned sums."""
    d = len(NAMES)
    upper = np.triu_indices(d)
    share = _chi2_quantile(GROUP_SHARE, d)
    consistency = GROUP_SHARE / _chi2_share(share, d + 2)

    def run(bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values("_bin")
        total = bins["n"].sum()
        last = int(np.searchsorted(bins["n"].cumsum().to_numpy(), GROUP_SHARE * total))
        near = bins.iloc[:last + 1]
        n = near["n"].sum()
        mean = np.array([near[f"s{i}"].sum() for i in range(d)]) / n
        products = np.zeros((d, d))
        products[upper] = [near[f"p{i}_{j}"].sum() / n for i, j in zip(*upper)]
        products = products + np.triu(products, 1).T
        cover = (products - np.outer(mean, mean)) * consistency
        centre = (n * mean + PRIOR_DOCUMENTS * middle) / (n + PRIOR_DOCUMENTS)
        cover = (n * cover + PRIOR_DOCUMENTS * np.diag(spread**2)) / (n + PRIOR_DOCUMENTS)
        cover += np.diag(np.maximum(FLOORS**2 - np.diag(cover), 0))
        return pd.DataFrame({**{k: bins[k].iloc[:1].to_numpy() for k in keys}, "_centre": [centre.tolist()],
                             "_precision": [np.linalg.inv(cover).ravel().tolist()]})

    return run


def reject_outliers(counted: DataFrame, groups: tuple[str, ...] = ("lang", "source"),
                    least_words: int = 50) -> DataFrame:
    """Add ``base_failed``, ``distance`` (squared; NULL where base_failed) and ``kept`` to the
    rows of ``count_words``, which should be a written table as they are read several times.

    A NULL language or source forms a group like any other. Groups too small for an estimate
    lean on the corpus-wide centre and spread. An empty table gives an empty result. Columns of
    the added names are replaced.
    """
    counted = counted.drop("base_failed", "distance", "kept")
    d = len(NAMES)
    keys = [f"_group{i}" for i in range(len(groups))]
    rows = counted.withColumn("base_failed", base_failed(least_words))
    for key, column in zip(keys, groups):
        # A prefix tells NULL from every text, so that groups join on plain equality.
        rows = rows.withColumn(key, F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("")))
    passed = rows.filter("NOT base_failed").select(
        *keys, *[F.expr(formula).alias(name) for name, (formula, _) in STATISTICS.items()])

    quartiles = passed.agg(*[F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(c) for c in NAMES]).first()
    if quartiles[0] is None:
        return rows.drop(*keys).withColumns({"distance": F.lit(None).cast("double"), "kept": ~F.col("base_failed")})
    middle = np.array([quartiles[c][1] for c in NAMES])
    spread = np.maximum([(quartiles[c][2] - quartiles[c][0]) / 1.349 for c in NAMES], FLOORS)

    estimate = stored(passed.groupBy(*keys).agg(
        F.array(*[F.percentile_approx(c, 0.5, 1000) for c in NAMES]).alias("_centre"),
    ).withColumn("_precision", F.array(*[F.lit(float(i == j) / spread[i]**2) for i in range(d) for j in range(d)])),
        "quality-start")
    schema = ", ".join(f"{k} string" for k in keys) + ", _centre array<double>, _precision array<double>"
    for _ in range(STEPS):
        binned = (passed.join(estimate, keys)
                  .withColumn("_bin", F.floor(F.log2(_distance() + 1e-3) * _BINS_PER_DOUBLING))
                  .groupBy(*keys, "_bin")
                  .agg(F.count("*").alias("n"), *[F.sum(c).alias(f"s{i}") for i, c in enumerate(NAMES)],
                       *[F.sum(F.col(a) * F.col(b)).alias(f"p{i}_{j}")
                         for i, a in enumerate(NAMES) for j, b in enumerate(NAMES) if i <= j]))
        estimate = stored(binned.groupBy(*keys).applyInPandas(_concentrate(keys, middle, spread), schema),
                          "quality-estimate")

    judged = rows.withColumns({name: F.expr(f"CASE WHEN NOT base_failed THEN {formula} END")
                               for name, (formula, _) in STATISTICS.items()})
    return (judged.join(estimate, keys, "left").withColumn("distance", _distance())
            .withColumn("distance", F.when(~F.col("base_failed"), F.col("distance")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= _chi2_quantile(CONFIDENCE, d)))
            .select(*counted.columns, "base_failed", "distance", "kept"))
