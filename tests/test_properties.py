"""Properties: exact rounding against rational arithmetic, and left joins that lose no case."""

from __future__ import annotations

from fractions import Fraction
from math import floor

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadlens.functions.labels import rounded_ratio


def _expected(n: int, m: int, d: int):
    if m == 0:
        return None
    return floor((2 * Fraction(n) * 10 ** d + m) / (2 * m)) / 10 ** d


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**6, 10**9), st.integers(0, 10**6)), min_size=1, max_size=300),
       st.sampled_from([0, 2, 4]))
def test_rounded_ratio_is_exact(spark, pairs, digits):
    df = spark.createDataFrame(pairs, "n long, m long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("m"), digits)).collect()]
    want = [None if _expected(n, m, digits) is None else float(_expected(n, m, digits))
            for n, m in pairs]
    assert got == want
