"""Small document tables with the odd rows that every text operator has to take."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, ids string, removed string"


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Made-up texts: NULLs in any column, empty, blank and very long ones, repeats and ties."""
    prose = " ".join(f"word{i % 97} and{i % 31} then{i % 13}." for i in range(120))
    rows = [(1, prose, "en", "a"), (1, prose, "en", "a"), (2, prose, "en", None), (3, None, None, "a"), (None, prose, "en", "a"),
            (None, None, None, None), (4, "", "en", "a"), (5, " \t\n\n ", "en", "a"), (6, "one", "en", "b"),
            (7, "é ß 漢字 <|endoftext|> a  b \n\n c", "xx", "b"), (8, "x" * 50_000, "en", "a"),
            (9, prose * 200, "en", "a"), (10, "\n".join([prose[:900]] * 3), "en", "b")]
    return [(i, t, lang, source, None if t is None else len(t), "s", "i", "r") for i, t, lang, source in rows]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows) -> DataFrame:
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
