"""From raw documents to packed training windows.

STAGES names the steps in order. Each takes (spark, docs, folder of landed tables) and returns the
documents it keeps, with the columns of the documents table; the last returns the packed runs of
tokens. ``run`` writes every stage's result as Parquet and hands the written rows to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import jaccard, packing, passages, quality, toxicity
from roadlens.llm.jobs import END_OF_DOCUMENT, documents, tokenizer_path
from roadlens.llm.store import stored
from roadlens.llm.tokens import tokenizer_file
from roadlens.sources.tables import read_table

# A document goes only when the model is fairly sure.
TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without those that a model trained on the labelled ones finds toxic."""
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score(docs, model).filter(F.col("score") < TOXIC_FROM).select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and lie among others of their language and source."""
    counted = stored(quality.count_words(docs), "pipeline-counts")
    return quality.reject_outliers(counted, least_words=5).filter("kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that of the smallest id, of every group of near-identical ones: five-word
    shingles, Jaccard similarity 0.8 and up. Documents without an id stay."""
    linked = jaccard.link_documents(docs, width=5, percent=80)
    first = linked.filter(F.col("component_id").eqNullSafe(F.col("doc_id"))).select(F.col("doc_id").alias("_first")).distinct()
    return (docs.join(first, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")
            .dropDuplicates(["doc_id", "text"]).select(docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds."""
    cut = passages.remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's tokens in training windows, one row per run of tokens."""
    tokenizer = tokenizer_file(tokenizer_path("word_bpe_49k.json"))
    return packing.pack(docs.select("doc_id", "text"), tokenizer, END_OF_DOCUMENT)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("n-gram Jaccard join", keep_one_of_each),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
