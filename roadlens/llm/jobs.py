"""Text jobs over an input folder: each takes the session and the folder of landed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import (byte_bpe, compression_quality, id_files, jaccard, packing, passages, quality, term_search,
                          toxicity)
from roadlens.llm.store import fresh_path, stored
from roadlens.llm.tokens import tokenizer_file
from roadlens.sources.tables import read_table


END_OF_DOCUMENT = 2


def tokenizer_path(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the fifth marked ``held_out``."""
    docs = documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(~toxicity.held_out(F.col("doc_id")))
    model = toxicity.fit(docs, labels)
    marked = docs.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "text")
    return toxicity.score(marked, model).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document and whether it is kept: it must pass the fixed rules
    and lie among the others of its language and source."""
    docs = documents(spark, data_dir).select("doc_id", "lang", "source", "text")
    counted = stored(quality.count_words(docs).drop("text"), "quality-counts")
    return quality.reject_outliers(counted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and where they were."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return passages.remove_repeated_passages(docs)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded as token ids and decoded again, as digests of both."""
    ranks = tokenizer_file(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode(documents(spark, data_dir).select("doc_id", "text"), ranks)
    digests = byte_bpe.decode(encoded, ranks).select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
    return stored(digests, "token-digests")  # in small batches, as ids and texts are large


def shingle_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical documents: four-word shingles, Jaccard similarity 0.85 and up."""
    return jaccard.link_documents(documents(spark, data_dir), width=4, percent=85)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens packed into training windows: one row per run of tokens."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    runs = packing.pack(docs, tokenizer_file(tokenizer_path("word_bpe_49k.json")), END_OF_DOCUMENT)
    return runs.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                       "offset")


def id_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids written as compressed files and read back: place, number and
    checksum."""
    path = fresh_path(spark, "id-files")
    id_files.write_ids(documents(spark, data_dir), tokenizer_file(tokenizer_path("byte_bpe_50k.json")), END_OF_DOCUMENT, path)
    return id_files.read_ids(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def item_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by the terms they share."""
    return term_search.search(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that never saw the quarter marked ``held_out``."""
    docs = documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(~compression_quality.held_out(F.col("doc_id")))
    model = compression_quality.fit(docs, labels)
    marked = docs.select("doc_id", compression_quality.held_out(F.col("doc_id")).alias("held_out"), "text")
    return compression_quality.score(marked, model).drop("text")
