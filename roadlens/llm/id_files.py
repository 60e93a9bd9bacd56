"""Corpora as files of compressed token ids, in ascending doc_id order.

A file is a Parquet table whose rows are groups of independently coded blocks (see id_coder), each
with the ids and lengths of its documents. Any storage that Spark writes to can hold it, a reader
needs only the groups it wants, and a lost task writes its groups again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.id_coder import BLOCK_IDS, decode_blocks, encode_blocks
from roadlens.llm.text import pieces
from roadlens.llm.tokens import part_encoder

GROUP_IDS = 4 * BLOCK_IDS  # ids in a group, but for its last document's rest

_GROUP = ("part long, number long, n_ids long, doc_ids array<long>, lengths array<long>, blocks array<binary>, "
          "checksums array<long>")


def write_ids(docs: DataFrame, tokenizer: bytes, end_id: int, path: str) -> None:
    """Write the ids of every text of ``docs(doc_id, text)``, each followed by ``end_id``, to the
    new folder ``path``. NULL and empty texts are ``end_id`` alone; rows without doc_id come
    first."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = part_encoder(shared.value), TaskContext.get().partitionId()
        doc_ids, lengths, found, number, size = [], [], [], 0, 0

        def group() -> pa.RecordBatch:
            blocks, sums = encode_blocks(np.concatenate(found))
            return pa.RecordBatch.from_pylist(
                [{"part": part, "number": number, "n_ids": size, "doc_ids": doc_ids, "lengths": lengths,
                  "blocks": blocks, "checksums": sums}], schema)

        for batch in batches:
            for piece in pieces(batch):
                ids, bounds = encoder.encode(piece.column("text").to_pylist())
                # The end id goes after each document.
                ids = np.insert(ids, bounds[1:], np.uint32(end_id))
                doc_ids += piece.column("doc_id").to_pylist()
                lengths += (np.diff(bounds) + 1).tolist()
                found.append(ids)
                size += len(ids)
                if size >= GROUP_IDS:
                    yield group()
                    doc_ids, lengths, found, number, size = [], [], [], number + 1, 0
        if size:
            yield group()

    longs = pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int64()), ("number", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", longs),
                        ("lengths", longs), ("blocks", pa.list_(pa.binary())), ("checksums", longs)])
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, _GROUP).write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of the files in ``path``: how many ids all documents before it have,
    and its own (little-endian unsigned 32-bit)."""
    groups = spark.read.schema(_GROUP).parquet(path)
    # Running totals over parts, then over the groups of each part: a few numbers per part.
    parts = groups.groupBy("part").agg(F.sum("n_ids").alias("_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_part_start"))
    within = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    starts = (groups.select("part", "number", "n_ids").join(parts, "part")
              .select("part", "number", (F.col("_part_start") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))).alias("start")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                group = batch.slice(row, 1).to_pylist()[0]
                ids = decode_blocks(group["blocks"], group["checksums"], group["n_ids"]).astype("<u4")
                ends = np.cumsum(group["lengths"])
                begins = ends - group["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group["doc_ids"], pa.int64()), pa.array(begins + group["start"], pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary())],
                    ["doc_id", "start", "ids"])

    return groups.join(starts, ["part", "number"]).mapInArrow(run, "doc_id long, start long, ids binary")
