"""Similarity join on word n-grams: which documents share nearly all their shingles.

Exact for Jaccard similarity at and above a threshold. Documents with equal sets form one class,
and classes are joined by prefixes. All shingles get one order, frequent ones last, so two similar
sets must share a shingle among the first few of each (the prefix). Prefix shingles of the rare
kind are index keys by themselves. If the first shingle that two sets share is frequent, all they
share are frequent, and then the prefix extended by one holds two of them: there, pairs of frequent
shingles are the keys. A common line thus brings nobody together who shares just that line's start.

Groups with equal keys are not paired out. Each member is first compared with one hub of its group;
members whose classes are connected by then need no comparing, and only pairs between different
components are compared one by one. Copies by the thousand cost a comparison each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.components import components
from roadlens.llm.store import stored
from roadlens.llm.text import Texts, mix, pieces, windows

# Shingles found in more prefixes than this are frequent; the limit rises where there would be
# more than MOST_FREQUENT of them, which bounds what is broadcast to 8 MB.
FREQUENT = 100
MOST_FREQUENT = 1_000_000
# Sets of more shingles than this are indexed by single shingles even if frequent: their pairs
# would be many. Sets within reach of the limit on either side are indexed both ways.
LONG_SET = 400
# Cells of the count sketch that spares most pairs the comparison of their whole sets.
CELLS = 256


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct shingle hashes in ascending order, text by text, and their bounds.
    A text of fewer than ``width`` words is one shingle, one without words has none."""
    texts = Texts.of(column, lower=True)
    words = texts.hashes(*texts.words)
    hashes, first = windows(words, texts.word_texts, width)
    owner = texts.word_texts[first]
    counts = texts.word_counts
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        start = int(counts[:i].sum())
        whole, _ = windows(words[start:start + counts[i]], np.zeros(counts[i], np.int64), int(counts[i]))
        hashes, owner = np.append(hashes, whole), np.append(owner, i)
    order = np.lexsort((hashes, owner.astype(np.uint16 if len(texts) < 1 << 16 else np.int64)))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _class_of(shingles: np.ndarray) -> int | None:
    if not len(shingles):
        return None
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def count_sketch(shingles: np.ndarray) -> bytes:
    """How many shingles fall in each of CELLS cells, by hash. Two sets share at most the sum of
    the lesser counts, which rules out unrelated sets. A count of 255 stands for any above too."""
    cells = np.bincount((shingles % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
    return np.minimum(cells, 255).astype(np.uint8).tobytes()


def prefix_length(size: int, percent: int) -> int:
    """How many first shingles must hold one that a similar set shares."""
    return size - (percent * size + 99) // 100 + 1


def _sets(docs: DataFrame, width: int, schema: str, rows) -> DataFrame:
    """Runs ``rows(batch piece, set of each text) -> RecordBatch`` over the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                hashes, bounds = shingle_sets(piece.column("text"), width)
                yield rows(piece, [hashes[a:b] for a, b in zip(bounds, bounds[1:])])

    return docs.mapInArrow(run, schema)


def _among(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    if not len(ascending):
        return np.zeros(len(values), dtype=bool)
    return ascending[np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)] == values


def index_keys(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys under which a set is found by every set similar to it. With each key, how many
    shingles the set has from there on: the most it can share with a set first met under it."""
    size = len(shingles)
    if not size:
        return shingles, np.zeros(0, np.int64)
    length = prefix_length(size, percent)
    common = _among(shingles, frequent)
    rare = shingles[~common][:length]
    keys, places = [rare], [np.arange(len(rare))]
    if len(rare) < length:
        rest = shingles[common][:length + 1 - len(rare)]
        if size * percent <= LONG_SET * 100:
            a, b = np.triu_indices(len(rest), 1)
            with np.errstate(over="ignore"):
                keys.append(mix(rest[a] * np.uint64(3) + rest[b]))
            places.append(len(rare) + a)
        if size * 100 >= LONG_SET * percent or prefix_overlap(size, percent) < 2:
            # Long sets, and those so small that they may share a single shingle.
            keys.append(rest[:length - len(rare)])
            places.append(np.arange(len(rare), length))
    return np.concatenate(keys), size - np.concatenate(places)


def prefix_overlap(size: int, percent: int) -> int:
    """The least number of shingles a set of this size shares with a similar one."""
    return (percent * size + 99) // 100


def _may_link(percent: int) -> Column:
    """Whether sets of ``size`` and ``size2``, of which ``most`` and ``most2`` shingles can still
    be shared, may reach the similarity."""
    return F.least("most", "most2") * (100 + percent) >= percent * (F.col("size") + F.col("size2"))


def link_documents(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs(doc_id, text)``.

    Texts are lower-cased (A-Z) and split at ASCII white space. Documents link when their sets of
    ``width``-word shingles have a Jaccard similarity of at least ``percent`` / 100.
    component_id is the smallest doc_id that links reach, the document's own included. Documents
    without words link with nothing. A row without doc_id takes part, and its component_id is
    NULL only where no linked row has an id.
    """
    docs = docs.select("doc_id", "text")

    def sizes(piece, sets):
        return pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(map(_class_of, sets), pa.int64()),
             pa.array(map(count_sketch, sets), pa.binary())],
            ["doc_id", "n_shingles", "class", "sketch"])

    def counted(select) -> np.ndarray:
        """The frequent ones among the shingles that ``select`` takes from every set, ascending."""

        def keys(piece, sets):
            found = [np.zeros(0, np.uint64), *map(select, sets)]
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["key"])

        counts = _sets(docs, width, "key bigint", keys).groupBy("key").count().filter(F.col("count") > FREQUENT)
        top = counts.orderBy(F.desc("count"), "key").limit(MOST_FREQUENT).toArrow()
        return np.sort(top.column("key").to_numpy().view(np.uint64))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    members = stored(_sets(docs, width, f"doc_id {id_type}, n_shingles bigint, class bigint, sketch binary", sizes), "sets")
    first = docs.sparkSession.sparkContext.broadcast(counted(lambda s: s[:prefix_length(len(s), percent)]))

    def beyond(shingles: np.ndarray) -> np.ndarray:
        """What a prefix comes to hold as its frequent shingles make way, with a margin."""
        length = prefix_length(len(shingles), percent)
        rare = length - _among(shingles[:length], first.value).sum()
        return shingles[length:length + 2 * (length - rare) * length // max(rare, 1)]

    shared = docs.sparkSession.sparkContext.broadcast(np.union1d(counted(beyond), first.value))

    def entries(piece, sets):
        keys, most = zip(*(index_keys(s, shared.value, percent) for s in sets))
        counts = np.fromiter(map(len, keys), np.int64, len(keys))
        classes = np.array([_class_of(s) or 0 for s in sets], np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(classes, counts)),
             pa.array(np.repeat(np.fromiter(map(len, sets), np.int64, len(sets)), counts)),
             pa.array(np.concatenate(most))], ["key", "class", "size", "most"])

    # Of documents with equal sets, one is indexed.
    chosen = members.filter("class IS NOT NULL").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("sketch").alias("sketch"))
    index = _sets(docs, width, "key bigint, class bigint, size bigint, most bigint", entries)
    met = (index.groupBy("key").agg(F.min("class").alias("first"), F.max("class").alias("last"))
           .filter("first < last").select("key"))
    grouped = stored(index.join(met, "key").distinct(), "shingle-groups")
    # The member that can share most has fewest shingles of its own: the likeliest origin of copies.
    hubs = grouped.groupBy("key").agg(F.max(F.struct("most", "class", "size")).alias("hub")).select(
        "key", F.col("hub.class").alias("class2"), F.col("hub.size").alias("size2"), F.col("hub.most").alias("most2"))

    near = (grouped.join(hubs, "key").filter("class <> class2").filter(_may_link(percent))
            .select(F.least("class", "class2").alias("a"), F.greatest("class", "class2").alias("b")).distinct())
    near = stored(near, "pairs-hub")
    links = _verified(docs, chosen, near, width, percent)
    joined = stored(components(links), "components-hub")

    # What is left: pairs that share a key but not yet a component.
    placed = (grouped.select("key", "class", "size", "most").join(joined, F.col("class") == F.col("node"), "left")
              .select("key", "class", "size", "most", F.coalesce("component", "class").alias("component")))
    open_keys = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                 .filter("low < high").select("key"))
    placed = stored(placed.join(open_keys, "key"), "shingle-groups-open")
    other = placed.toDF("key", "class2", "size2", "most2", "component2")
    rest = (placed.join(other, "key").filter("class < class2 AND component <> component2")
            .filter(_may_link(percent))
            .select(F.col("class").alias("a"), F.col("class2").alias("b")).distinct().join(near, ["a", "b"], "left_anti"))
    more = _verified(docs, chosen, stored(rest, "pairs-rest"), width, percent)
    whole = components(links.unionAll(more))

    classes = members.join(whole, F.col("class") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class").alias("component"))
    least = classes.filter("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return classes.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
        .alias("component_id"))


def _verified(docs: DataFrame, chosen: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose sets are similar, by comparing the sets."""
    sketches = chosen.select("class", "sketch")
    pairs = (pairs.join(sketches.toDF("a", "left"), "a").join(sketches.toDF("b", "right"), "b")
             .select("a", "b", "left", "right").mapInArrow(_possible(percent), "a bigint, b bigint"))
    pairs = stored(pairs, "pairs-possible")
    asked = pairs.select(F.col("a").alias("class")).unionAll(pairs.select("b")).distinct()
    ids = asked.join(chosen.select("class", F.col("doc_id").alias("_id")), "class").select("_id")
    texts = docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")

    def sets_of(piece, sets):
        return pa.RecordBatch.from_arrays(
            [pa.array(map(_class_of, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
            ["class", "shingles"])

    sets = stored(_sets(texts, width, "class bigint, shingles binary", sets_of)
                  .filter("class IS NOT NULL").dropDuplicates(["class"]), "sets-compared")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = (pairs.join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("class").alias("b"), F.col("shingles").alias("right")), "b"))
    return stored(both.select("a", "b", "left", "right").mapInArrow(compare, "a bigint, b bigint"), "links-similar")


def _possible(percent: int):
    """Keeps the pairs whose sketches allow the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, CELLS).astype(np.int64)
                    for c in ("left", "right"))
            common = np.minimum(x, y).sum(axis=1)
            keep = 100 * common >= percent * (x.sum(axis=1) + y.sum(axis=1) - common)
            keep |= (np.maximum(x, y) == 255).any(axis=1)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run
