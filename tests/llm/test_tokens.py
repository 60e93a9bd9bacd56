"""Tokens: equal to the tokenizer libraries, packed without gaps, and exact after a round trip."""

from __future__ import annotations

import os
import random
import sys

import numpy as np
import pyarrow as pa
import pytest

from roadlens.llm import byte_bpe, id_coder, id_files, packing
from roadlens.llm.store import fresh_path
from roadlens.llm.tokens import part_encoder, tokenizer_file

FOLDER = os.environ["TOKENIZER_DIR"]
END = 2


def library_ids(name: str, texts: list) -> list[list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_joined_for_encoding_keep_their_ids(name):
    rng = random.Random(3)
    # Made-up texts of characters on which tokenizers split, join or change a word.
    letters = [*"abXY's \t\n.,!#-_é\u0301İßﬁ漢字😀١\u00a0\u0085\x1c\x00", " ", " ", "'ll", "<|endoftext|>", "</w>"]
    texts = ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(3000)]
    ids, bounds = part_encoder(tokenizer_file(os.path.join(FOLDER, name))).encode([*texts, None])
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == library_ids(name, [*texts, None])


def test_byte_bpe_equals_tiktoken_and_decodes(odd_docs, no_docs, odd_rows):
    import tiktoken

    ranks = tokenizer_file(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    texts = odd_docs.withColumn("copy", odd_docs["text"])
    rows = byte_bpe.decode(byte_bpe.encode(texts, ranks), ranks).collect()
    assert len(rows) == len(odd_rows)
    for row in rows:
        assert bytes(row.decoded).decode() == (row["copy"] or "")
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row["copy"] or "")
    assert byte_bpe.decode(byte_bpe.encode(no_docs, ranks), ranks).count() == 0


def test_long_texts_beside_wide_columns_decode(spark):
    ranks = tokenizer_file(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))
    # Made-up texts, more than a block in one partition, in Arrow batches that end by their size.
    docs = spark.range(0, 3000, 1, 1).selectExpr("repeat(concat('w', id, ' '), 4000) AS text", "repeat('n', 9000) AS note")
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(limit)
    spark.conf.set(limit, str(3 << 20))
    try:
        rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
        got = sorted(r.d for r in rows.selectExpr("sha2(decoded, 256) AS d").collect())
        assert got == sorted(r.d for r in docs.selectExpr("sha2(CAST(text AS binary), 256) AS d").collect())
    finally:
        spark.conf.set(limit, before)


def test_blocks_do_not_hold_their_texts():
    # Made-up texts of 8 MB, in one buffer with their ids as Spark hands them over.
    made = pa.record_batch({"doc_id": pa.array(range(80)), "text": pa.array(["word " * 20_000] * 80)})
    data = made.serialize().to_pybytes()
    batch, block = pa.ipc.read_record_batch(pa.py_buffer(data), made.schema), byte_bpe.Block(["doc_id"])
    held = sys.getrefcount(data)
    block.add(batch)
    del batch
    assert sys.getrefcount(data) < held
    (rows, words, ends), = block.texts()
    assert rows.to_pydict() == {"doc_id": list(range(80))}
    assert len(words) == ends[-1] == 80 * 20_001


def test_packed_runs_rebuild_every_document(odd_docs, no_docs, odd_rows):
    tokenizer = tokenizer_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    runs = packing.pack(odd_docs.select("doc_id", "text", "n_chars"), tokenizer, END, size=512).toPandas()
    lengths = runs.groupby("sequence_id")["length"].sum()
    assert all(n <= 512 and n & (n - 1) == 0 for n in lengths)
    ordered = runs.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"] == ordered["offset"]).all()
    want = {row[0]: ids + [END] for row, ids in zip(odd_rows, library_ids("word_bpe_49k.json", [r[1] for r in odd_rows]))}
    for doc_id in (2, 3, 4, 5, 7, 8, 9, 10):
        own = runs[runs.doc_id == doc_id].sort_values("start")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == want[doc_id]
    assert packing.pack(no_docs, tokenizer, END).count() == 0


@pytest.mark.parametrize("count", [0, 1, 64, 65, 4097, 9000])
def test_coded_ids_come_back(count, monkeypatch):
    monkeypatch.setattr(id_coder, "BLOCK_IDS", 5000)
    rng = np.random.default_rng(count)
    for ids in (rng.integers(0, 1 << 32, count), np.zeros(count, int), rng.zipf(1.3, count) % 50257, np.arange(count) % 7,
                np.where(rng.random(count) < 0.001, 65535, 3)):
        blocks, sums = id_coder.encode_blocks(ids.astype(np.uint32))
        assert id_coder.decode_blocks(blocks, sums, count).tolist() == ids.tolist()


def test_predictable_ids_get_small_and_damage_is_noticed():
    ids = (np.arange(4096) % 50).astype(np.uint32)
    blocks, sums = id_coder.encode_blocks(ids)
    assert len(blocks[0]) < 2000
    with pytest.raises(ValueError, match="damaged"):
        id_coder.decode_blocks([blocks[0][:400] + b"\xff\xff" + blocks[0][402:]], sums, 4096)
    with pytest.raises(ValueError, match="damaged"):
        id_coder.decode_blocks([blocks[0][:-2]], sums, 4096)


def test_ids_that_depend_on_those_before_need_few_bits():
    import zstandard

    # Made-up ids: each is drawn, unevenly, from 20 successors of the one before.
    rng = np.random.default_rng(1)
    successors, picks = rng.integers(0, 2000, (2000, 20)), np.minimum(rng.geometric(0.3, 200_000), 20) - 1
    ids = np.zeros(len(picks), np.uint32)
    for i in range(1, len(ids)):
        ids[i] = successors[ids[i - 1], picks[i]]
    blocks, _ = id_coder.encode_blocks(ids)
    shares = np.bincount(ids)[np.unique(ids)] / len(ids)
    by_frequency = -(shares * np.log2(shares)).sum() * len(ids) / 8
    plain = len(zstandard.compress(ids.astype("<u2").tobytes(), 19))
    assert sum(map(len, blocks)) < 0.85 * min(by_frequency, plain)


def test_id_files_are_ordered_and_exact(spark, odd_docs, no_docs, odd_rows):
    tokenizer = tokenizer_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    path = fresh_path(spark, "test-ids")
    id_files.write_ids(odd_docs, tokenizer, END, path)
    rows = sorted(id_files.read_ids(spark, path).collect(), key=lambda r: r.start)
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in rows]
    assert [r.doc_id for r in rows] == sorted((r[0] for r in odd_rows), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in rows] == [sum(map(len, ids[:i])) for i in range(len(ids))]
    assert sorted(ids) == sorted(i + [END] for i in library_ids("byte_bpe_50k.json", [r[1] for r in odd_rows]))
    empty = fresh_path(spark, "test-ids")
    id_files.write_ids(no_docs, tokenizer, END, empty)
    assert id_files.read_ids(spark, empty).count() == 0
