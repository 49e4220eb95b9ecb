"""Binary shards of token ids: coding round trips, and files that hold every document in order."""

import os
import random

import numpy as np
import pytest
from pyarrow import fs

from stockroom.llm import bpe, encoding, token_shards

SCHEMA = "doc_id long, text string, ids string, start string"  # also columns with names that the operator uses


@pytest.mark.parametrize("count", [0, 1, 2, 59, 60, 61, 5000])
def test_words_give_back_all_ids(count):
    rng = np.random.default_rng(count)
    for top in (1, 2, 300, 49_408, 1 << 32):
        ids = rng.integers(0, top, count).astype(np.uint64)
        words, escapes, taken = token_shards.pack_words(ids)
        assert taken == count and not len(escapes)
        assert (token_shards.unpack_words(words, escapes)[:count] == ids).all()
    wide = (rng.integers(0, 1 << 63, count, dtype=np.uint64) * 2 + 1) >> rng.integers(0, 64, count).astype(np.uint64)
    words, escapes, _ = token_shards.pack_words(wide)
    assert len(escapes) >= (wide >= 1 << 60).sum()
    assert (token_shards.unpack_words(words, escapes)[:count] == wide).all()


def test_small_ids_share_words():
    assert len(token_shards.pack_words(np.ones(600, np.uint64))[0]) == 10
    assert len(token_shards.pack_words(np.full(600, 40_000, np.uint64))[0]) == 200


def test_a_shard_is_read_from_any_position(tmp_path, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(token_shards, "PACK_IDS", 500)
    monkeypatch.setattr(token_shards, "BLOCK_WORDS", 16)
    rng = np.random.default_rng(5)
    parts = [rng.integers(0, rng.choice([2, 50_000, 1 << 62]), rng.integers(0, 400)).astype(np.uint64) for _ in range(40)]
    system, path = fs.LocalFileSystem(), str(tmp_path / "shard")
    with system.open_output_stream(path) as file:
        writer = token_shards.ShardWriter(file)
        for part in parts:
            writer.add(part)
        assert writer.close(pa.table({"tokens": [len(p) for p in parts]})) == sum(map(len, parts))
    everything = np.concatenate(parts)
    with system.open_input_file(path) as file:
        reader = token_shards.ShardReader(file)
        for _ in range(200):
            start = int(rng.integers(0, len(everything)))
            count = int(rng.integers(0, min(300, len(everything) - start) + 1))
            assert (reader.read(start, count) == everything[start : start + count]).all()


def test_reading_a_shard_keeps_no_ids_in_memory(tmp_path, monkeypatch):
    import tracemalloc

    import pyarrow as pa

    monkeypatch.setattr(token_shards, "PACK_IDS", 20_000)
    ids, system, path = np.arange(1_000_000, dtype=np.uint64) % 50_000, fs.LocalFileSystem(), str(tmp_path / "shard")
    with system.open_output_stream(path) as file:
        writer = token_shards.ShardWriter(file)
        writer.add(ids)
        writer.close(pa.table({"doc_id": range(1000), "tokens": [1000] * 1000}))
    with system.open_input_file(path) as file:
        shard, at = token_shards.ShardReader(file), 0
        tracemalloc.start()
        try:
            for batch in token_shards.shard_documents(shard, 7):
                for start, found in zip(batch["start"].to_pylist(), batch["ids"].to_pylist()):
                    assert start == 7 + at and found == ids[at : at + 1000].astype("<u4").tobytes()
                    at += 1000
            del batch, found
            kept, _ = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
    assert at == len(ids) and kept < 500_000


def test_word_by_word_encoding_equals_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = bpe.default_tokenizer()
    library = Tokenizer.from_file(path)
    parts = ["the", "Ing", " ", "é", "é", "J̌", "İ", "Σ", "ΣΑΣ ", "<|endoftext|>", "<|startoftext|>", "12", "'ll", "'LL", "!!", "日本",
             "\x1c", "\xa0", "aaaa", "worthless", "\n", "²", "Ⅷ", "_", "≠", "한", "ᄒ", "ᅡ", "\x00", "​", "<|", "|>", "ß", "　"]
    draw = random.Random(1)
    texts = [None, "", "ab" * 20_000, *["".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(3000)]]
    encoder = encoding.TextEncoder(open(path, "rb").read(), remembered=500)
    for _ in range(2):  # the second time from memory
        for text, ids in zip(texts, encoder.encode(texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_a_repeated_word_is_looked_up_once_for_a_group_of_texts():
    class Counted(dict):
        lookups = 0

        def get(self, *key):
            self.lookups += 1
            return super().get(*key)

        def __getitem__(self, key):
            self.lookups += 1
            return super().__getitem__(key)

    encoder = encoding.TextEncoder(open(bpe.default_tokenizer(), "rb").read())
    encoder.known = Counted()
    first, second = encoder.encode(["river stone, " * 500, "stone, river " * 500])
    assert first != second and len(first) == len(second)
    assert encoder.known.lookups < 20


def test_shards_hold_every_document_in_order(spark, tmp_path):
    draw = random.Random(3)
    words = "river stone cloud paper green seven light".split()
    texts = [None, "", "seven " * 3000, *[" ".join(draw.choices(words, k=draw.randint(0, 40))) for _ in range(200)]]
    ids = [None, *draw.sample(range(-500, 5000), len(texts) - 1)]
    ids[7] = ids[8] = ids[9]  # one id three times
    frame = spark.createDataFrame([(i, t, "x", None) for i, t in zip(ids, texts)], SCHEMA).repartition(5)
    folder, path = str(tmp_path / "shards"), bpe.default_tokenizer()
    shards = token_shards.write_shards(frame, folder, path)
    assert {r["shard"] for r in shards.collect()} == set(os.listdir(folder))
    rows = sorted(token_shards.read_shards(shards, folder).collect(), key=lambda r: r["start"])
    order = [r["doc_id"] for r in rows]
    assert order == sorted(ids, key=lambda i: (i is not None, i or 0))
    encoder, at = bpe.WordEncoder(open(path, "rb").read()), 0
    found = []
    for row in rows:
        assert row["start"] == at
        at += len(row["ids"]) // 4
        found.append((row["doc_id"], bytes(row["ids"])))
    expected = [(i, encoder.encode(t) + (1).to_bytes(4, "little")) for i, t in zip(ids, texts)]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    none = token_shards.write_shards(frame.limit(0), str(tmp_path / "none"), path)
    assert token_shards.read_shards(none, str(tmp_path / "none")).count() == 0
