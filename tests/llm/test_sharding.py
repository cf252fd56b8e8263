import random
import zlib

import numpy as np

from tessera.llm import sharding
from tessera.llm.sharding import balanced_shards, shard_documents


def placed(df):
    return [r.asDict() for r in df.collect()]


def test_balance_slots_and_groups(spark, documents, folder_of):
    rng = random.Random(2)
    rows = [(i, f"{i} " + "word " * int(rng.paretovariate(1.1) * 5 % 800)) for i in range(1500)] + [(5000 + i, "a copy of one text") for i in range(60)]
    out = placed(balanced_shards(spark, folder_of(documents=documents(rows))))
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in out) == sorted(
        (i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in rows)
    size, count, tokens = np.zeros(16), np.zeros(16), np.zeros(16)
    for r in out:
        size[r["shard"]] += r["size"]
        count[r["shard"]] += 1
        tokens[r["shard"]] += r["tokens"]
    assert np.ptp(size) < 0.01 * size.mean()
    assert np.ptp(tokens) < 0.05 * tokens.mean()
    for s in range(16):
        assert sorted(r["slot"] for r in out if r["shard"] == s) == list(range(int(count[s])))
    assert len({r["shard"] for r in out if r["doc_id"] >= 5000}) == 1


def test_blocks_share_out_what_large_groups_leave(documents, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_GROUPS", 150)
    rng = random.Random(3)
    rows = [(i, f"text {i} " + "x" * rng.randint(1, 300)) for i in range(1200)] + [(2000, "y" * 15_000)]
    out = placed(shard_documents(documents(rows), shards=4))
    size = [sum(r["size"] for r in out if r["shard"] == s) for s in range(4)]
    assert max(size) - min(size) < 0.03 * sum(size) / 4


def test_group_larger_than_a_shard_is_cut(documents):
    rows = [(i, "the same text again") for i in range(3000)] + [(10_000 + i, f"other {i}") for i in range(1500)]
    out = placed(shard_documents(documents(rows), shards=8))
    size = [sum(r["size"] for r in out if r["shard"] == s) for s in range(8)]
    assert max(size) - min(size) < 0.05 * sum(size) / 8


def test_odd_rows(odd_documents, documents):
    out = placed(shard_documents(odd_documents))
    assert len(out) == odd_documents.count()
    assert {r["size"] for r in out if r["doc_id"] == 1} == {1}
    assert shard_documents(documents([])).count() == 0
