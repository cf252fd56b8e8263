import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tessera.llm.simhash import document_components, fingerprint, link_buckets, near_duplicates, near_lanes, near_links


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius):
    """Brute force: smallest index reachable over links."""
    label = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and label[i] != label[j]:
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    return label


def noisy_prints(n, rng):
    centres = [rng.getrandbits(64) for _ in range(n // 6)]
    return list(dict.fromkeys(c ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 2))) & (1 << 64) - 1
                              for c in (rng.choice(centres) for _ in range(n))))


def test_fingerprint_is_the_plain_one():
    rng = random.Random(4)
    texts = ["", " \n", "One", "one TWO", "é É a", "a b c"] + [" ".join(rng.choice("abcdefgh") for _ in range(n)) for n in (4, 50, 3000)]
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_bit_sliced_distances():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 1 << 63, 128, dtype=np.uint64)
    b = a.copy()
    for i in range(128):
        for bit in rng.choice(64, i % 7, replace=False):
            b[i] ^= np.uint64(1) << np.uint64(bit)

    def planes(x):
        bits = np.unpackbits(x.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).T
        return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view(np.uint64)

    for radius in range(6):
        near = np.unpackbits(near_lanes(planes(a), planes(b), radius).view(np.uint8), bitorder="little").astype(bool)
        assert near.tolist() == [i % 7 <= radius for i in range(128)]


def test_buckets_are_linked_completely():
    rng = random.Random(6)
    prints = noisy_prints(300, rng)
    bucket = np.sort(np.array([rng.randrange(5) for _ in prints]))
    parent = link_buckets(bucket, np.array(prints, dtype=np.uint64), 2)
    for b in range(5):
        own = np.flatnonzero(bucket == b)
        assert (parent[own] - own[0]).tolist() == components([prints[i] for i in own], 2)


def test_links_with_crowded_buckets(spark):
    rng = random.Random(7)
    # many fingerprints that agree in the high half, so that buckets pass the limit and are dealt again
    prints = noisy_prints(250, rng) + [0xABCDEF0100000000 | rng.getrandbits(9) << 7 for _ in range(200)]
    prints = list(dict.fromkeys(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(signed)], "doc_id long, print long")
    assert near_links(rows.select("print"), 2, bucket_limit=20).count() < 12 * 6 * len(prints)
    out = {r.doc_id: r.component_id for r in near_duplicates(rows).collect()}
    assert [out[i] for i in range(len(prints))] == components(prints, 2)


def test_documents(spark, documents, odd_documents, folder_of):
    rng = random.Random(8)
    base = [" ".join(rng.choice(["red", "green", "blue", "one", "two", "six", "sky", "sea"]) for _ in range(400)) for _ in range(6)]
    rows = [(100 + i, t) for i, t in enumerate(base + base + [t.upper() for t in base] + [t + " end" for t in base])]
    docs = documents(rows).unionByName(odd_documents)
    out = document_components(spark, folder_of(documents=docs)).collect()
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    prints = [plain_fingerprint(t) for _, t in texts]
    label = components(prints, 2)
    smallest = {c: min((i for (i, _), x in zip(texts, label) if x == c and i is not None), default=None) for c in label}
    expected = sorted(((i, f"{p:016x}", smallest[c]) for (i, _), p, c in zip(texts, prints, label)), key=str)
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in out), key=str) == expected


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, print long").withColumn("component", F.lit(1))).count() == 0
