import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.packing import WordTokenizer, pack_documents, pack_lengths, packed_documents


def unpacked(placements):
    sequences = defaultdict(list)
    seen = Counter()
    for length, begin, end, first, count, offset in placements:
        assert seen[length] == begin
        seen[length] = end
        for k in range(end - begin):
            sequences[first + k % count].append((offset + k // count * length, length))
    return sequences, seen


def fewest(lengths, capacity):
    """Brute force over all ways to pack a few pieces."""
    best = len(lengths)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(lengths):
            best = len(bins)
            return
        for room in set(bins):
            if room >= lengths[i]:
                rest = list(bins)
                rest.remove(room)
                place(i + 1, [*rest, room - lengths[i]])
        place(i + 1, [*bins, capacity - lengths[i]])

    place(0, [])
    return best


def best_fit(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - n)
    return len(rooms)


def test_packings_are_whole_and_short():
    excess = 0
    for seed in range(400):
        rng = random.Random(seed)
        capacity = rng.choice([10, 20, 100])
        few = seed % 4 > 0
        lengths = [rng.randint(1, capacity) if seed % 2 else min(capacity, int(rng.paretovariate(1) * capacity / 6) + 1)
                   for _ in range(rng.randint(1, 8) if few else 500)]
        placements, total = pack_lengths(Counter(lengths), capacity)
        sequences, seen = unpacked(placements)
        assert seen == Counter(lengths) and sorted(sequences) == list(range(total))
        for own in sequences.values():
            at = 0
            for offset, length in sorted(own):
                assert offset == at
                at += length
            assert at <= capacity
        if few:
            excess += total - fewest(sorted(lengths, reverse=True), capacity)
        else:
            assert total <= best_fit(lengths, capacity) + 1
    assert excess <= 3


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_tokenizer_equals_the_tokenizer(vocabulary):
    texts = ["", " ", "The cat, the dog. THE END...", "á b ́x \x1c y\x85z\xa0q", "don't WE'LL ΑΣ <|endoftext|> <|ENDOFTEXT|> x",
             " \t\r\n", "漢字か゚ ½ ﬁ k", "É,É. e.g. a.,b ,. x" * 30, "z" * 500]
    plain = Tokenizer.from_file(vocabulary)
    texts += ["M. İ. Kaya, İ, ve İ!", "Aİ. bİ: ẞ. ŉ,"]
    words = WordTokenizer(vocabulary)
    for _ in range(2):
        assert [i.tolist() for i in words.encode(texts)] == [[*plain.encode(t, add_special_tokens=False).ids, 0] for t in texts]


def test_documents(spark, documents, odd_documents, folder_of, vocabulary):
    rng = random.Random(9)
    docs = documents([(100 + i, "some words of text " * rng.randint(0, 700)) for i in range(120)]).unionByName(odd_documents)
    rows = packed_documents(spark, folder_of(documents=docs)).collect()
    plain = Tokenizer.from_file(vocabulary)
    expected = Counter()
    for r in docs.collect():
        ids = np.array([*plain.encode(r.text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start:start + 2048]
            expected[r.doc_id, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= -(-sum(r.length for r in rows) // 2048) + 1


def test_ids_on_request_and_empty_table(documents, vocabulary):
    row = pack_documents(documents([(1, "a cat")]), vocabulary, with_ids=True).first()
    assert zlib.crc32(np.array(row.ids, dtype="<u4").tobytes()) == row.ids_crc32
    assert pack_documents(documents([]), vocabulary).count() == 0
