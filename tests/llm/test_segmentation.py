import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from tessera.llm.segmentation import SPACE, Lattice, decode_samples, document_segmentations, encode_samples, sample_segmentations


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def every_segmentation(lattice, unit):
    """Brute force: all cuts of a word with their share of the total weight."""
    ways = {}
    vocabulary = {text.decode().replace(" ", SPACE): i for i, text in enumerate(lattice.text) if lattice.length[i]}

    def cut(at, ids, weight):
        if at == len(unit):
            ways[tuple(ids)] = weight
        for end in range(at + 1, len(unit) + 1):
            if piece := vocabulary.get(unit[at:end]):
                cut(end, [*ids, piece], weight + lattice.weight[piece])

    cut(0, [], 0.0)
    total = np.logaddexp.reduce(list(ways.values()))
    return {ids: np.exp(w - total) for ids, w in ways.items()}


def test_samples_follow_the_distribution(model):
    lattice = Lattice(model)
    text = "the and"
    lattice.learn({SPACE + w for w in text.split()})
    first, second = (every_segmentation(lattice, SPACE + w) for w in text.split())
    exact = {a + b: p * q for a, p in first.items() for b, q in second.items()}
    runs = 4000
    drawn = [sample_segmentations(lattice, text, 2, seed) for seed in range(runs)]
    one = Counter(tuple(d[0][0]) for d in drawn)
    two = Counter(tuple(d[1][0]) for d in drawn)
    for ids, p in sorted(exact.items(), key=lambda x: -x[1])[:8]:
        assert abs(one[ids] / runs - p) < 4 * np.sqrt(p / runs) + 0.002
        after = sum(q * p / (1 - q) for other, q in exact.items() if other != ids)
        assert abs(two[ids] / runs - after) < 4 * np.sqrt(after / runs) + 0.002
    for (ids, log_p, value, _), (other, _, lower, _) in drawn[:200]:
        assert ids != other and value >= lower and np.isclose(np.exp(log_p), exact[tuple(ids)])


def test_all_segmentations_without_repeats(model):
    lattice = Lattice(model)
    lattice.learn({SPACE + "than"})
    exact = every_segmentation(lattice, SPACE + "than")
    found = sample_segmentations(lattice, "than", 1000, 1)
    assert Counter(tuple(f[0]) for f in found) == Counter(exact.keys())
    assert all(f[3] == 0.0 for f in found)


def test_round_trip(spark, documents, odd_documents, folder_of, model):
    docs = odd_documents.unionByName(documents([(60, " two  spaces\n\ttab \U0001F600 end "), (61, "a"), (62, " ")]))
    samples = document_segmentations(spark, folder_of(documents=docs)).checkpoint()
    texts = Counter((r.doc_id, r.text or "") for r in docs.collect())
    decoded = decode_samples(samples, model).where("sample = 0").collect()
    assert Counter((r.doc_id, r.text) for r in decoded) == texts
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    assert all(processor.decode(r.ids) == r.text for r in samples.join(decode_samples(samples, model), ["doc_id", "sample"])
               .where("doc_id in (5, 7, 60)").collect())
    again = encode_samples(docs.repartition(3), model)
    assert sorted(map(str, again.collect())) == sorted(map(str, samples.collect()))
    assert encode_samples(documents([]), model).count() == 0
