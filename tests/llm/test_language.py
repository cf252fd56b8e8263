import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.language import _plain, build_parser, document_languages, identify_languages, learn_languages, phrase_counts

WORDS = {"en": "the of and water house with river stone", "de": "der und nicht wasser haus mit fluss stein",
         "fr": "le et été eau maison avec rivière pierre"}


def sentence(lang, rng, n=60):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n)).capitalize() + "."


def plain_phrases(text, samples):
    """Greedy longest matches, found by substring search."""
    count, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and any(text[at:end + 1] in s for s in samples):
            end += 1
        count, at = count + 1, end
    return count


def test_phrases_equal_substring_search():
    rng = random.Random(10)
    samples = {lang: [sentence(lang, rng, 30), sentence(lang, rng, 5)] for lang in WORDS}
    texts = [sentence(lang, rng) for lang in WORDS] + ["", "xyz", "1 2 3", "Été — the; qqq"]
    counts = phrase_counts(build_parser(samples), [_plain(t) for t in texts])
    for t, row in zip(texts, counts, strict=True):
        assert row.tolist() == [plain_phrases(_plain(t).tobytes(), [_plain(s).tobytes() for s in samples[x]]) for x in sorted(samples)]


def test_held_out_accuracy(spark, documents, folder_of, odd_documents):
    rng = random.Random(11)
    docs = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    for n, lang in enumerate(WORDS):
        docs = docs.unionByName(documents([(1000 * n + 100 + i, sentence(lang, rng)) for i in range(90)], lang))
    out = document_languages(spark, folder_of(documents=docs)).collect()
    assert len(out) == docs.count()
    truth = {r.doc_id: r.lang for r in docs.collect()}
    tested = [r for r in out if r.held_out and truth[r.doc_id]]
    assert len(tested) > 50 and np.mean([r.lang_pred == truth[r.doc_id] for r in tested]) > 0.98
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in out)
    assert all(0 <= r.score <= 1 for r in out)
    assert {r.lang_pred for r in out if r.doc_id in (1, 2, 3, 8)} == {"und"}


def test_nothing_learned(documents):
    docs = documents([(1, "some text")], None)
    assert identify_languages(docs.withColumn("score", F.lit("x")), learn_languages(docs)).first().lang_pred == "und"
