from collections import Counter

import corpus_pipeline


def test_every_stage_takes_effect(spark, documents, odd_documents, folder_of):
    # the credential is made up for this test
    own = [(100 + i, f"Site header\nthe river house number {i} stands by water {'and stone ' * (i + 3)}{i * 7}") for i in range(30)]
    rows = [*own, (200, own[5][1]), (201, "only here token=abcdef123456 is a secret in the text")]
    docs = documents(rows).unionByName(odd_documents)
    kept = docs
    results = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns
        results[name] = {r.doc_id: r for r in kept.collect()}
    assert {1, 2, 3, 8}.isdisjoint(results["language identification"]) and {4, 5, 7, 100} <= set(results["language identification"])
    assert "header" not in results["line dedup"][100].text and len(results["line dedup"]) == len(results["language identification"])
    ids = results["near-dedup"]
    assert 5 in ids and 6 not in ids and 105 in ids and 200 not in ids
    text = results["secret masking"][201]
    assert text.text == "only here [secret] is a secret in the text" and text.n_chars == len(text.text)
    packed = Counter(r.doc_id for r in corpus_pipeline.run(spark, folder_of(documents=docs)).collect())
    assert set(packed) == set(results["secret masking"])


def test_empty_table(spark, documents):
    docs = documents([])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0


def test_unlabelled_documents_stay(spark, documents):
    rows = [(i, f"the river house number {i} stands by the water") for i in range(20)]
    unlabelled, named = documents(rows, lang=None), documents(rows, lang="und")
    name, keep = corpus_pipeline.STAGES[0]
    for docs in (unlabelled, named, unlabelled.unionByName(documents([(50, "ein Haus am Fluss")], lang="de"))):
        assert keep(spark, docs.unionByName(documents([(99, "12 34")])), "").count() == docs.count()
