import numpy as np
from pyspark.sql import functions as F

from tessera.llm.exact_search import exact_neighbours, nearest_exact, segment_statistics

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, every, k):
    vectors = {i: np.floor(256 * np.array(v, dtype=np.float32).astype(float)).astype(int) for i, v in rows}
    out = []
    for q in vectors:
        if q % every == 0:
            scores = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
            out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_bounds_hold():
    rng = np.random.default_rng(14)
    a, b = rng.normal(size=(50, 21)), rng.normal(size=(60, 21)) + 1
    for segments in (1, 4, 16, 64):
        assert (segment_statistics(a, segments) @ segment_statistics(b, segments).T >= a @ b.T - 1e-9).all()


def test_equals_brute_force(spark, folder_of):
    rng = np.random.default_rng(15)
    rows = [(i, (rng.normal(size=12) + i % 3).tolist()) for i in range(900)]
    rows += [(i, rows[100][1]) for i in range(1000, 1100)] + [(2000, [0.0] * 12), (2050, [1.0, 2.0]), (2051, [3.0, 1.0])]
    odd = [(3000, None), (3050, [float("nan")] * 12), (3051, [None] + [1.0] * 11), (3100, [float("inf")] + [0.0] * 11), (None, [1.0] * 12), (3150, [])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + rows[:40] + odd], SCHEMA).repartition(5)
    out = exact_neighbours(spark, folder_of(embeddings=table))
    assert sorted(map(tuple, out.collect())) == brute(rows, 50, 5)


def test_few_rows(spark, folder_of):
    for rows in ([], [(50, [1.0])], [(50, [1.0]), (51, [-2.0])]):
        table = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
        assert sorted(map(tuple, exact_neighbours(spark, folder_of(embeddings=table)).collect())) == brute(rows, 50, 5)


def test_large_scores_are_exact(spark, folder_of):
    rng = np.random.default_rng(17)
    rows = [(i, (300_000 + rng.integers(0, 9, size=40) / 256).tolist()) for i in range(300)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, label int")
    whole = {i: [int(256 * x // 1) for x in v] for i, v in rows}
    expected = []
    for q in range(0, 300, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, exact_neighbours(spark, folder_of(embeddings=table)).collect())) == sorted(expected)


def test_queries_are_not_broadcast(spark):
    vectors = spark.range(300).selectExpr("id AS vec_id", "array(sin(id), cos(id), 1.0D) AS vector")
    found = nearest_exact(vectors, F.col("vec_id") % 20 == 0)
    assert len(found.collect()) == 15 * 5
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
