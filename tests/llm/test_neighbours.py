import numpy as np

from creatorlens.llm import jobs, neighbours


def best(vectors, query, k):
    """Nearest by comparing with everything."""
    q = np.array(vectors[query], float)
    score = {i: float(q @ v / np.linalg.norm(q) / np.linalg.norm(v)) for i, v in
             ((i, np.array(v, float)) for i, v in vectors.items() if i != query)}
    return sorted(score.items(), key=lambda x: (-x[1], x[0]))[:k]


def test_recall_against_brute_force(spark, small):
    vectors = {r.vec_id: r.embedding for r in jobs.table(spark, small, "embeddings").collect()}
    found = {}
    for r in jobs.nearest_vectors(spark, small).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == sorted(i for i in vectors if i % 50 == 0)
    hits = 0
    for query, near in found.items():
        want = best(vectors, query, 5)
        hits += len({i for i, _ in want} & {i for i, _ in near})
        assert len(near) == 5 and near == sorted(near, key=lambda x: (-x[1], x[0]))
        exact = dict(best(vectors, query, len(vectors)))
        assert all(abs(exact[i] - s) < 1e-12 for i, s in near)
    assert hits >= 0.9 * 5 * len(found)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [3.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [1.0, None]),
            (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, [-1.0, 0.0]), (9, [1e-200, 1e-200]), (10, [1.0, 2.0, 3.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = [(r.query_id, r.rank, r.vec_id) for r in neighbours.nearest(table, table.where("vec_id in (0, 3, 4)"), 5)
             .orderBy("query_id", "rank").collect()]
    assert found == [(0, 1, 1), (0, 2, 2), (0, 3, 9), (0, 4, 8)]
    assert neighbours.nearest(table, table.limit(0)).count() == 0
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0
