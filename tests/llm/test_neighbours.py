import numpy as np

from lakeshore.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(rows, query_id, k):
    vectors = {i: np.array(v, dtype=float) for i, v in rows}
    q = vectors.pop(query_id)
    score = {i: float(v @ q / np.linalg.norm(v) / np.linalg.norm(q)) for i, v in vectors.items()}
    return sorted(score.items(), key=lambda x: (-x[1], x[0]))[:k]


def test_most_of_the_nearest_are_found(spark):
    values = np.random.default_rng(3).standard_normal((1500, 24)).astype("f4")
    values[700] = values[10] * 4
    values[:, 0] += 1
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    found = nearest(table, table.where("vec_id % 25 = 0"), 5).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for i in range(0, 1500, 25):
        want = brute(rows, i, 5)
        assert len(got[i]) == 5 and got[i] == sorted(got[i], key=lambda x: (-x[1], x[0]))
        hits += len({v for v, _ in want} & {v for v, _ in got[i]})
        exact = dict(brute(rows, i, 1500))
        assert all(abs(exact[v] - s) < 1e-12 for v, s in got[i])
    assert hits / 300 >= 0.9


def test_odd_vectors_ties_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [inf, 1.0]),
            (5, [None, 1.0]), (6, []), (7, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), (9, [0.0, 1.0]),
            (8, [0.0, 1.0]), (8, [0.0, 1.0]), (10, [1e30, 1e30])]
    table = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    found = nearest(table, table.where("vec_id in (0, 1, 2, 7)"), 5).collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in sorted(found, key=lambda r: r["rank"])] == [
        (0, 1, 10), (0, 2, 8), (0, 3, 9)]
    assert nearest(table.limit(0), table.limit(0)).count() == 0


def test_many_equal_vectors(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0], "") for i in range(300)]
                                  + [(300, [2.0, 1.0], "")], SCHEMA)
    found = nearest(table, table.where("vec_id in (2, 250, 300)"), 5).collect()
    got = {q: [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q]
           for q in (2, 250, 300)}
    assert got == {2: [0, 1, 3, 4, 5], 250: [0, 1, 2, 3, 4], 300: [0, 1, 2, 3, 4]}
