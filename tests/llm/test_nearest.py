"""Neighbours against a search of all vectors."""

import numpy as np

from kerbside.llm.nearest import BLOCK, _cells, nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def plain(rows, query, count=10):
    own = np.asarray(query[1], float)
    usable = [(i, np.asarray(v, float)) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    return sorted((float(np.sqrt(((v - own) ** 2).sum())), i) for i, v in usable if i != query[0])[:count]


def test_most_true_neighbours_are_found_at_exact_distances(spark):
    rng = np.random.Generator(np.random.PCG64(2))
    centres = rng.standard_normal((30, 32))
    values = (centres[rng.integers(0, 30, 3000)] + 0.6 * rng.standard_normal((3000, 32))).astype("f4")
    values[500:540] = values[0]  # a group of copies around a query
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)]
    rows[7], rows[8], rows[9] = (7, None, "x"), (8, [None] * 32, "x"), (9, [float("nan")] * 32, "x")
    rows[10], rows[11] = (10, [0.0] * 32, "x"), (11, [float("inf")] + [1.0] * 31, "x")
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for row in nearest(vectors, vectors.where("vec_id % 100 = 0 or vec_id in (7, 8, 9, 10, 11)")).collect():
        found.setdefault(row.query_id, {})[row["rank"]] = (row.score, row.vec_id)
    assert sorted(found) == list(range(0, 3000, 100))
    hits = 0
    for query, ranked in found.items():
        expected = plain(rows, rows[query])
        got = [ranked[k] for k in range(1, 11)]
        assert got == sorted(got)
        hits += len({i for _, i in expected} & {i for _, i in got})
    assert hits >= 0.9 * 10 * len(found)
    assert [i for _, i in (found[0][k] for k in range(1, 11))] == list(range(500, 510))


def test_lists_of_outliers_do_not_leave_a_query_short(spark):
    """A crowd far away shares one list; the lists nearest to the query hold one vector each."""
    rng = np.random.Generator(np.random.PCG64(5))
    values = np.concatenate([rng.standard_normal((12, 4)) * 50, 1000 + rng.standard_normal((400, 4))])
    vectors = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(values)], SCHEMA)
    found = nearest(vectors, vectors.where("vec_id = 0"), neighbours=30).collect()
    assert sorted(row["rank"] for row in found) == list(range(1, 31))


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [0.0, 1.0], ""), (2, [1.0, 0.0], "")], SCHEMA)
    found = nearest(few, few.where("vec_id = 0")).collect()
    assert sorted((row["rank"], row.vec_id, round(row.score, 6)) for row in found) == [(1, 2, 0.0), (2, 1, 1.414214)]
    none = spark.createDataFrame([], SCHEMA)
    assert nearest(none, none).collect() == []


def test_split_lists_and_groups_of_queries_change_nothing(spark, monkeypatch):
    rng = np.random.Generator(np.random.PCG64(7))
    values = np.concatenate([rng.standard_normal((300, 6)), 0.01 * rng.standard_normal((300, 6))])
    rows = [(i, v.tolist(), "") for i, v in enumerate(values)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    asked = vectors.where("vec_id % 50 = 0")
    monkeypatch.setattr("kerbside.llm.nearest.BLOCK", 16)
    monkeypatch.setattr("kerbside.llm.nearest.QUERIES", 5)
    found = nearest(vectors, asked, neighbours=5, probed=1.0).collect()
    got = sorted((row.query_id, row["rank"], row.vec_id) for row in found)
    assert got == [(q, k, i) for q in range(0, 600, 50) for k, (_, i) in enumerate(plain(rows, rows[q], 5), 1)]


def test_small_lists_share_blocks_and_large_ones_have_their_own():
    held = np.array([0, BLOCK // 2, BLOCK // 2, 1, 3 * BLOCK + 1, 5])
    first, blocks = _cells(held)
    assert blocks.tolist() == [1, 1, 1, 1, 4, 1]
    assert first[1] == first[2] != first[3] and first[5] == first[4] + 4
