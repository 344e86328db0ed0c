"""Top-k search against all inner products."""

from __future__ import annotations

import math

import numpy as np

from larder.llm import nearest
from larder.llm.nearest import nearest_vectors, search_block


def expected(rows: list[tuple], k: int) -> list[tuple]:
    sound = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in sound if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(sound[q], v)), i) for i, v in sound.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_same_as_all_products(spark):
    r = np.random.RandomState(3)
    rows = [(i, [float(np.float32(x)) for x in r.randn(16) * 0.2]) for i in range(700)]
    rows += [(700 + i, rows[50][1]) for i in range(20)]
    rows += [(800, None), (850, [None] * 16), (801, [math.nan] + [0.0] * 15), (802, [math.inf] * 16), (900, [0.0] * 16), (803, [])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
    assert sorted(map(tuple, got.collect())) == expected(rows, 5)
    repeated = vectors.union(vectors.where("vec_id % 7 = 0 or vec_id = 50"))
    assert sorted(map(tuple, nearest_vectors(repeated, repeated.where("vec_id % 50 = 0")).collect())) == expected(rows, 5)
    few = vectors.where("vec_id < 3")
    assert sorted(map(tuple, nearest_vectors(few, few.where("vec_id % 50 = 0")).collect())) == expected(rows[:3], 5)
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_all_vectors_of_an_id_take_part(spark):
    r = np.random.RandomState(5)
    rows = [(int(i), [int(x) for x in r.randint(-90, 90, 8)]) for i in r.randint(0, 60, 900)]
    vectors = spark.createDataFrame([(i, [x / 256 for x in v]) for i, v in rows], "vec_id bigint, embedding array<double>")
    best = {}
    for q, v in rows:
        for i, w in rows if q % 50 == 0 else ():
            if i != q:
                best[q, i] = max(best.get((q, i), -math.inf), sum(a * b for a, b in zip(v, w)))
    wanted = []
    for query in (0, 50):
        top = sorted((-s, i) for (q, i), s in best.items() if q == query)[:5]
        wanted += [(query, rank, i, -s) for rank, (s, i) in enumerate(top, 1)]
    assert sorted(map(tuple, nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).collect())) == wanted


def test_block_stops_only_on_proof():
    r = np.random.RandomState(4)
    vectors = np.rint(r.standard_t(2, (500, 24)) * 9)
    query, ids, score = search_block(np.arange(500), vectors, np.arange(40), vectors[:40], 5)
    all_scores = vectors[:40] @ vectors.T
    np.fill_diagonal(all_scores, -np.inf)
    for q in range(40):
        top = np.lexsort((np.arange(500), -all_scores[q]))[:5]
        assert list(ids[query == q]) == list(top) and list(score[query == q]) == list(all_scores[q][top])


def test_large_components_and_vectors_of_several_lengths(spark):
    rows = [(i, [2e4 * i + 1 / 256, -1e4 * i, 3.0][: 1 + i % 3]) for i in range(120)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    assert sorted(map(tuple, nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).collect())) == expected(rows, 5)
    beyond = spark.createDataFrame([(0, [1e300]), (1, [1e300]), (2, [-1e300])], "vec_id bigint, embedding array<double>")
    assert nearest_vectors(beyond, beyond.where("vec_id = 0")).first()["score"] == 2**63 - 1


def test_reading_stops_early_where_it_can_and_costs_little_elsewhere(monkeypatch):
    read = []

    def counted(vectors):
        for segment in segments(vectors):
            read.append(segment[1].size)
            yield segment

    segments = nearest._impact_segments
    monkeypatch.setattr(nearest, "_impact_segments", counted)
    r = np.random.RandomState(6)
    # Few large components each, so the first postings tell most vectors apart.
    skewed = np.where(r.rand(2000, 32) < 0.08, r.randint(400, 900, (2000, 32)), r.randint(-3, 4, (2000, 32)))
    search_block(np.arange(2000), skewed, np.arange(20), skewed[:20], 5)
    assert len(read) < nearest.SEGMENTS
    read.clear()
    even = r.randint(-100, 100, (2000, 32))
    search_block(np.arange(2000), even, np.arange(20), even[:20], 5)
    assert len(read) <= 2


def test_cells_and_blocks_of_any_size(spark, monkeypatch):
    r = np.random.RandomState(7)
    rows = [(i, [float(x) for x in r.randint(-3, 4, 8) / 256]) for i in range(1500)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    for name, size in (("INDEX_ROWS", 64), ("QUERY_ROWS", 4), ("CELL_NUMBERS", 96)):
        monkeypatch.setattr(nearest, name, size)
    got = nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
    assert sorted(map(tuple, got.collect())) == expected(rows, 5)


def test_a_cell_returns_only_its_best():
    r = np.random.RandomState(8)
    vectors = r.randint(-100, 100, (3000, 16))
    ids = np.arange(3000)
    blocks = [(ids[i::10], vectors[i::10]) for i in range(10)]
    query, found, score = nearest.search_cell(blocks, ids[:30], vectors[:30], 5)
    assert len(query) == 30 * 5
    for q in range(30):
        products = np.where(ids == q, -(2**40), vectors @ vectors[q])
        top = np.lexsort((ids, -products))[:5]
        assert list(found[query == q]) == list(top) and list(score[query == q]) == list(products[top])
