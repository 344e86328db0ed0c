"""Hard negatives against scoring every pair."""

import math

import numpy as np

from larder.llm.hard_negatives import WindowSearch, mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def plain_negatives(rows, anchors, k=5):
    def whole(rows):
        sound = [r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[1])]
        return sorted({(i, tuple(math.floor(256 * x) for x in v), label) for i, v, label in sound})

    rows, out = whole(rows), []
    for a, v, label in whole(anchors):
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, w, other in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            fit = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:k]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fit, 1)]
    return sorted(out)


def some_rows(n=300, seed=3):
    draw = np.random.RandomState(seed)
    centres = draw.randn(6, 8)
    return [(i, [float(x) for x in centres[i % 6] + draw.randn(8) * 0.3], int(draw.randint(4))) for i in range(n)]


def test_equals_scoring_every_pair(spark):
    rows = some_rows()
    rows += rows[:30]  # repeated rows
    rows += [(900 + i, [0.5] * 8, i % 3) for i in range(40)]  # ties
    rows += [(950, None, 1), (951, [0.1] * 7 + [None], 1), (952, [float("nan")] * 8, 1), (953, [float("inf")] * 8, 1), (954, [0.2] * 8, None), (None, [0.2] * 8, 2)]
    rows += [(960, [3.0, 1.0], 1), (961, [], 2), (962, [0.0] * 8, 3)]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    anchors = [r for r in rows if r[0] is None or r[0] % 7 == 0 or r[0] > 945]
    found = mine_hard_negatives(vectors, spark.createDataFrame(anchors, SCHEMA))
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, anchors)


def test_large_components_are_exact(spark):
    rows = [(i, [3e6 + i, (-1.0) ** i * 3e4 * i, 1.0 / (i + 1)], i % 3) for i in range(60)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = mine_hard_negatives(vectors, vectors.where("vec_id < 9"))
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, rows[:9])


def test_empty_table_and_single_row(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, empty).count() == 0
    one = spark.createDataFrame([(1, [1.0], 1)], SCHEMA)
    assert mine_hard_negatives(one, one).count() == 0


def search(vectors, anchors, low, high):
    ids, none = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
    block = {"ids": ids, "labels": none, "vectors": vectors}
    asked = {"ids": -1 - np.arange(len(anchors)), "labels": none[: len(anchors)] + 1, "vectors": anchors, "low": low, "high": high}
    return WindowSearch(block, asked, 5, float(np.sqrt((vectors**2).sum(axis=1).max())), False, leaf_rows=64)


def test_distance_ranges_rule_out_most_of_grouped_vectors():
    draw = np.random.RandomState(5)
    centres = draw.randint(-900, 900, (40, 16))
    vectors = (centres[np.arange(4000) % 40] + draw.randint(-20, 20, (4000, 16))).astype(np.int64)
    anchors = vectors[:80]
    scores = anchors @ vectors.T
    best = np.sort(scores, axis=1)[:, -3, None]
    low, high = best * 95 // 100, best
    done = search(vectors, anchors, low, high)
    assert done.scored < 0.25 * scores.size
    q, _, score, _ = done.found
    for i in range(80):
        inside = np.sort(scores[i][(scores[i] >= low[i]) & (scores[i] <= high[i])])[::-1][:5]
        assert list(score[q == i]) == list(inside)
