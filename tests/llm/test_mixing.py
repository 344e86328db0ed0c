"""Targets against a step-by-step redistribution, and the copies that systematic sampling draws."""

from __future__ import annotations

import math
import random

from larder.llm.mixing import mix_sources, mixed_rows


def expected_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_sources_come_near_their_targets(spark):
    r = random.Random(4)
    rows = [(i, "w " * r.randint(1, 60), r.choice(["a", "a", "a", "a", "a", "b", "é", "Z", None, "c"]), 1) for i in range(3000)]
    rows += [(3000, None, "a", 1), (3001, "", "empty", 1), (3002, "one two", "tiny", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, copies int").repartition(5)
    got = mix_sources(docs).collect()
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = expected_targets(sizes)
    assert len(got) == len(rows)
    assert {d["source"]: d["source_size"] for d in got} == sizes
    assert all(math.isclose(d["target"], targets[d["source"]], abs_tol=1e-6) for d in got)
    assert all(0 <= d["copies"] <= 3 for d in got)
    for source, target in targets.items():
        taken = sum(d["size"] * d["copies"] for d in got if d["source"] == source)
        assert abs(taken - target) <= max(0.05 * target, 60), source
    again = mix_sources(docs.repartition(2)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    assert mixed_rows(docs).count() == sum(d["copies"] for d in got)


def test_rows_without_an_id_of_their_own(spark):
    rows = [(None, f"{i} a b", "a") for i in range(40)] + [(7, f"{i} c d", "b") for i in range(40)] + [(8, "e f g", None)] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = [tuple(r) for r in mixed_rows(docs, weights=(1,)).collect()]
    assert set(got) <= set(rows)
    by_source = {s: sum(r[2] == s for r in got) for s in ("a", "b", None)}
    # 82 rows of 3 words: the third source stops at 3 times its two rows, the others share the rest.
    assert abs(by_source["a"] - 38) <= 2 and abs(by_source["b"] - 38) <= 2 and by_source[None] == 6


def test_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id bigint, text string, source string")).count() == 0
