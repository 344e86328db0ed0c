"""Sequences hold all pieces without overlap, within a permitted length and tightly."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from larder.llm.packing import LENGTHS, best_fit, pack_documents, token_estimate


def test_every_token_is_placed_once(spark):
    r = random.Random(6)
    rows = [(i, r.choice([r.randint(1, 90), r.randint(1, 900)]), 0) for i in range(2000)] + [(5000, 0, 0), (5001, None, 0), (5002, 12345, 0), (3, 40, 0), (5003, 1000, 0)]
    lengths = {250: 260, 500: 560, 1000: 1300}
    docs = spark.createDataFrame(rows, "doc_id bigint, n int, piece int").withColumn("text", F.repeat(F.lit("é"), F.col("n")))
    got = pack_documents(docs, F.col("n"), lengths).collect()
    held, placed = defaultdict(list), defaultdict(int)
    for d in got:
        placed[d["doc_id"]] += d["n_tokens"]
        if d["n_tokens"]:
            held[d["sequence"], d["sequence_length"]].append((d["start"], d["n_tokens"]))
    wanted = defaultdict(int)
    for i, n, _ in rows:
        wanted[i] += n or 0
    assert placed == wanted
    for (_, length), pieces in held.items():
        pieces.sort()
        assert pieces[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:]))
        used = sum(n for _, n in pieces)
        assert length == min(n for n in lengths if n >= used)
    assert len({s for s, _ in held}) == len(held)
    assert sum(wanted.values()) > 0.95 * sum(length for _, length in held)


def test_documents_over_half_a_length_share_longer_sequences():
    r = random.Random(7)
    sizes = [r.randint(1030, 1360) for _ in range(5000)]
    assert sum(best_fit(sizes, LENGTHS)[2]) < 1.2 * sum(sizes)


def test_small_cases(spark):
    assert best_fit([], {8: 8}) == ([], [], [])
    assert best_fit([5, 3, 4, 4, 8], {8: 8, 16: 17})[2] == [8, 8, 8]
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string, n int"), F.col("n")).count() == 0


def test_sequences_hold_the_texts(spark):
    r = random.Random(8)
    texts = {i: "".join(r.choices(["a", "é", "漢", "😀", " "], k=r.choice([1, 40, 900]))) for i in range(300)} | {400: "", 401: None, 402: "x" * 640, 403: "漢" * 5000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = pack_documents(docs, token_estimate(F.col("text")), {40: 41, 80: 83, 160: 170}).collect()
    joined = defaultdict(str)
    for d in sorted(got, key=lambda d: (d["doc_id"], d["piece"])):
        joined[d["doc_id"]] = None if d["text"] is None else joined[d["doc_id"]] + d["text"]
        # A piece takes four bytes a token, or up to three more where a character would have been split.
        assert len((d["text"] or "").encode()) <= 4 * d["n_tokens"] + 3
    assert joined == texts
    placed = [(d["sequence"], d["start"]) for d in got if d["sequence"] is not None]
    assert placed == sorted(placed) and {d["doc_id"] for d in got if d["sequence"] is None} == {400, 401}
