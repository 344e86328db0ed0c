"""Removal of repeated passages against a count of every 200-byte string."""

from __future__ import annotations

import random
from collections import Counter

from larder.llm.repeated_passages import remove_repeated_passages, without_repeated_passages


def brute_force(texts: list[str | None], length: int = 200) -> list[tuple]:
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((bytes(c for c, g in zip(t, gone) if not g), len(t), sum(gone), runs))
    return out


def made_up_texts() -> list[str | None]:
    """Made-up texts: shared passages around the length limit, copies, edits and periodic text."""
    r = random.Random(9)
    text = lambda n: "".join(r.choice("abcdefgh é\n") for _ in range(n))
    texts = [None, "", "short", "a" * 150, "a" * 199, "b" * 200, "c" * 201, "ab" * 300, text(3000), "d" * 1000]
    for n in (150, 186, 190, 200, 230, 400, 900):
        passage = text(n)
        texts += [text(r.randrange(500)) + passage + text(r.randrange(500)) for _ in range(3)] + [passage]
    copy = text(2500)
    texts += [copy, copy, copy[:1200] + "X" + copy[1200:], copy[300:1700], text(50) + copy[900:1102] + text(50) + copy[900:1102]]
    return texts


def test_bytes_match_a_count_of_all_strings(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, n_bytes int").repartition(4)
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in remove_repeated_passages(docs).collect()}
    assert got == dict(enumerate(brute_force(texts)))


def test_texts_stay_valid_and_columns_stay(spark):
    passage = "é" * 150
    docs = spark.createDataFrame([(1, "x" + passage + "y", "a"), (2, "z" + passage, "b"), (2, None, None)], "doc_id bigint, text string, _block string")
    got = without_repeated_passages(docs)
    assert got.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in got.collect()), key=str) == [(1, "xy"), (2, "z"), (2, None)]
    assert without_repeated_passages(docs.limit(0)).count() == 0


def test_given_columns_keep_their_values(spark):
    rows = [(i, "p" * 150 + f"{i} passage " * 30, 7, b"x", 8) for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_bytes int, kept binary, `n_removed.x` int")
    assert sorted((r["doc_id"], r["n_bytes"], bytes(r["kept"]), r["n_removed.x"]) for r in without_repeated_passages(docs).collect()) == [(0, 7, b"x", 8), (1, 7, b"x", 8)]
