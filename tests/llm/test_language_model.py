"""Unigram scores against plain counts; the byte model is a distribution and predicts unseen text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm.language_model import DEPTH, byte_strings, log_probabilities, score_texts, summed


def made_up_texts() -> list[tuple]:
    r = random.Random(7)
    words = ["".join(r.choice("abcdefgé") for _ in range(r.randint(2, 6))) for _ in range(60)]
    rows = [(i, " ".join(r.choice(words).title() if r.random() < 0.1 else r.choice(words[:20]) for _ in range(r.randint(1, 120)))) for i in range(300)]
    return rows + [(300, None), (301, ""), (302, " \n"), (303, "never seen ZQX"), (304, "w " * 3000)]


def test_base_scores_and_held_out_texts(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, n int").repartition(4)
    got = {d["doc_id"]: d for d in score_texts(docs, F.col("doc_id") % 10 == 3).collect()}
    tokens = {i: [*re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in rows}
    count = Counter(w for i, own in tokens.items() if i % 10 != 3 for w in own)
    n, v = sum(count.values()), len(count)
    for i, own in tokens.items():
        base = sum(math.log10((count[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own)
        d = got[i]
        assert (d["held_out"], d["n_tokens"], d["n_known"], d["train_tokens"]) == (i % 10 == 3, len(own), sum(count[w] > 0 for w in own), n)
        assert d["base_score"] == pytest.approx(base, rel=1e-9)
        assert d["score"] < 0
    unseen = [d for i, d in got.items() if d["held_out"] and i < 300]
    size = sum(len(dict(rows)[d["doc_id"]].encode()) for d in unseen)
    assert -sum(d["score"] for d in unseen) / math.log10(2) / size < 2.6
    assert score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_chances_of_all_bytes_sum_to_one():
    text = np.frombuffer(" ".join(t or "" for _, t in made_up_texts()[:40]).encode(), np.uint8)
    seen = summed(byte_strings(text, np.array([0, len(text)]), DEPTH)[0], np.ones(len(text) + 1))
    upper = summed(byte_strings(text, np.array([0, len(text)]), 2)[0], np.ones(len(text) + 1))
    for context in (b"ab c", b"zzzz", b"\0\0\0\0", b"zz b", b"zab "):
        asked = np.uint64(int.from_bytes(context, "big") << 8) + np.arange(256, dtype=np.uint64)
        assert 10 ** log_probabilities(asked, seen, upper) @ np.ones(256) == pytest.approx(1)
