"""The corpus jobs over a small folder against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from larder.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_exact_copies(spark, folder, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    expected = [(i, max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in texts.items()]
    assert rows(queries.exact_copies(spark, folder), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == sorted(expected)


def test_repeated_passages(spark, folder, texts):
    data, n = {i: t.encode() for i, t in texts.items()}, 200
    seen = Counter(d[at : at + n] for d in data.values() for at in range(len(d) - n + 1))
    expected = []
    for i, d in data.items():
        cut = bytearray(len(d))
        for at in range(len(d) - n + 1):
            if seen[d[at : at + n]] > 1:
                cut[at : at + n] = b"\1" * n
        kept = bytes(b for b, c in zip(d, cut) if not c)
        expected.append((i, len(d), sum(cut), len(re.findall(b"\1+", cut)), hashlib.sha256(kept).hexdigest()))
    assert rows(queries.repeated_passages(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(expected)


def test_nearest_embeddings(spark, folder):
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    given = {r["vec_id"]: r[1] for r in table.select("vec_id", [c for c, t in table.dtypes if t.startswith("array")][0]).collect()}
    vectors = {i: np.floor(256 * np.array(v, np.float64)).astype(np.int64) for i, v in given.items() if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for q in (i for i in vectors if i % 50 == 0):
        best = sorted((-int(v @ vectors[q]), i) for i, v in vectors.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert rows(queries.nearest_embeddings(spark, folder), "query_id", "rank", "vec_id", "score") == sorted(expected)


def test_base_scores_of_the_language_model(spark, folder, texts):
    lower = {i: WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t)) + [None] for i, t in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    counts = Counter(w for i, words in lower.items() if not held_out[i] for w in words)
    total = counts.total()
    got = {r["doc_id"]: r for r in queries.language_model_scores(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for i, words in lower.items():
        r = got[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held_out[i], len(words), sum(w in counts for w in words), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words), rel_tol=1e-6)
        assert math.isfinite(r["score"]) and r["score"] < 0


def test_quality_counts(spark, folder, texts):
    expected = []
    for i, text in texts.items():
        words = WORD.findall(text)
        windows = [tuple(words[at : at + 3]) for at in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {at + k for at, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines.total() - len(lines), len(repeated), failed))
    got = queries.quality_verdicts(spark, folder)
    assert rows(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == sorted(expected)
    assert got.where("kept and base_failed").isEmpty()


def test_mix_comes_near_its_targets(spark, folder, texts):
    got = queries.mixed_documents(spark, folder).collect()
    assert sorted((r["doc_id"], r["size"]) for r in got) == sorted((i, len(WORD.findall(t))) for i, t in texts.items())
    assert all(r["taken"] <= 3 * r["size"] for r in got)
    source = {r["doc_id"]: r["source"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source").collect()}
    taken, largest, targets = Counter(), Counter(), {}
    for r in got:
        own = source[r["doc_id"]]
        taken[own] += r["taken"]
        largest[own] = max(largest[own], r["size"])
        assert targets.setdefault(own, r["target"]) == r["target"] <= 3 * r["source_size"]
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in got))
    # One step of the draw may add or leave out a document.
    assert all(abs(taken[own] - target) <= 3 * largest[own] for own, target in targets.items())
