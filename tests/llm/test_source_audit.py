"""The source audit against a plain count of every term."""

import re
from collections import Counter, defaultdict

import pytest

from larder.llm import source_audit
from larder.llm.source_audit import audit_sources

FOLD = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def plain_audit(rows, least_docs, ranks):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
        groups.add((lang, source))
        counts[lang, source].update(terms)
        counts[lang].update(terms)
        docs[lang].update(set(terms))
    out = []

    def shares(of, kept):
        total = sum(counts[of][t] for t in kept)
        return {t: 1 + 10**9 * (counts[of][t] + 5) // (total + 5 * len(kept)) for t in kept}

    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        p, q = shares((lang, source), kept), shares(lang, kept)
        terms = [(q[t] - p[t], t.encode()) for t in kept if counts[lang, source][t] and p[t] > q[t]]
        others = [(s, shares((lang, s), kept)) for l, s in groups if l == lang and s != source]
        pairs = [(-sum(abs(p[t] - o[t]) for t in kept), s.encode()) for s, o in others]
        for part, found in (("term", sorted(terms)[:ranks]), ("pair", sorted(pairs))):
            out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_equals_a_plain_count(spark):
    words = ["apple", "Apple", "ÄPFEL", "äpfel", "rye-bread", "x1y", "tea", "oat's", "мука", "　"]
    rows = [
        (("en", "de", None)[i % 3], ("shop", "blog", "", None, "a b")[i % 5], " ".join(words[(i * j) % (3 + i % 8)] for j in range(1, i % 17)))
        for i in range(240)
    ]
    rows += [("fr", "empty", None), ("fr", "other", ""), ("solo", "one", "tea tea"), *rows[:20]]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(3)
    for least, ranks in ((1, 2), (5, 50), (30, 3)):
        assert sorted(map(tuple, audit_sources(docs, least, ranks).collect())) == plain_audit(rows, least, ranks)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string, term string, n bigint")
    assert audit_sources(docs).count() == 0


@pytest.mark.parametrize("piece", [1, 7, 1 << 20])
def test_long_texts_are_read_in_pieces(monkeypatch, piece):
    monkeypatch.setattr(source_audit, "_PIECE_BYTES", piece)
    text = "One two,three  FOUR é5É six " * 3
    assert [t.decode() for terms in source_audit._terms(text.encode()) for t in terms] == re.findall("[a-zéÉ]+", text.translate(FOLD))
