"""Quality counts against plain Python, and verdicts on made-up clean and junk texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from larder.llm.quality_rules import judge_quality

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def expected(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_counts_and_verdicts(spark):
    r = random.Random(2)
    # Made-up English-like text; junk is the same text shouted or strewn with symbols.
    vocabulary = ["the", "of", "and", "to", "in", "that", "is"] * 3 + [f"{a}{b}ing" for a in "bcdfgh" for b in ("at", "on", "er")]
    clean = [" ".join(r.choice(vocabulary) for _ in range(r.randint(150, 400))) + ".\nAn end." for _ in range(30)]
    junk = [" ".join(w + "###" for w in clean[0].split()), clean[1].upper().replace(" ", "!! "), " | ".join(f"x{i}" for i in range(90))]
    odd = [None, "", " \n\t\n", "a b c a b c", "a b\x0bc d e\n\na b\na b\n \n", "x " * 300, "é ü #\n" * 60, "a a a a b", "w " * 2 + "\U0001f600 z"]
    rows = [(i, t, ["en", "en", "xx", None][i % 4] if i >= 33 else "en", 1) for i, t in enumerate(clean + junk + odd)]
    got = {d["doc_id"]: d for d in judge_quality(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, common int")).collect()}
    assert {i: tuple(d[c] for c in COUNTS) for i, d in got.items()} == {i: expected(t) for i, t, *_ in rows}
    assert all(got[i]["kept"] != got[i]["base_failed"] for i in range(30))
    assert not any(got[i]["kept"] for i in range(30, 33))


def test_short_texts_are_judged_too(spark):
    r = random.Random(3)
    # Made-up English-like texts of 50 to 99 words; junk has symbols after every word or none of the common words.
    common, rare = ["the", "of", "and", "to", "in", "that", "is"], [f"{a}{b}{c}" for a in "bcdfgh" for b in ("at", "on", "er") for c in ("ing", "ed", "ly")]
    text = lambda n, share: " ".join(r.choice(common if r.random() < share else rare) for _ in range(n))
    usual = [text(300, 0.4) for _ in range(40)]
    clean = [text(n, 0.4) for n in range(50, 100, 5)]
    junk = [" ".join(w + "###" for w in text(n, 0.4).split()) for n in range(50, 100, 5)] + [text(n, 0) for n in range(50, 100, 5)]
    rows = [(i, t, "en") for i, t in enumerate(usual + clean + junk)]
    got = {d["doc_id"]: d for d in judge_quality(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}
    assert not any(d["base_failed"] for d in got.values())
    assert [i for i in got if not got[i]["kept"]] == [i for i in got if i >= 50]


def test_counts_of_long_texts(spark):
    r = random.Random(5)
    rows = [(n, " ".join(f"{r.randrange(60)}" for _ in range(n)), "en") for n in (9000, 16383, 16384, 16385)]
    got = judge_quality(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()
    assert {d["doc_id"]: tuple(d[c] for c in COUNTS) for d in got} == {n: expected(t) for n, t, _ in rows}


def test_no_rows(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id bigint, text string, lang string")).count() == 0
