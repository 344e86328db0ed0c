"""The near-duplicate join against all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import pytest

from larder.llm.near_duplicates import keep_one_per_component, near_duplicate_components

SCHEMA = "doc_id bigint, text string, set string, bucket int"


def shingles(text: str | None, length: int = 5) -> set:
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def brute_force(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}


def made_up_texts() -> list[tuple]:
    """Made-up texts: edited copies around the threshold, a shared passage, and odd rows."""
    r = random.Random(3)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(2, 7)))
    passage = [word() for _ in range(60)]
    rows = []
    for size in (5, 9, 30, 120, 250, 330, 900, 2500):
        for _ in range(3):
            base = [word() for _ in range(size)]
            for edits in (0, 0, 1, 1, 2, 3, 5, 8):
                copy = list(base)
                for _ in range(edits * size // 200 + (edits > 2)):
                    copy[r.randrange(size)] = word()
                if r.random() < 0.3:
                    copy = passage + copy
                rows.append(" ".join(copy[: r.choice([size, size, size * 9 // 10])]))
    rows += [None, "", " \n\t", "one", "One", "one two", "ONE  two", "É", "é", "x y z", "a b c d e", "A b c d e", "a " * 400, "a " * 500, "a\x0bb", "a b"]
    return list(enumerate(rows, 7))


def test_components_match_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(5)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_components(docs).collect()}
    assert got == brute_force(rows)


def test_large_group_of_edited_copies(spark):
    r = random.Random(5)
    base = [f"w{r.randrange(10**6)}" for _ in range(80)]
    rows = []
    for i in range(400):
        copy = list(base)
        for _ in range(r.randint(1, 5)):
            copy[r.randrange(80)] = f"v{i}"
        rows.append((i, " ".join(copy)))
    got = {d["doc_id"]: (d["n_shingles"], d["component_id"]) for d in near_duplicate_components(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == brute_force(rows)


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = "some words that make a text of more than five words"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (4, text), (5, None), (6, "another"), (6, "text")], "doc_id bigint, text string")
    got = sorted(((r["doc_id"], r["component_id"]) for r in near_duplicate_components(docs).collect()), key=str)
    assert got == sorted([(1, 1), (1, 1), (None, None), (4, 1), (5, 5), (6, 6), (6, 6)], key=str)
    assert near_duplicate_components(docs.limit(0)).count() == 0
    assert sorted(str(r["doc_id"]) for r in keep_one_per_component(docs).collect()) == ["1", "5", "6", "6"]


def test_different_texts_under_one_id_are_judged_each_on_its_own(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(20)) for w in "abc")
    docs = spark.createDataFrame([(3, one), (5, one), (5, two), (5, three), (7, two), (7, two), (8, three + " x")], "doc_id bigint, text string")
    got = sorted((r["doc_id"], r["component_id"]) for r in near_duplicate_components(docs).collect())
    assert got == [(3, 3), (5, 3), (5, 5), (5, 5), (7, 5), (7, 5), (8, 5)]
    assert sorted((r["doc_id"], r["text"][0]) for r in keep_one_per_component(docs).collect()) == [(3, "a"), (5, "b"), (5, "c")]


def test_similarity_must_be_a_share(spark):
    with pytest.raises(ValueError):
        near_duplicate_components(spark.createDataFrame([], "doc_id bigint, text string"), similarity=10)


def test_copies_without_an_id_leave_one_text(spark):
    text = "one two three four five six seven eight"
    rows = [(None, text, "a", 1), (None, text, "b", 2), (None, "another text of some words here", "c", 3), (4, text + " nine ten", "d", 4), (None, "", "e", 5)]
    kept = keep_one_per_component(spark.createDataFrame(rows, "doc_id bigint, text string, row string, doc int")).collect()
    assert sorted(r["text"] for r in kept) == ["", "another text of some words here", *sorted([text, text + " nine ten"])]
    with_id = keep_one_per_component(spark.createDataFrame([*rows, (9, text, "f", 6)], "doc_id bigint, text string, row string, doc int"))
    assert [r["doc_id"] for r in with_id.where(f"text = '{text}'").collect()] == [9]
