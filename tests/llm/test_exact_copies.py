"""Exact copies against plain grouping of texts."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm import exact_copies
from larder.llm.exact_copies import Trie, find_exact_copies, text_key, without_exact_copies


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab", max_size=6).map(str.encode) | st.binary(max_size=300)))
def test_trie_has_one_leaf_for_each_text(texts):
    trie, seen = Trie(), {}
    # No hash in the key: texts of one length share a subtree and part by their bytes alone.
    for text in texts:
        leaf = trie.insert(text_key(text, b"\0" * 8))
        assert seen.setdefault(text, leaf) is leaf
        assert leaf.key[exact_copies.HEAD :] == text
    assert sorted(map(id, trie.leaves())) == sorted(map(id, seen.values()))


def rows_with_copies():
    long = "long text " * 5000
    texts = ["", None, "a", "a ", "A", "é", "é", long, long + "x", "a\0b"]
    return [(i * 7 % 400, texts[i % len(texts)] if i % 3 else f"text {i // 9}") for i in range(400)]


def plain_copies(rows, largest):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    pick = max if largest else min
    return sorted((i, pick(ids), len(ids), i == pick(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)


@pytest.mark.parametrize("largest", [True, False])
@pytest.mark.parametrize("held", [1, 5000, 1 << 25])
def test_equals_plain_grouping(spark, largest, held):
    rows = rows_with_copies()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    assert sorted(map(tuple, find_exact_copies(docs, largest, held_bytes=held).collect())) == plain_copies(rows, largest)


def test_rows_without_or_with_repeated_ids(spark):
    rows = [(None, "x", 1), (None, "x", 1), (None, "y", 2), ("b", "y", 3), ("a", "y", 4), ("b", "y", 3), ("c", None, 5), ("d", "", 6)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, keep_id int").repartition(4)
    found = find_exact_copies(docs).collect()
    assert sorted((r.keep_id or "", r.group_size) for r in found if r.kept) == [("", 2), ("b", 4), ("d", 2)]
    assert len(found) == len(rows)
    assert sorted(without_exact_copies(docs).collect(), key=str) == sorted([(None, "x", 1), ("b", "y", 3), ("d", "", 6)], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert find_exact_copies(docs).count() == 0
    assert without_exact_copies(docs).count() == 0
