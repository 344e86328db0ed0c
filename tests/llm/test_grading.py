"""Held-out accuracy of the ordinal grades on made-up texts."""

from __future__ import annotations

import random

from larder.llm.grading import fit_on_ratings, grade_documents, keep_well_graded


def made_up_documents(n: int) -> list[tuple]:
    """Made-up texts whose share of one kind of words follows their grade."""
    r = random.Random(8)
    rows = []
    for i in range(n):
        grade = i % 3
        words = [f"good{r.randrange(40)}" if r.random() < (0.05, 0.3, 0.6)[grade] else f"word{r.randrange(300)}" for _ in range(r.randint(60, 200))]
        rows.append((i, " ".join(words), grade))
    return rows


def test_grades_of_unseen_documents(spark):
    docs = spark.createDataFrame(made_up_documents(900), "doc_id bigint, text string, grade int")
    model = fit_on_ratings(docs, docs.where("doc_id < 600").select("doc_id", "grade"))
    got = grade_documents(docs, model).join(docs, "doc_id").where("doc_id >= 600").collect()
    assert sum(round(r["expected_grade"]) == r["grade"] for r in got) > 0.85 * len(got)
    assert all(1 >= r["tails"][0] >= r["tails"][1] >= 0 for r in got)


def test_odd_rows_and_missing_ratings(spark):
    docs = spark.createDataFrame([(1, None), (2, " "), (3, "a text")], "doc_id bigint, text string")
    none = fit_on_ratings(docs, spark.createDataFrame([(3, 1)], "doc_id bigint, grade int"))
    assert none is None and [r["tails"] for r in grade_documents(docs, none).collect()] == [None] * 3
    known = spark.createDataFrame(made_up_documents(90), "doc_id bigint, text string, grade int")
    model = fit_on_ratings(known, known)
    assert [r["expected_grade"] for r in grade_documents(docs, model).orderBy("doc_id").collect()][:2] == [0, 0]
    assert grade_documents(docs.limit(0), model).count() == 0
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert keep_well_graded(docs, labels).count() == 3


def test_rows_are_kept_by_their_own_text(spark):
    rows = made_up_documents(600)
    known = spark.createDataFrame(rows, "doc_id bigint, text string, grade int")
    labels = known.selectExpr("doc_id", "int(grade = 2) as quality", "int(grade = 0) as toxic")
    good, bad = rows[2][1], rows[0][1]
    extra = spark.createDataFrame([(None, good, 2), (None, bad, 0), (5, good, 2), (5, bad, 0), (6, None, 0)], known.schema)
    got = keep_well_graded(known.union(extra), labels)
    assert got.columns == known.columns
    kept = [tuple(r) for r in got.collect()]
    assert kept.count((None, good, 2)) == 1 and kept.count((5, good, 2)) == 1
    assert (None, bad, 0) not in kept and (5, bad, 0) not in kept and (6, None, 0) not in kept
    assert sum(g == 2 for *_, g in kept) > 0.9 * 200
