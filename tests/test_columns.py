"""Column rules checked against plain-Python statements of the same rules."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from larder.functions.columns import NULL_TOKENS, order_category_id, parse_gap

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected_gap(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not DECIMAL.fullmatch(t):
        return None
    value = float(t)
    return value if math.isfinite(value) else None


gap_texts = st.one_of(
    st.none(),
    st.sampled_from(["7", "7.0", "7e0", " 7.0 ", "-3", "+2.5", ".5", "7.", "1e999", "inf", "nan", "1d", "", " ", "abc", "\t7", "7\n"]),
    st.sampled_from(NULL_TOKENS),
    st.from_regex(r"[ ]?[+-]?[0-9]{1,3}(\.[0-9]{0,2})?([eE][+-]?[0-9])?[ ]?", fullmatch=True),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(gap_texts, min_size=1, max_size=20))
def test_parse_gap_matches_the_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, g string")
    got = {r["i"]: r["gap"] for r in df.select("i", parse_gap("g").alias("gap")).collect()}
    for i, v in enumerate(values):
        want = expected_gap(v)
        assert (got[i] is None and want is None) or (got[i] is not None and want is not None and math.isclose(got[i], want)), (v, got[i], want)


def test_category_ids(spark):
    values = ["prior", "Prior  ", "train", "TRAIN", "test", "test\t", " test", "", None]
    df = spark.createDataFrame([(v,) for v in values], "e string")
    got = [r[0] for r in df.select(order_category_id("e")).collect()]
    assert got == [1, 1, 2, 2, 3, 0, 0, 0, 0]
