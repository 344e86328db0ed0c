"""How each source of a language differs from the language as a whole and from its other sources.

Smoothed shares of terms are compared. They depend on two counts only, the one
in the group and the one it is held against, so terms are first put together
into cells of equal counts. A difference is worked out once for each cell,
cells are ranked by how many terms stand before them, and only cells that reach
the ranks asked for are opened to their terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import checkpoint_dir

# ASCII letters and everything beyond ASCII make up terms, A-Z read as a-z; all else parts them.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
# Distinct terms that a task counts before it hands them on.
HELD_TERMS = 400_000
_PIECE_BYTES = 1 << 20
_UNIT = 1_000_000_000
_EXTRA = 5


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in lists that come from about a megabyte each."""
    text, begin = text.translate(_FOLDED), 0
    while begin < len(text):
        end = text.find(b" ", begin + _PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[begin:end].split()
        begin = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    occurrences, documents = defaultdict(Counter), defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in occurrences.items():
            terms = list(counts)
            inside = documents[lang, source]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(terms), pa.string()),
                    pa.array([source] * len(terms), pa.string()),
                    pa.array(terms, pa.binary()).cast(pa.string()),
                    pa.array(counts.values(), pa.int64()),
                    pa.array([inside[t] for t in terms], pa.int64()),
                ],
                ["lang", "source", "term", "n", "docs"],
            )
        occurrences.clear()
        documents.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(i) for i in range(3))):
            group, inside = (lang.as_py(), source.as_py()), set()
            for terms in _terms(text.as_buffer().to_pybytes() if text.is_valid else b""):
                occurrences[group].update(terms)
                inside.update(terms)
            before = len(documents[group])
            documents[group].update(inside)
            held += len(documents[group]) - before
            if held > HELD_TERMS:
                yield from counted()
                held = 0
    yield from counted()


def term_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term in a group and the documents that hold it."""
    counted = _named(docs, lang_col, source_col, text_col).mapInArrow(_count_terms, "lang string, source string, term string, n bigint, docs bigint")
    # Dealt by term, so that what follows can look at all sources of a term without another shuffle.
    return counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _named(docs: DataFrame, lang_col: str, source_col: str, *others: str) -> DataFrame:
    names = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source")))
    return docs.select(*names, *(F.col(c) for c in others))


def _share(count: str, total: str, vocabulary: str = "vocabulary") -> Column:
    """A term's smoothed share in billionths; decimals keep counts of any size exact."""
    return F.expr(f"case when {vocabulary} > 0 then 1 + ({_UNIT} * cast({count} + {_EXTRA} as decimal(28, 0))) div ({total} + {_EXTRA} * {vocabulary}) else 0 end")


def audit_sources(
    docs: DataFrame, least_docs: int = 30, ranks: int = 50,
    text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part ``term`` lists the ``ranks`` terms that the source uses more than its
    language does, by the difference of their shares; part ``pair`` the other
    sources of the language, by the sum of differences over all terms. Terms in
    fewer than ``least_docs`` documents of the language don't count. Ties go to the item that
    comes first in UTF-8. NULL text, language and source count as empty; repeated
    rows count as often as they occur. A source without terms has pairs only, and the only
    source of a language no row but its terms.
    """
    checkpoint_dir(docs.sparkSession)
    of_term = Window.partitionBy("lang", "term")
    counted = term_counts(docs, text_col, lang_col, source_col)
    counted = counted.select("lang", "source", "term", "n", F.sum("n").over(of_term).alias("lang_n"), F.sum("docs").over(of_term).alias("lang_docs"))
    kept = counted.where(F.col("lang_docs") >= least_docs).drop("lang_docs").checkpoint()
    langs = kept.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = _named(docs, lang_col, source_col).distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    groups = groups.withColumn("absent", _share("0", "total")).checkpoint()
    cells = kept.groupBy("lang", "source", "n", "lang_n").agg(F.count("*").alias("terms")).join(groups, ["lang", "source"])
    cells = cells.withColumn("share", _share("n", "total")).withColumn("value", F.col("share") - _share("lang_n", "lang_total")).checkpoint()
    return _telling_terms(kept, cells, ranks).unionByName(_source_distances(kept, cells, groups))


def _telling_terms(kept: DataFrame, cells: DataFrame, ranks: int) -> DataFrame:
    above = cells.where("value > 0")
    in_group = Window.partitionBy("lang", "source")
    # Cells of one value are one entry. Each holds a term at least, so no more than `ranks` entries count.
    merged = above.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
    merged = merged.withColumn("at", F.row_number().over(in_group.orderBy(F.desc("value")))).where(F.col("at") <= ranks)
    before = F.sum("terms").over(in_group.orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    reached = merged.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < ranks).drop("terms", "at")
    opened = above.select("lang", "source", "value", "n", "lang_n").join(reached, ["lang", "source", "value"])
    terms = kept.join(opened, ["lang", "source", "n", "lang_n"])
    place = F.row_number().over(Window.partitionBy("lang", "source", "value").orderBy("term"))
    ranked = terms.withColumn("place", place).where(F.col("place") <= ranks).withColumn("rank", (F.col("before") + F.col("place")).cast("int"))
    return ranked.where(F.col("rank") <= ranks).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")


def _source_distances(kept: DataFrame, cells: DataFrame, groups: DataFrame) -> DataFrame:
    """Sums of differences between sources, without a row for terms that one of the two lacks.

    The sum starts as if no source had any term. Each source's cells correct it for the
    terms it has, whatever the other has, and the terms of both correct that once more.
    """
    a, b = groups.alias("a"), groups.select("lang", F.col("source").alias("other"), F.col("absent").alias("other_absent"))
    gap = F.abs(F.col("absent") - F.col("other_absent"))
    neither = a.join(b, "lang").where("source < other").select("lang", "source", "other", (gap * F.col("vocabulary")).alias("value"))
    own = cells.groupBy("lang", "source", "absent", "share").agg(F.sum("terms").alias("terms")).join(b, "lang").where("source <> other")
    own = own.select(
        "lang", F.least("source", "other").alias("source"), F.greatest("source", "other").alias("other"),
        (F.col("terms") * (F.abs(F.col("share") - F.col("other_absent")) - gap)).alias("value"),
    )
    shares = kept.join(groups, ["lang", "source"]).select("lang", "term", "source", "absent", _share("n", "total").alias("share"))
    others = shares.select("lang", "term", *(F.col(c).alias(f"other{s}") for c, s in (("source", ""), ("absent", "_absent"), ("share", "_share"))))
    again = F.abs(F.col("share") - F.col("other_share")) - F.abs(F.col("share") - F.col("other_absent")) - F.abs(F.col("absent") - F.col("other_share")) + gap
    both = shares.join(others, ["lang", "term"]).where("source < other").select("lang", "source", "other", again.alias("value"))
    summed = neither.unionByName(own).unionByName(both).groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    ways = F.explode(F.array(F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item"))))
    pairs = summed.select("lang", ways.alias("way"), "value").select("lang", "way.*", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))
