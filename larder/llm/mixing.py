"""Mix sources to target weights by systematic sampling.

Each document of a source is expected to appear target / size times. The
expected copies are summed up along the source, one random offset is added,
and a document is emitted once for every whole number its own share crosses.
The copies of any stretch of documents so differ from their expected number by
less than one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import checkpoint_dir

# Documents are strung up in this many chunks for each size class, so no task sums a whole source.
CHUNKS = 64
# Shares are whole numbers of this fraction, so that sums are exact.
_UNIT = 1 << 20


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    gaps = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^ \t-\r]+", "x")
    return F.char_length(F.regexp_replace(gaps, r"[ \t-\r]+", "")).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """(source, source_size, target): the total size dealt to sources by weight, none above ``most`` times its own.

    ``weights`` repeat over the sources in code point order, NULL last. What a
    source cannot take is dealt again to the others by weight. A source fills up
    sooner the smaller its size for its weight, so going through them in that
    order settles all: one is full if the rest left for its share exceeds its limit.
    """
    by_name, by_limit = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("reach", F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))))
    limits = ranked.withColumn("limit", most * F.col("source_size")).withColumn("reach", F.col("limit") / F.col("weight"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(after)
    levels = limits.withColumn("at", F.row_number().over(by_limit)).withColumn("level", level).withColumn("full", F.col("level") >= F.col("reach"))
    # The first source that is not full sets the level of all that follow.
    settled = F.min(F.when(~F.col("full"), F.struct("at", "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.when(F.col("full"), F.col("limit").cast("double")).otherwise(F.col("weight") * settled).alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """(id, source, size, source_size, target, copies) for each row of ``docs``.

    Sizes are words. copies is how often the mix takes the row, ``most`` at the
    most; the same rows and seed give the same copies. Rows are strung up by size, so
    the words taken come near the target, not only the number of rows. NULL
    and empty texts have size 0. Repeated rows are drawn like any others.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")).withColumn(
        # Size classes of a quarter of an octave, each dealt to chunks by hash.
        "chunk", F.floor(F.log2(F.col("size") + 1) * 4).cast("bigint") * CHUNKS + F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(CHUNKS))
    ).checkpoint()
    chunks = sized.groupBy("source", "chunk").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("words")).checkpoint()
    targets = source_targets(chunks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    earlier = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.pmod(F.xxhash64("source", F.lit(seed + 1)), F.lit(_UNIT))  # below one copy
    begun = chunks.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).withColumn("offset", offset)
    share = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") * _UNIT)).otherwise(0).cast("bigint")
    begun = begun.alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source"))).select(
        F.col("c.source").alias("of"), F.col("chunk").alias("at"), "before", "source_size", "target", share.alias("share"), "offset"
    ).checkpoint()
    place = F.row_number().over(Window.partitionBy("source", "chunk").orderBy("size", F.xxhash64("id", F.lit(seed + 2)), "id"))
    strung = sized.withColumn("place", place).join(begun, F.col("source").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("at")))
    end = F.col("offset") + F.col("share") * (F.col("before") + F.col("place"))
    copies = F.floor(end / _UNIT) - F.floor((end - F.col("share")) / _UNIT)
    return strung.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", copies.cast("int").alias("copies"))


def mixed_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as it has copies.

    Rows are told apart by id, source and text, so a NULL or repeated id does no
    harm. Rows equal in all three are all taken equally often.
    """
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(source_col, text_col).alias("rest")).alias("row")
    drawn = mix_sources(docs.select(row, F.col(text_col).alias("text"), F.col(source_col).alias("source")), id_col="row", **options)
    taken = drawn.groupBy("row").agg(F.round(F.avg("copies")).cast("int").alias("copies")).where("copies > 0")
    whole = docs.select(F.struct("*").alias("doc"), row).join(taken, "row")
    return whole.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
