"""Cut a table into shards under a byte limit by extendible hashing.

Rows hash to 64 bits. A directory lists hash prefixes: it starts with the empty
one, and only a prefix whose rows exceed the limit is split on its next bit.
A row keeps its shard as the table grows until that very shard has to split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.joins import broadcast_if_small
from larder.session import checkpoint_dir

# Bits by which open prefixes are looked ahead in one pass over the sizes.
STEP = 12


def _prefix(hashed: Column, bits: int | Column) -> Column:
    """The leading ``bits`` of a hash as a number; 0 bits give 0."""
    return F.when(F.lit(bits) == 0, F.lit(0).cast("bigint")).otherwise(F.call_function("shiftrightunsigned", hashed, (64 - F.lit(bits)).cast("int")))


def shard_rows(docs: DataFrame, limit: int, size: Column, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with shard (its prefix in binary, empty for a single shard), shard_bits, row_bytes and shard_bytes.

    Every shard holds at most ``limit`` bytes, unless a single row or several
    rows of one id exceed it: those share no shard with others as far as 64 bits
    tell them apart. NULL sizes count as 0 and NULL ids as one id. Columns of
    ``docs`` with the names of the new ones are replaced.
    """
    if limit < 1:
        raise ValueError("limit must be positive")
    checkpoint_dir(docs.sparkSession)
    given = docs.drop("shard", "shard_bits", "shard_bytes", "_larder_hash").withColumn("row_bytes", F.coalesce(size, F.lit(0)).cast("bigint"))
    rows = given.withColumn("_larder_hash", F.xxhash64(F.col(id_col).cast("string"), F.lit(0)))
    open_, settled, depth = rows.select("_larder_hash", "row_bytes"), None, 0
    while True:
        # Sizes at the deepest level of this step; each level above sums them up.
        deepest = min(depth + STEP, 64)
        cells = open_.groupBy(_prefix(F.col("_larder_hash"), deepest).alias("cell")).agg(F.sum("row_bytes").alias("bytes"), F.min("_larder_hash").alias("low"), F.max("_larder_hash").alias("high"))
        levels = cells.withColumn("bits", F.explode(F.sequence(F.lit(depth), F.lit(deepest))))
        sums = levels.groupBy("bits", _prefix(F.col("low"), F.col("bits")).alias("prefix")).agg(F.sum("bytes").alias("bytes"), (F.min("low") == F.max("high")).alias("one_id"))
        sums = sums.withColumn("fits", (F.col("bytes") <= limit) | F.col("one_id") | (F.col("bits") == 64)).checkpoint()
        # A prefix is in the directory if it fits and the one a bit shorter does not.
        above = sums.where("not fits").select((F.col("bits") + 1).alias("bits"), F.col("prefix").alias("parent"))
        fitting = sums.where("fits").withColumn("parent", F.when(F.col("bits") > 1, F.call_function("shiftrightunsigned", "prefix", F.lit(1))).otherwise(0).cast("bigint"))
        new = fitting.join(above, ["bits", "parent"], "left_semi").unionByName(fitting.where(F.col("bits") == depth)).select("bits", "prefix", "bytes")
        settled = new if settled is None else settled.unionByName(new)
        over = sums.where((F.col("bits") == deepest) & ~F.col("fits")).select("prefix")
        if deepest == 64 or over.isEmpty():
            break
        open_ = open_.withColumn("prefix", _prefix(F.col("_larder_hash"), deepest)).join(over, "prefix", "left_semi").drop("prefix")
        depth = deepest + 1
    directory = settled.select(F.col("bits").alias("shard_bits"), F.col("prefix").alias("_larder_prefix"), F.col("bytes").alias("shard_bytes")).checkpoint()
    used = [r[0] for r in directory.select("shard_bits").distinct().collect()]  # at most 65 prefix lengths
    tried = rows.withColumn("shard_bits", F.explode(F.array(*map(F.lit, sorted(used))))) if used else rows.withColumn("shard_bits", F.lit(0))
    found = tried.withColumn("_larder_prefix", _prefix(F.col("_larder_hash"), F.col("shard_bits"))).join(broadcast_if_small(directory), ["shard_bits", "_larder_prefix"])
    name = F.when(F.col("shard_bits") > 0, F.lpad(F.conv(F.hex("_larder_prefix"), 16, 2), F.col("shard_bits").cast("int"), F.lit("0"))).otherwise("")
    return found.select(*(c for c in given.columns), name.alias("shard"), F.col("shard_bits").cast("int"), "shard_bytes")


def write_shards(docs: DataFrame, path: str, limit: int, size: Column, id_col: str = "doc_id") -> None:
    """Write ``docs`` as one Parquet folder for each shard, ``shard=s`` and its prefix in binary.

    A shard is one file. Only one whose rows share an id can exceed the limit; several tasks write it then.
    """
    sharded = shard_rows(docs, limit, size, id_col)
    files = F.floor(F.greatest(F.col("shard_bytes") - 1, F.lit(0)) / limit) + 1
    hashed = F.xxhash64(*(c for c in docs.columns if c in sharded.columns and docs.schema[c].dataType.typeName() != "map"))
    spread = sharded.withColumn("_larder_file", F.when(files > 1, F.pmod(hashed, files)).otherwise(0))
    named = spread.withColumn("shard", F.concat(F.lit("s"), "shard")).repartition("shard", "_larder_file")
    named.drop("shard_bits", "shard_bytes", "row_bytes", "_larder_file").write.partitionBy("shard").parquet(path)
