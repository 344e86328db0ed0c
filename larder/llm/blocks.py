"""Ask the whole corpus about keys without sending a text twice.

Texts are dealt into blocks by hash. Each block sends its distinct keys to the
tasks that own their hash ranges, one packed row for each range; every owner
sees all blocks' keys of its range and answers each block in the same order.
The answers meet the texts again in the blocks. A key that a third of all
texts hold is one entry for each block, so no task grows with its frequency.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = "_larder_block"


def matrix_of(rows: pa.Array | pa.ChunkedArray, width: int, fill: int = 0) -> np.ndarray:
    """Lists of whole numbers as rows of one length, short ones filled up."""
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    sizes = rows.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.full((len(rows), width), fill, np.int64)
    at = np.repeat(np.arange(len(sizes)), sizes)
    out[at, np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = rows.flatten().to_numpy(zero_copy_only=False)
    return out


def in_blocks(docs: DataFrame, text_col: str, size: int) -> DataFrame:
    """``docs`` with a block number; blocks hold about ``size`` bytes of text, one text is never cut."""
    total = docs.agg(F.sum(F.octet_length(text_col).cast("bigint"))).first()[0] or 0
    return docs.withColumn(BLOCK, F.pmod(F.xxhash64(*(c for c in docs.columns if c != BLOCK and docs.schema[c].dataType.typeName() != "map")), F.lit(total // size + 1)).cast("int"))


def ranges_of(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def split_ranges(keys: np.ndarray, ranges: int) -> list[np.ndarray]:
    """Positions of ``keys`` by the range that owns them, each in the order given."""
    part = (keys >> np.uint64(24)) % np.uint64(ranges)
    order = np.argsort(part, kind="stable")
    return np.split(order, np.searchsorted(part[order], np.arange(1, ranges)))


def joined(table: pa.Table, column: str, kind) -> np.ndarray:
    """The packed arrays of a column, one after the other."""
    parts = [np.frombuffer(x, kind) for x in table.column(column).to_pylist() if x]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def cut_like(values: np.ndarray, table: pa.Table, column: str, width: int) -> list[np.ndarray]:
    """``values`` in pieces as long as the packed arrays of a column, whose entries take ``width`` bytes."""
    sizes = [len(x) // width for x in table.column(column).to_pylist()]
    return np.split(values, np.cumsum(sizes)[:-1]) if sizes else []
