"""Pack documents into training sequences of several permitted lengths by best fit.

Longest first, a document goes into the open sequence that it fills best. If none
has room, a new one is opened. Once all are placed, every sequence shrinks to the
shortest permitted length for its contents. Which length is best to open depends on
what the other documents can fill, so all are packed once for each way to choose it,
and the packing whose sequences cost least is kept.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Documents packed together in one task; more would hardly fill sequences better.
GROUP = 20_000
# Bytes of text packed together in one task.
GROUP_BYTES = 64 << 20
# Permitted lengths in tokens with the cost of a sequence of each, which grows faster than its length.
LENGTHS = {2048: 2048 + 256, 4096: 4096 + 512, 8192: 8192 + 2048}


def best_fit(sizes: list[int], lengths: dict[int, float]) -> tuple[list[int], list[int], list[int]]:
    """(sequence, offset) of each size and the length of each sequence. No size may exceed the longest length."""
    permitted = sorted(lengths)
    # The length to open by the shortest one that holds the document: the cheapest for each token, or at least a given one.
    ways = [{n: min((m for m in permitted if m >= n), key=lambda m: lengths[m] / m) for n in permitted}]
    for least in permitted:
        if (way := {n: max(n, least) for n in permitted}) not in ways:
            ways.append(way)
    return min((_best_fit(sizes, permitted, way) for way in ways), key=lambda packed: sum(lengths[n] for n in packed[2]))


def _best_fit(sizes: list[int], permitted: list[int], opens: dict[int, int]) -> tuple[list[int], list[int], list[int]]:
    room: dict[int, list[int]] = {}  # open sequences by free space
    spaces: list[int] = []
    place, offset, opened, filled = [0] * len(sizes), [0] * len(sizes), [], []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[i]
        at = bisect_left(spaces, size)
        if at < len(spaces):
            space = spaces[at]
            own = room[space].pop()
            if not room[space]:
                del room[space], spaces[at]
        else:
            space = opens[permitted[bisect_left(permitted, size)]]
            own = len(opened)
            opened.append(space)
            filled.append(0)
        place[i], offset[i] = own, filled[own]
        filled[own] += size
        if left := space - size:
            if left not in room:
                room[left] = []
                insort(spaces, left)
            room[left].append(own)
    return place, offset, [permitted[bisect_left(permitted, n)] for n in filled]


def _character_start(data: Column, at: Column) -> Column:
    """``at``, a number of bytes of UTF-8 text, or the up to three fewer that split no character."""
    inside = lambda back: F.substring(data, at - back + 1, F.lit(1)).between(F.unhex(F.lit("80")), F.unhex(F.lit("BF")))
    return at - F.when(at <= 0, 0).when(~inside(0), 0).when(~inside(1), 1).when(~inside(2), 2).otherwise(3)


def pack_documents(docs: DataFrame, tokens: Column, lengths: dict[int, float] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, n_tokens, sequence, start, sequence_length, text): what each training sequence holds.

    A sequence is its rows' texts by start; they are written next to each other in
    this order. Documents longer than the longest sequence are cut into pieces of that
    length and a rest; their texts, joined by piece, give the document's text. Rows
    without tokens (NULL, empty) take no room and come back with NULL for the
    sequence. Repeated rows are packed as often as given.
    """
    lengths = lengths or LENGTHS
    longest = max(lengths)
    sized = docs.select(F.col(id_col).alias("id"), F.greatest(F.coalesce(tokens, F.lit(0)), F.lit(0)).cast("bigint").alias("tokens"), F.col(text_col).cast("binary").alias("data"))
    last = F.greatest(F.ceil(F.col("tokens") / longest) - 1, F.lit(0)).cast("int")
    cut = sized.select("id", F.explode(F.sequence(F.lit(0), last)).alias("piece"), "tokens", "data")
    # Bytes are shared out among the pieces like tokens. Texts of up to 2 GB fit the numbers.
    size = F.octet_length("data").cast("bigint")
    edge = lambda piece: _character_start(F.col("data"), F.least(F.floor(size * piece * longest / F.greatest("tokens", F.lit(1))), size).cast("int"))
    own = F.substring("data", F.col("from") + 1, F.col("to") - F.col("from")).cast("string")
    whole = F.col("tokens") <= longest
    pieces = cut.withColumns({"from": F.when(whole, 0).otherwise(edge(F.col("piece"))), "to": F.when(whole, size.cast("int")).otherwise(edge(F.col("piece") + 1))}).select(
        "id", "piece", F.least(F.col("tokens") - F.col("piece") * longest, F.lit(longest)).cast("int").alias("n_tokens"), own.alias("text")
    )
    rows, held = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(text_col).cast("bigint")), F.lit(0))).first()
    groups = max(rows // GROUP, held // GROUP_BYTES) + 1
    group = F.pmod(F.xxhash64("id", "piece", "n_tokens", "text"), F.lit(groups)).cast("int")

    def packed(key: tuple, table: pa.Table) -> pa.Table:
        # The order of arrival must not matter when a task runs again.
        table = table.sort_by([("n_tokens", "descending"), ("id", "ascending"), ("piece", "ascending"), ("text", "ascending")])
        place, offset, length = best_fit(table.column("n_tokens").to_pylist(), lengths)
        sequence = [(key[0].as_py() << 32) + p for p in place]
        columns = [table.column("id"), table.column("piece"), table.column("n_tokens"), pa.array(sequence, pa.int64()), pa.array(offset, pa.int32()), pa.array([length[p] for p in place], pa.int32()), table.column("text")]
        return pa.table(columns, names).sort_by([("sequence", "ascending"), ("start", "ascending")])

    names = [id_col, "piece", "n_tokens", "sequence", "start", "sequence_length", "text"]
    schema = f"`{id_col}` {dict(docs.dtypes)[id_col]}, piece int, n_tokens int, sequence bigint, start int, sequence_length int, text string"
    filled = pieces.where("n_tokens > 0").withColumn("_group", group).groupBy("_group").applyInArrow(packed, schema)
    nothing = F.lit(None)
    empty = pieces.where("n_tokens = 0").select(
        F.col("id").alias(id_col), "piece", "n_tokens", nothing.cast("bigint").alias("sequence"), nothing.cast("int").alias("start"), nothing.cast("int").alias("sequence_length"), "text"
    )
    return filled.unionByName(empty)


def token_estimate(text: Column) -> Column:
    """Tokens of a text at four bytes each, rounded up, and one for its end; 0 for NULL and empty texts."""
    return F.when(F.octet_length(text) > 0, F.ceil(F.octet_length(text) / 4) + 1).otherwise(0)
