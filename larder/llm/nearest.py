"""Exact top-k search by inner product over an impact-ordered index.

Vectors are whole numbers. A block of the index keeps a posting for each vector
and dimension in segments by impact, the size of the component. Queries take
the segments of highest impact first and add them to the scores of all vectors
of the block. What a vector can still gain is bounded by the length of its
unread postings times that of the query's. Once this leaves few vectors that can
be among the k best, reading stops, and these get their exact score. If a
segment leaves more than a quarter of them, as on vectors without large components,
further ones would not pay, and all that is left is read in one go.

Blocks of the index and of the queries are gathered into cells as large as a task
can hold, and each cell of the index meets each cell of the queries in a task of
its own. The k best scores found so far in a task rule out vectors of the blocks
that follow, and only the k best of a cell leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.joins import top_k_per_group
from larder.llm.blocks import matrix_of

INDEX_ROWS = 4096
QUERY_ROWS = 512
SEGMENTS = 6
# Components in a cell: 131,072 vectors of 64 components.
CELL_NUMBERS = 1 << 23


def _impact_segments(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Postings from high to low impact: the dimensions that have any, their postings, and the length of each vector's unread rest."""
    size = np.abs(vectors)
    above = np.inf
    for level in [*(size.max(initial=0) * 0.62 ** np.arange(1, SEGMENTS)), -1]:
        held = (size < above) & (size >= level)
        used = np.flatnonzero(held.any(axis=0))
        yield used, np.where(held, vectors, 0)[:, used], np.sqrt(((vectors * (size < level)) ** 2).sum(axis=1))
        above = level


def exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact at any size; those beyond 64 bits become the nearest number that fits."""
    if vectors.shape[1] * float(np.abs(vectors).max(initial=0)) * float(np.abs(query).max(initial=0)) < 2**53:
        return np.rint(vectors.astype(np.float64) @ query.astype(np.float64)).astype(np.int64)
    limits = np.iinfo(np.int64)
    return np.clip(vectors.astype(object) @ query.astype(object), limits.min + 1, limits.max).astype(np.int64)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, score) of the k best ids of a block for each query, its own excepted, each by its best vector; ties go to smaller ids.

    Where k better ids are known from elsewhere, ``least`` holds the lowest of their scores for each query; vectors below it may be left out.
    """
    order = np.argsort(ids, kind="stable")
    ids, whole = ids[order], vectors[order]
    vectors, asked = whole.astype(np.float64), queries.astype(np.float64)
    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])[: len(ids)])
    score = np.zeros((len(queries), len(ids)))
    own = query_ids[:, None] == ids[None, :]
    length, reach = np.sqrt((asked**2).sum(axis=1)), np.sqrt((vectors**2).sum(axis=1))
    open_ = np.arange(len(queries))
    members: list[tuple[int, np.ndarray]] = []
    best = min(k, len(first))
    least = np.full(len(queries), -np.inf) if least is None else least
    segments = _impact_segments(vectors)
    for used, held, rest in segments:
        score[open_] += asked[np.ix_(open_, used)] @ held.T
        # What is unread, and what rounding may have cost.
        slack = length[open_, None] * (rest + 1e-12 * reach)[None, :] + 1e-6
        possible = _possible(score[open_], slack, own[open_], first, best, least[open_])
        left = possible.sum(axis=1)
        # Few enough to score exactly, or all postings read.
        done = (left <= 4 * k) | (not rest.any())
        members += [(int(q), np.flatnonzero(p)) for q, p in zip(open_[done], possible[done])]
        idle = ~done & (left > 0.25 * len(ids))
        if idle.any():
            score[open_[idle]] = asked[open_[idle]] @ vectors.T
            possible = _possible(score[open_[idle]], length[open_[idle], None] * 1e-12 * reach[None, :] + 1e-6, own[open_[idle]], first, best, least[open_[idle]])
            members += [(int(q), np.flatnonzero(p)) for q, p in zip(open_[idle], possible)]
        open_ = open_[~done & ~idle]
        if not len(open_):
            break
    found = []
    for q, near in members:
        if not len(near):
            continue
        exact = exact_scores(whole[near], queries[q])
        top = np.lexsort((ids[near], -exact))
        top = top[np.sort(np.unique(ids[near][top], return_index=True)[1])[:k]]
        found.append((np.full(len(top), query_ids[q]), ids[near][top], exact[top]))
    return tuple(np.concatenate([f[i] for f in found]).astype(np.int64) if found else np.zeros(0, np.int64) for i in range(3))


def _possible(score: np.ndarray, slack: np.ndarray, own: np.ndarray, first: np.ndarray, best: int, least: np.ndarray) -> np.ndarray:
    """Which vectors can be among the ``best`` ids and reach ``least``, if scores are off by ``slack`` at most; ``first`` marks where each id begins."""
    if np.isfinite(least).all():
        return (score + slack >= least[:, None]) & ~own
    low = np.where(own, -np.inf, score - slack)
    if len(first) < low.shape[1]:
        low = np.maximum.reduceat(low, first, axis=1)
    least = np.maximum(least, np.partition(low, -best, axis=1)[:, -best])
    return (score + slack >= least[:, None]) & ~own


def best_of(found: tuple[np.ndarray, np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best ids of each query among (query, id, score), each by its best score, from high to low."""
    query, ids, score = found
    order = np.lexsort((-score, ids, query))
    query, ids, score = query[order], ids[order], score[order]
    order = np.flatnonzero(np.concatenate([[True], (query[1:] != query[:-1]) | (ids[1:] != ids[:-1])])[: len(query)])
    order = order[np.lexsort((ids[order], -score[order], query[order]))]
    order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]
    return query[order], ids[order], score[order]


def search_cell(index: list[tuple[np.ndarray, np.ndarray]], query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, score) of the k best ids of all (ids, vectors) blocks for each query."""
    found = tuple(np.zeros(0, np.int64) for _ in range(3))
    for ids, vectors in index:
        # Queries with k results can only gain from scores at least as high as their last.
        last = np.searchsorted(found[0], query_ids, side="right") - 1
        full = last - np.searchsorted(found[0], query_ids) == k - 1
        least = np.full(len(query_ids), -np.inf)
        least[full] = found[2][last[full]]
        more = search_block(ids, vectors, query_ids, queries, k, least)
        found = best_of(tuple(np.concatenate(pair) for pair in zip(found, more)), k)
    return found


def _packed(rows: DataFrame, blocks: int, width: int) -> DataFrame:
    """``blocks`` blocks of vectors, each one row of packed numbers that take as many bytes as the largest needs."""

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        ids, vectors = table.column("id").to_numpy().astype(np.int64), matrix_of(table.column("vector"), width)
        order = np.lexsort((*vectors.T[::-1], ids))
        # Equal rows are in one block and next to each other; the first of them counts.
        order = order[np.concatenate([[True], (ids[order][1:] != ids[order][:-1]) | (vectors[order][1:] != vectors[order][:-1]).any(axis=1)])]
        largest = max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)))
        kind = np.dtype(next((t for t in (np.int8, np.int16, np.int32) if largest <= np.iinfo(t).max), np.int64))
        return pa.table({"block": key[0:1], "ids": [ids[order].tobytes()], "kind": [kind.str], "vectors": [vectors[order].astype(kind).tobytes()]})

    split = rows.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int"))
    return split.groupBy("block").applyInArrow(pack, "block int, ids binary, kind string, vectors binary")


def _unpacked(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """(ids, vectors) of each packed block."""
    blocks = []
    for row in table.select(["ids", "kind", "vectors"]).to_pylist():
        ids = np.frombuffer(row["ids"], np.int64)
        blocks.append((ids, np.frombuffer(row["vectors"], row["kind"]).reshape(len(ids), -1)))
    return blocks


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the k ids whose vectors have the highest inner product with each query's.

    Components x count as floor(``scale`` * x). A vector with the query's own id
    is no candidate; ties go to smaller ids. Vectors that are NULL, empty or hold a
    NULL or non-finite component take no part, nor do rows with a NULL id; missing components of
    shorter vectors count as 0. Components and scores beyond 64 bits count as the nearest number that fits. Repeated
    rows count once. Different vectors with one id all take part, as candidates and as
    queries, and the best score counts. Fewer candidates than k give fewer rows.
    """

    def whole(rows: DataFrame) -> DataFrame:
        sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        numbers = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
        return rows.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & sound).select(F.col(id_col).alias("id"), numbers.alias("vector"))

    def size(rows: DataFrame) -> tuple[int, int]:
        n, longest = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
        return n, longest or 0

    index, asked = whole(vectors), whole(queries)
    (rows, longest), (query_rows, longest_query) = size(index), size(asked)
    width = max(longest, longest_query)
    blocks, query_blocks = rows // INDEX_ROWS + 1, query_rows // QUERY_ROWS + 1
    # As few cells as fit a task, since each is sent to all cells of the other side, but enough to keep all tasks busy.
    tasks = 2 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    query_cells = query_rows * width // CELL_NUMBERS + 1
    cells = max(rows * width // CELL_NUMBERS + 1, min(blocks, tasks // query_cells))

    def dealt(packed: DataFrame, own: str, own_cells: int, other: str, other_cells: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_cells - 1))).alias(other)
        packed = packed.select("ids", "kind", "vectors", (F.col("block") % own_cells).alias(own), every)
        # A fixed number: packed rows are small for the work they bring, and must not be gathered into a few tasks.
        return packed.repartition(2 * own_cells * other_cells, "cell", "query_cell").groupBy("cell", "query_cell")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        held = _unpacked(left)
        parts = [search_cell(held, query_ids, wanted, k) for query_ids, wanted in _unpacked(right)]
        columns = (np.concatenate([np.zeros(0, np.int64), *(p[i] for p in parts)]) for i in range(3))
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    left = dealt(_packed(index, blocks, width), "cell", cells, "query_cell", query_cells)
    right = dealt(_packed(asked, query_blocks, width), "query_cell", query_cells, "cell", cells)
    found = left.cogroup(right).applyInArrow(search, "query_id bigint, id bigint, score bigint")
    found = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    best = top_k_per_group(found, ["query_id"], [F.desc("score"), F.asc("id")], k)
    return best.select("query_id", "rank", F.col("id").alias(id_col), "score")
