"""Hard negatives: rows of other labels that score just below an anchor's positives.

The search runs on a multiway hyperplane tree. Every vector belongs to its
nearest split point, and each split point keeps the least and greatest distance to
the vectors of each of its siblings. A window of scores is an annulus around
the anchor; by the triangle inequality, a subtree whose distance range misses
the annulus holds nothing in the window. Inner products become distances by one more
component, which gives all indexed vectors the same length.

The root's split points come from a sample and deal the rows into subtrees, and
subtrees into blocks. Each block grows its own tree down to leaves, which score
all their vectors exactly. As results fill up, the annulus narrows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.joins import top_k_per_group
from larder.llm.blocks import matrix_of
from larder.session import checkpoint_dir

BLOCK_ROWS = 4096
ANCHOR_ROWS = 1024
LEAF_ROWS = 512
WAYS = 8
# The root has at most this many split points, chosen among so many sampled rows.
ROOT_WAYS = 32
ROOT_SAMPLE = 1024
# Labels are dealt into this many groups, so that a search for one label reads few others.
LABEL_GROUPS = 16
_LEAST, _MOST = np.iinfo(np.int64).min + 1, np.iinfo(np.int64).max


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1)[None, :] - 2 * (a @ b.T), 0))


def spread_points(points: np.ndarray, ways: int) -> np.ndarray:
    """Up to ``ways`` different points, each the one farthest from those before it."""
    picks, gap = [0], distances(points, points[:1])[:, 0]
    while len(picks) < ways and gap.max() > 1e-6 * (1 + np.abs(points).max()):
        picks.append(int(gap.argmax()))
        gap = np.minimum(gap, distances(points, points[picks[-1:]])[:, 0])
    return points[picks]


@dataclass
class Split:
    """Split points and, for each (split point, subtree), the range of distances between them."""

    points: np.ndarray
    near: np.ndarray
    far: np.ndarray

    def survivors(self, anchors: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
        """(anchor, subtree): whether the subtree may hold a vector between ``inner`` and ``outer`` from the anchor."""
        gap = distances(anchors, self.points)[:, :, None]
        slack = 1e-6 * (1 + gap.max(initial=0) + np.abs(self.far[np.isfinite(self.far)]).max(initial=0))
        least = np.maximum(self.near - gap, gap - self.far).max(axis=1)
        most = (gap + self.far).min(axis=1)
        return (least <= outer[:, None] + slack) & (most >= inner[:, None] - slack)


def grow(points: np.ndarray, rows: np.ndarray, leaf_rows: int = LEAF_ROWS) -> tuple[Split, list] | np.ndarray:
    """The tree over ``rows`` of ``points``: a leaf of row numbers, or a split and its subtrees."""
    if len(rows) <= leaf_rows:
        return rows
    picks = spread_points(points[rows[:: len(rows) // (8 * WAYS) + 1]], WAYS)
    gap = distances(points[rows], picks)
    owner = gap.argmin(axis=1)
    parts = [owner == j for j in range(len(picks)) if (owner == j).any()]
    if len(parts) == 1:
        return rows
    ranges = [np.stack([f(gap[p], axis=0) for p in parts], axis=1) for f in (np.min, np.max)]
    return Split(picks, *ranges), [grow(points, rows[p], leaf_rows) for p in parts]


class WindowSearch:
    """The ``k`` best scores of one block in each window of each anchor.

    Anchors have up to W windows (low, high) of scores; an unused window has low
    above high. ``same`` tells whether candidates share the anchor's label or differ from it.
    """

    def __init__(self, block: dict, anchors: dict, k: int, reach: float, same: bool, leaf_rows: int = LEAF_ROWS):
        self.block, self.anchors, self.k, self.same = block, anchors, k, same
        self.low, self.high = anchors["low"], anchors["high"]
        self.floor, self.top = self.low.min(axis=1), self.high.max(axis=1)
        whole, asked = (b["vectors"].astype(np.float64) for b in (block, anchors))
        self.exact = whole.shape[1] * np.abs(whole).max(initial=0) * np.abs(asked).max(initial=0) < 2**53
        self.points = np.column_stack([whole, np.sqrt(np.maximum(reach**2 - (whole**2).sum(axis=1), 0))])
        self.asked = np.column_stack([asked, np.zeros(len(asked))])
        self.size = (asked**2).sum(axis=1) + reach**2
        self.found = tuple(np.zeros(0, np.int64) for _ in range(4))
        self.scored = 0
        self.visit(grow(self.points, np.arange(len(whole)), leaf_rows), np.flatnonzero((self.low <= self.high).any(axis=1)))

    def radius(self, score: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.size[at] - 2 * score[at].astype(np.float64), 0))

    def visit(self, node, at: np.ndarray) -> None:
        """Search a node for the anchors ``at``."""
        if not len(at):
            return
        if isinstance(node, np.ndarray):
            self.score(node, at)
            return
        split, subtrees = node
        for j, subtree in enumerate(subtrees):
            # Asked again for each subtree, as earlier ones may have narrowed the annulus.
            open_ = split.survivors(self.asked[at], self.radius(self.top, at), self.radius(self.floor, at))[:, j]
            self.visit(subtree, at[open_])

    def products(self, at: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if self.exact:
            return self.asked[at] @ self.points[rows].T
        whole = self.anchors["vectors"][at].astype(object) @ self.block["vectors"][rows].astype(object).T
        return np.clip(whole, _LEAST, _MOST).astype(np.int64)

    def score(self, rows: np.ndarray, at: np.ndarray) -> None:
        self.scored += len(rows) * len(at)
        scores = self.products(at, rows)
        fits = (self.anchors["labels"][at][:, None] == self.block["labels"][rows]) == self.same
        fits &= (self.anchors["ids"][at][:, None] != self.block["ids"][rows]) & (scores >= self.floor[at, None]) & (scores <= self.top[at, None])
        if len(rows) > self.k and self.low.shape[1] == 1:
            # With one window, only the best k of the leaf can count.
            ranked = np.where(fits, scores, _LEAST)
            fits &= scores >= np.partition(ranked, -self.k, axis=1)[:, -self.k, None]
        q, row = np.nonzero(fits)
        if not len(q):
            return
        score, q = scores[q, row].astype(np.int64), at[q]
        one, window = np.nonzero((score[:, None] >= self.low[q]) & (score[:, None] <= self.high[q]))
        self.keep(q[one], window, score[one], self.block["ids"][rows][row[one]])

    def keep(self, *new: np.ndarray) -> None:
        q, window, score, ids = (np.concatenate(pair) for pair in zip(self.found, new))
        order = np.lexsort((ids, -score, window, q))
        group = (q * self.low.shape[1] + window)[order]
        place = np.arange(len(order)) - np.searchsorted(group, group)
        self.found = tuple(x[order[place < self.k]] for x in (q, window, score, ids))
        full = order[place == self.k - 1]
        bar = self.low.copy()
        bar[q[full], window[full]] = score[full]
        self.floor = np.where(self.low <= self.high, bar, _MOST).min(axis=1)


def _lifted(vectors: np.ndarray, reach: float) -> np.ndarray:
    """Indexed vectors with the component that makes them all ``reach`` long."""
    vectors = vectors.astype(np.float64)
    return np.column_stack([vectors, np.sqrt(np.maximum(reach**2 - (vectors**2).sum(axis=1), 0))])


def _packed(rows: DataFrame, unit: str, width: int, windows: int = 0) -> DataFrame:
    """The rows of each ``unit`` as one row of packed numbers; with ``windows``, also their bounds."""
    bounds = {"low": 1, "high": 0} if windows else {}

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        packed = {c: [table[c].to_numpy().tobytes()] for c in ("key", "id", "label")}
        packed |= {"vector": [matrix_of(table["vector"], width).tobytes()]} | {c: [matrix_of(table[c], windows, fill).tobytes()] for c, fill in bounds.items()}
        return pa.table({unit: pa.array([key[0].as_py()], pa.int64()), **packed})

    return rows.groupBy(unit).applyInArrow(pack, ", ".join([f"{unit} bigint", *(f"{c} binary" for c in ("key", "id", "label", "vector", *bounds))]))


def _search(blocks: DataFrame, packs: DataFrame, pairs: DataFrame, k: int, reach: float, same: bool) -> DataFrame:
    """(key, anchor_id, window, id, score): the best of every block that a pack of anchors is paired with."""
    names = {"vector": "vectors", "id": "ids", "label": "labels", "low": "low", "high": "high", "key": "keys"}

    def opened(row: dict, prefix: str) -> dict:
        arrays = {name: np.frombuffer(row[prefix + c], np.int64) for c, name in names.items() if prefix + c in row}
        return {n: a.reshape(len(arrays["ids"]), -1) if n in ("vectors", "low", "high") else a for n, a in arrays.items()}

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                anchors = opened(row, "asked_")
                q, window, score, ids = WindowSearch(opened(row, ""), anchors, k, reach, same).found
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchors["keys"][q], anchors["ids"][q], window, ids, score)], ["key", "anchor_id", "window", "id", "score"])

    asked = packs.select("pack", *(F.col(c).alias(f"asked_{c}") for c in packs.columns if c != "pack"))
    met = pairs.join(asked, "pack").join(blocks, "block").repartition(2 * int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return met.mapInArrow(search, "key bigint, anchor_id bigint, window bigint, id bigint, score bigint")


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100, scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the ``positives`` best-scoring rows of its own label; each
    gets the ``negatives`` best of the other labels that score from ``least`` to
    ``most`` percent of it. Scores are inner products, a component x counting as
    floor(``scale`` * x); ties go to smaller ids. Rows with a NULL id, label or vector, or a
    NULL or non-finite component, take no part. Missing components of shorter vectors count as 0.
    Rows equal in all three columns count once. Different rows with one id all take part,
    but not with each other, and the results of such anchors stand side by side. Components and scores
    beyond 64 bits count as the nearest number that fits.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)

    def whole(rows: DataFrame) -> DataFrame:
        sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        numbers = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
        rows = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & sound)
        rows = rows.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(label_col).alias("label"), numbers.alias("vector"))
        return rows.withColumn("key", F.xxhash64("id", "label", "vector")).withColumn("part", F.pmod("label", F.lit(LABEL_GROUPS)))

    rows = whole(vectors)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    count, width, reach = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0)), F.coalesce(F.max(length), F.lit(0.0))).first()
    asked = whole(anchors).distinct()
    asked_count, asked_width = asked.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(width, asked_width)

    sample = rows.orderBy(F.xxhash64("vector")).limit(ROOT_SAMPLE).select("vector").toArrow()["vector"]
    sampled = _lifted(matrix_of(sample, width), reach) if len(sample) else np.zeros((1, width + 1))
    points = spread_points(sampled, min(ROOT_WAYS, count // (LABEL_GROUPS * BLOCK_ROWS) + 1))
    ways = len(points)

    def deal(batches):
        for batch in batches:
            gap = distances(_lifted(matrix_of(batch["vector"], width), reach), points)
            yield batch.append_column("subtree", pa.array(gap.argmin(axis=1))).append_column("gap", pa.array(list(gap), pa.list_(pa.float64())))

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(deal, "id bigint, label bigint, vector array<bigint>, key bigint, part bigint, subtree bigint, gap array<double>")

    # Per subtree and group of labels, so at most ROOT_WAYS * LABEL_GROUPS rows; the ranges at most ROOT_WAYS squared.
    ranges = [f(F.get("gap", F.lit(i))) for f in (F.min, F.max) for i in range(ways)]
    regions = dealt(rows).groupBy("part", "subtree").agg(F.count("*").alias("rows"), F.array(*ranges[:ways]).alias("near"), F.array(*ranges[ways:]).alias("far")).toArrow().to_pylist()
    near, far = np.full((ways, ways), np.inf), np.full((ways, ways), -np.inf)
    for region in regions:
        j = region["subtree"]
        near[:, j], far[:, j] = np.minimum(near[:, j], region["near"]), np.maximum(far[:, j], region["far"])
    root = Split(points, near, far)

    sizes = spark.createDataFrame([(r["part"], r["subtree"], r["rows"] // BLOCK_ROWS + 1) for r in regions], "part bigint, subtree bigint, chunks bigint")
    number = (F.pmod("key", "chunks") * ROOT_WAYS + F.col("subtree")) * LABEL_GROUPS + F.col("part")
    blocks = _packed(dealt(rows.distinct()).drop("gap").join(F.broadcast(sizes), ["part", "subtree"]).withColumn("block", number), "block", width).checkpoint()

    def paired(packs: DataFrame, regions: int, region_of_block) -> DataFrame:
        return blocks.select("block", region_of_block.alias("region")).join(packs.select("pack", (F.col("pack") % regions).alias("region")), "region").select("block", "pack")

    heaps = asked_count // (4 * ANCHOR_ROWS) + 1
    everything = asked.withColumn("low", F.array(F.lit(_LEAST))).withColumn("high", F.array(F.lit(_MOST)))
    packs = _packed(everything.withColumn("pack", F.pmod("key", F.lit(heaps)) * LABEL_GROUPS + F.col("part")), "pack", width, 1).checkpoint()
    same = _search(blocks, packs, paired(packs, LABEL_GROUPS, F.col("block") % LABEL_GROUPS), positives, reach, True)
    best = top_k_per_group(same, ["key"], [F.desc("score"), F.asc("id")], positives)
    best = best.select("key", (F.col("rank") - 1).cast("bigint").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()

    def percent(share: int, whole_number) -> F.Column:
        bound = whole_number(F.col("positive_score").cast("decimal(20,0)") * share / 100)
        return F.least(F.greatest(bound, F.lit(_LEAST)), F.lit(_MOST)).cast("bigint")

    windows = best.select("key", F.struct("window", percent(least, F.ceil).alias("low"), percent(most, F.floor).alias("high")).alias("one"))
    windows = windows.groupBy("key").agg(F.sort_array(F.collect_list("one")).alias("all")).select("key", "all.low", "all.high")

    def route(batches):
        for batch in batches:
            vectors = matrix_of(batch["vector"], width).astype(np.float64)
            size = (vectors**2).sum(axis=1) + reach**2
            low, high = matrix_of(batch["low"], positives, _MOST), matrix_of(batch["high"], positives, _LEAST)
            inner, outer = (np.sqrt(np.maximum(size - 2.0 * s, 0)) for s in (high.max(axis=1), low.min(axis=1)))
            at, subtree = np.nonzero(root.survivors(np.column_stack([vectors, np.zeros(len(vectors))]), inner, outer))
            yield batch.take(pa.array(at)).append_column("subtree", pa.array(subtree))

    routed = asked.drop("part").join(windows, "key").select("key", "id", "label", "vector", "low", "high")
    routed = routed.mapInArrow(route, "key bigint, id bigint, label bigint, vector array<bigint>, low array<bigint>, high array<bigint>, subtree bigint")
    heaps = asked_count // ANCHOR_ROWS + 1
    packs = _packed(routed.withColumn("pack", F.pmod("key", F.lit(heaps)) * ROOT_WAYS + F.col("subtree")), "pack", width, positives).checkpoint()
    others = _search(blocks, packs, paired(packs, ROOT_WAYS, F.floor(F.col("block") / LABEL_GROUPS) % ROOT_WAYS), negatives, reach, False)
    found = top_k_per_group(others, ["key", "window"], [F.desc("score"), F.asc("id")], negatives).join(best, ["key", "window"])
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
