"""Exact copies of texts, found in Patricia tries.

A text's key is its length, the start of its SHA-256 and then the text itself.
Every task first inserts its own texts, so copies within a task travel once.
The distinct texts go to owners by length and hash, sorted, and each owner
inserts them whole into a compressed radix trie whose leaves keep the best
identifier and the number of copies. As keys arrive in order, a subtree is
complete once the next length and hash begin: it is answered and dropped, and
Spark's sort keeps on disk what an owner has not reached.
"""

from __future__ import annotations

import hashlib
import itertools
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import work_dir

# Distinct text that a task holds before it hands it on.
HELD_BYTES = 32 << 20
HEAD = 16


class Leaf:
    """A distinct text: its key and whatever the trie's user keeps with it."""

    __slots__ = ("entry", "key")

    def __init__(self, key: bytes):
        self.key, self.entry = key, None


class Trie:
    """A Patricia trie over keys of which none begins another: a branch stores only where its keys part."""

    def __init__(self) -> None:
        self.root: Leaf | tuple[int, dict] | None = None

    def insert(self, key: bytes) -> Leaf:
        """The leaf of ``key``, new or old."""
        if self.root is None:
            self.root = Leaf(key)
            return self.root
        # Any leaf below the last branch that fits shows where the key leaves the trie.
        node = self.root
        while type(node) is tuple:
            at, ways = node
            node = ways.get(key[at] if at < len(key) else -1) or next(iter(ways.values()))
        if node.key == key:
            return node
        parts = _first_difference(node.key, key)
        leaf, above, below = Leaf(key), None, self.root
        while type(below) is tuple and below[0] < parts:
            above, below = below, below[1][key[below[0]]]
        if type(below) is tuple and below[0] == parts:
            below[1][key[parts]] = leaf
            return leaf
        branch = (parts, {node.key[parts]: below, key[parts]: leaf})
        if above is None:
            self.root = branch
        else:
            above[1][key[above[0]]] = branch
        return leaf

    def leaves(self) -> Iterator[Leaf]:
        open_ = [self.root] if self.root else []
        while open_:
            node = open_.pop()
            if type(node) is tuple:
                open_.extend(node[1].values())
            else:
                yield node


def _first_difference(a: bytes, b: bytes) -> int:
    """Position of the first byte in which two keys differ, of which none begins the other."""
    low, step = 0, 64
    while a[low : low + step] == b[low : low + step]:
        low, step = low + step, 2 * step
    while step > 1:
        half = step // 2
        if a[low : low + half] == b[low : low + half]:
            low, step = low + half, step - half
        else:
            step = half
    return low


def text_key(text: bytes, digest: bytes) -> bytes:
    return len(text).to_bytes(8, "big") + digest[: HEAD - 8] + text


def _local_texts(id_type: pa.DataType, largest: bool, held_bytes: int):
    """Per task: each distinct text once, with its ids, best first, NULL last."""

    def told(trie: Trie, groups: Iterator[int]) -> pa.RecordBatch:
        leaves = list(trie.leaves())
        ids = [sorted((i for i in leaf.entry[1] if i is not None), reverse=largest) + [i for i in leaf.entry[1] if i is None] for leaf in leaves]
        columns = {
            "local": pa.array(itertools.islice(groups, len(leaves)), pa.int64()),
            "text": pa.array([leaf.key[HEAD:] for leaf in leaves], pa.binary()),
            "digest": pa.array([leaf.entry[0] for leaf in leaves], pa.binary()),
            "ids": pa.array(ids, pa.list_(id_type)),
        }
        return pa.RecordBatch.from_pydict(columns)

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        groups = itertools.count(TaskContext.get().partitionId() << 40)
        trie, held = Trie(), 0
        for batch in batches:
            for row_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_buffer().to_pybytes() if text.is_valid else b""
                digest = hashlib.sha256(text).digest()
                leaf = trie.insert(text_key(text, digest))
                if leaf.entry is None:
                    leaf.entry = (digest, [])
                    held += len(text) + 400
                leaf.entry[1].append(row_id)
                if held > held_bytes:
                    yield told(trie, groups)
                    trie, held = Trie(), 0
        if trie.root:
            yield told(trie, groups)

    return texts


def _owned_texts(id_type: pa.DataType, largest: bool):
    """Per owner: what each task's text belongs to. Rows come ordered by length and hash."""

    def better(a: tuple, b: tuple) -> bool:
        if a[0] is None or b[0] is None or a[0] == b[0]:
            return (a[0] is None, a[1]) < (b[0] is None, b[1])
        return (a[0] > b[0]) == largest

    def answers(leaves: list[Leaf]) -> pa.RecordBatch:
        rows = [(local, leaf.entry[0][0], leaf.entry[1], local == leaf.entry[0][1]) for leaf in leaves for local in leaf.entry[2]]
        kinds = {"local": pa.int64(), "keep_id": id_type, "group_size": pa.int64(), "keeps": pa.bool_()}
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds.values())], list(kinds))

    def owned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie()
        for batch in batches:
            key = b""
            for local, text, digest, best, copies in zip(*(c.to_pylist() for c in batch.columns[:5])):
                key = text_key(text, digest)
                leaf = trie.insert(key)
                if leaf.entry is None:
                    leaf.entry = [(best, local), 0, []]
                elif better((best, local), leaf.entry[0]):
                    leaf.entry[0] = (best, local)
                leaf.entry[1] += copies
                leaf.entry[2].append(local)
            # More of the last length and hash may follow; everything before them is complete.
            leaves, trie = list(trie.leaves()), Trie()
            for leaf in leaves:
                if leaf.key[:HEAD] == key[:HEAD]:
                    trie.insert(leaf.key).entry = leaf.entry
            yield answers([leaf for leaf in leaves if leaf.key[:HEAD] != key[:HEAD]])
        yield answers(list(trie.leaves()))

    return owned


def find_exact_copies(docs: DataFrame, largest: bool = True, id_col: str = "doc_id", text_col: str = "text", held_bytes: int = HELD_BYTES) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for each row of ``docs``.

    Texts are equal if they are the same byte for byte; NULL counts as empty. Of
    equal texts exactly one row is kept, one with the largest id, or the smallest if not
    ``largest``. Rows without an id come last, and of rows with one id and text any may stay.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    id_type = rows.select("id").limit(0).toArrow().schema.field("id").type
    # Read twice, the second time without the texts.
    path = work_dir(spark, f"exact_copies/{uuid.uuid4().hex}")
    rows.mapInArrow(_local_texts(id_type, largest, held_bytes), f"local bigint, text binary, digest binary, ids array<{kind}>").write.parquet(path)
    local = spark.read.parquet(path)
    sent = local.select("local", "text", "digest", F.get("ids", F.lit(0)).alias("best"), F.size("ids").alias("copies"), F.octet_length("text").alias("n_bytes"), F.substring("digest", 1, HEAD - 8).alias("head"))
    sent = sent.repartition("n_bytes", "head").sortWithinPartitions("n_bytes", "head")
    owned = sent.mapInArrow(_owned_texts(id_type, largest), f"local bigint, keep_id {kind}, group_size bigint, keeps boolean")
    told = local.select("local", "digest", F.posexplode("ids").alias("place", "id")).join(owned, "local")
    return told.select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("keeps") & (F.col("place") == 0)).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def without_exact_copies(docs: DataFrame, largest: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text, chosen as in ``find_exact_copies``."""
    stay = find_exact_copies(docs, largest, id_col, text_col).where("kept").select(F.struct(F.col(id_col).alias("id"), "text_sha256").alias("row"))
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256).alias("text_sha256")
    whole = docs.select(F.struct("*").alias("doc"), F.struct(F.col(id_col).alias("id"), digest).alias("row"))
    return whole.dropDuplicates(["row"]).join(stay, "row", "left_semi").select("doc.*")
