"""Near-duplicate documents: an exact Jaccard join on word shingles through parity sketches.

A document's sketch is a row of 64-bit words. Each of its shingles picks one
word by its leading bits and is XORed into it, so every bit is the parity of
the shingles that set it and one shingle changes one word only: the number of
words in which two sketches differ is a lower bound of the symmetric
difference of the two sets. At a similarity of t a document of n shingles
differs from a partner in at most (1 - t) / t * n of them, which leaves some
sketch words equal. The sketch length depends on a size band, and a document
enters the band of every partner size it may meet.

1. Every sketch word travels to the task that owns its hash range, packed in
   arrays. The task reports words that different sets share, and how often.
2. A document that shares too few words for any partner drops out. Of the
   others, the rarest words that a partner must share name the candidates; a
   passage that many documents carry comes last and so names none.
3. Candidates form clusters. All links of a cluster lie inside it and are
   counted exactly on the shingle sets, between blocks of at most about
   ``BLOCK`` documents, so that no task takes a whole large cluster.

Identical sets travel as one class from step 1 on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.words import mix, shingle_sets, text_slices
from larder.operators.graph import connected_components
from larder.session import checkpoint_dir

# Sets below this size use every shingle as a word of its own.
PLAIN = 256
# Documents compared with each other or another block in one task.
BLOCK = 128
# Sketch words packed before they are sent on.
PACKED = 2_000_000
MEMBER_BITS = 1 << 23

_KEY_BITS = 40


def near_duplicate_components(docs: DataFrame, similarity: int = 75, id_col: str = "doc_id", text_col: str = "text", length: int = 5) -> DataFrame:
    """(id, n_shingles, component_id) per row of ``docs``.

    Words are compared with A-Z in lower case. Two documents link when 100 *
    intersection >= ``similarity`` * union of their sets of distinct
    ``length``-word shingles; component_id is the smallest id reachable by
    links. Texts with fewer words are one shingle. NULL, empty and blank texts
    have n_shingles 0 and their own id as component; rows with a NULL id have
    no component. Repeated rows come back as often as they went in.
    """
    rows = _grouped(docs, similarity, id_col, text_col, length)
    return rows.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))).alias("component_id"),
    )


def keep_one_per_component(docs: DataFrame, similarity: int = 75, id_col: str = "doc_id", text_col: str = "text", length: int = 5) -> DataFrame:
    """``docs`` without near duplicates: of each component the row with the smallest id stays, once.

    Rows are told apart by id and text, so different texts under one id are judged each on its own.
    Rows without an id come after all others, so of copies without one a single row stays. Texts
    without words stay once for each id.
    """
    text_hash = F.xxhash64(text_col)
    stand_in = F.lit(1 << 62) + F.shiftrightunsigned(text_hash, 2)
    row_id = F.coalesce(F.col(id_col).cast("bigint"), stand_in).alias("id")
    rows = _grouped(docs.select(row_id, F.col(text_col).alias("text")), similarity, "id", "text", length).where("n > 0")
    first = rows.groupBy("group").agg(F.min(F.struct("id", "of")).alias("first")).select("first.*")
    gone = rows.select("id", "of").distinct().join(first, ["id", "of"], "left_anti").select(F.struct("id", "of").alias("row"))
    known = docs.select(F.struct("*").alias("doc"), F.struct(row_id, text_hash.alias("of")).alias("row"))
    return known.join(gone, "row", "left_anti").dropDuplicates(["row"]).select("doc.*")


def _grouped(docs: DataFrame, similarity: int, id_col: str, text_col: str, length: int) -> DataFrame:
    """(id, of, n, set, group, component) per row: hash of the text, size and name of its set, name and smallest id of its component."""
    if not 50 <= similarity <= 100:
        raise ValueError("similarity must be from 50 to 100 per cent")
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("of"), F.col(text_col).alias("text"))
    sizes = texts.mapInArrow(lambda batches: _set_sizes(batches, length), "id bigint, of bigint, n bigint, set bigint").checkpoint()
    classes = sizes.where("n > 0 and id is not null").groupBy("set").agg(F.min(F.struct("id", "of")).alias("first")).select("set", "first.*")

    clusters = _candidate_clusters(texts, similarity, length)
    links = _verified_links(texts, classes.join(clusters, "set"), similarity, length).checkpoint()
    groups = connected_components(links).select(F.col("node").alias("set"), F.col("component").alias("group")).checkpoint()
    # Checkpointed so that the join gets a bare shuffle on either side and a large group can be split.
    smallest = groups.join(classes, "set").groupBy("group").agg(F.min("id").alias("component")).checkpoint()
    by_set = classes.join(groups.join(smallest, "group"), "set", "left").select(
        "set", F.coalesce("group", "set").alias("group"), F.coalesce("component", "id").alias("component")
    )
    return sizes.join(by_set.checkpoint(), "set", "left")


def _set_id(hashes: np.ndarray) -> int:
    """Even 63-bit name of a shingle set."""
    total = np.array([mix(hashes + np.uint64(len(hashes))).sum(dtype=np.uint64)], np.uint64)
    return int(mix(total)[0] >> np.uint64(2)) * 2


def _set_sizes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [s for _, data, bounds in text_slices(batch.column("text")) for s in shingle_sets(data, bounds, length)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("of"), pa.array([len(s) for s in found], pa.int64()), pa.array([_set_id(s) for s in found], pa.int64())], ["id", "of", "n", "set"]
        )


def _sketch_length(n: int) -> int:
    """Words in the sketch of the size band of ``n``, a power of two; 0 for the plain band."""
    return 0 if n < PLAIN else 1 << int(n / 1.2).bit_length() - 1


def _sketch_words(hashes: np.ndarray, width: int) -> np.ndarray:
    """The sketch's words that hold a shingle, each hashed with the band."""
    if width:
        parts = hashes >> np.uint64(65 - width.bit_length())
        hashes = np.bitwise_xor.reduceat(hashes, np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]])))
    return mix(hashes + np.uint64(width))


def _pack_words(batches: Iterator[pa.RecordBatch], similarity: int, length: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """Sketch words in one row of arrays for each hash range and ``PACKED`` words."""
    words, names, spare, waiting = [], [], [], 0

    def packed():
        word = np.concatenate(words)
        owner = np.repeat(np.arange(len(words), dtype=np.uint16), [len(w) for w in words])
        name, rest = np.array(names, np.int64), np.array(spare, np.int32)
        part = ((word >> np.uint64(_KEY_BITS)) % np.uint64(ranges)).astype(np.uint32)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(ranges + 1))
        for r in np.flatnonzero(cuts[1:] > cuts[:-1]):
            own = order[cuts[r] : cuts[r + 1]]
            here, place = np.unique(owner[own], return_inverse=True)
            key = word[own]
            yield int(r), key.astype(np.uint32).tobytes(), (key >> np.uint64(32)).astype(np.uint8).tobytes(), place.astype(np.uint16).tobytes(), name[here].tobytes(), rest[here].tobytes()

    for batch in batches:
        for _, data, bounds in text_slices(batch.column("text")):
            for hashes in shingle_sets(data, bounds, length):
                if not len(hashes):
                    continue
                n, name = len(hashes), _set_id(hashes)
                own = _sketch_length(n)
                for width in {own, _sketch_length(n * 100 // similarity)}:
                    word = np.unique(_sketch_words(hashes, width))
                    words.append(word)
                    names.append(name + (width != own))
                    spare.append(len(word) - n * (100 - similarity) // similarity - 1)
                    waiting += len(word)
            if waiting >= PACKED or len(words) > 40_000:
                yield _rows(packed(), _PACKED_WORDS)
                words, names, spare, waiting = [], [], [], 0
    if words:
        yield _rows(packed(), _PACKED_WORDS)


_PACKED_WORDS = pa.schema([("part", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("owner", pa.binary()), ("name", pa.binary()), ("spare", pa.binary())])
_PACKED_SHARED = pa.schema([("part", pa.int32()), ("source", pa.int32()), ("name", pa.binary()), ("spare", pa.binary()), ("n", pa.binary()), ("low", pa.binary()), ("high", pa.binary()), ("sets", pa.binary())])


def _rows(rows, schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _joined(rows: list[dict], field: str, kind) -> np.ndarray:
    return np.concatenate([np.frombuffer(r[field], kind) for r in rows]) if rows else np.zeros(0, kind)


def _keys(rows: list[dict]) -> np.ndarray:
    return _joined(rows, "low", np.uint32).astype(np.uint64) | _joined(rows, "high", np.uint8).astype(np.uint64) << np.uint64(32)


def _shared_words(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """Words that two or more different sets hold, packed for the tasks that own the sets."""
    rows = [r for b in batches for r in b.to_pylist()]
    if not rows:
        return
    key = _keys(rows)
    shift = np.cumsum([0, *(len(r["name"]) // 8 for r in rows)])
    owner = np.concatenate([np.frombuffer(r["owner"], np.uint16).astype(np.int64) + s for r, s in zip(rows, shift)])
    name, spare, source = _joined(rows, "name", np.int64), _joined(rows, "spare", np.int32), rows[0]["part"]
    rows = None
    order = np.argsort(key)
    key, owner = key[order], owner[order]
    same = key[1:] == key[:-1]
    several = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    key, owner = key[several], owner[several]
    held = name[owner]
    order = np.lexsort((held, key))
    key, owner, held = key[order], owner[order], held[order]
    once = np.concatenate([[True], (key[1:] != key[:-1]) | (held[1:] != held[:-1])])[: len(key)]
    key, owner, held = key[once], owner[once], held[once]
    _, place, sets = np.unique(key, return_inverse=True, return_counts=True)
    sets = sets[place]
    kept = sets > 1
    key, owner, held, sets = key[kept], owner[kept], held[kept], np.minimum(sets[kept], 65535).astype(np.uint16)
    part = (mix(held.astype(np.uint64) >> np.uint64(1)) % np.uint64(ranges)).astype(np.int64)
    order = np.lexsort((held, part))
    cuts = np.searchsorted(part[order], np.arange(ranges + 1))
    out = []
    for r in np.flatnonzero(cuts[1:] > cuts[:-1]):
        own = order[cuts[r] : cuts[r + 1]]
        names, first, n = np.unique(held[own], return_index=True, return_counts=True)
        k = key[own]
        out.append((int(r), source, names.tobytes(), spare[owner[own][first]].tobytes(), n.astype(np.uint32).tobytes(), k.astype(np.uint32).tobytes(), (k >> np.uint64(32)).astype(np.uint8).tobytes(), sets[own].tobytes()))
    yield _rows(out, _PACKED_SHARED)


def _rarest_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, set) of the words by which a partner must be found, for sets that can have one."""
    rows = [r for b in batches for r in b.to_pylist()]
    if not rows:
        return
    key = _keys(rows) | np.repeat([r["source"] for r in rows], [len(r["sets"]) // 2 for r in rows]).astype(np.uint64) << np.uint64(_KEY_BITS)
    n, sets = _joined(rows, "n", np.uint32), _joined(rows, "sets", np.uint16)
    name, spare = (np.repeat(_joined(rows, f, k), n) for f, k in (("name", np.int64), ("spare", np.int32)))
    order = np.lexsort((key, sets, name))
    key, name, spare = key[order], name[order], spare[order]
    begin = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]])[: len(name)])
    count = np.diff(np.concatenate([begin, [len(name)]]))
    place = np.arange(len(name)) - np.repeat(begin, count)
    # Words that no other set holds come first in the order and are not here.
    kept = place < np.repeat(count, count) - np.maximum(spare, 0)
    yield pa.RecordBatch.from_arrays([pa.array(key[kept].astype(np.int64)), pa.array(name[kept] & ~1)], ["word", "set"])


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the sets that hold a word to the smallest of them, each link once a task."""
    table = pa.Table.from_batches(batches, pa.schema([("word", pa.int64()), ("set", pa.int64())]))
    word, name = table.column("word").to_numpy(), table.column("set").to_numpy()
    order = np.lexsort((name, word))
    word, name = word[order], name[order]
    first = np.concatenate([[True], word[1:] != word[:-1]])[: len(word)]
    low = name[np.maximum.accumulate(np.where(first, np.arange(len(word)), 0))] if len(word) else name
    links = np.unique(np.stack([name, low])[:, name != low], axis=1)
    yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["src", "dst"])


def _spark_schema(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'int' if f.type == pa.int32() else 'binary'}" for f in schema)


def _candidate_clusters(texts: DataFrame, similarity: int, length: int) -> DataFrame:
    """(set, cluster): sets that may link share a cluster; sets without candidates are missing."""
    ranges = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = texts.select("text").mapInArrow(lambda b: _pack_words(b, similarity, length, ranges), _spark_schema(_PACKED_WORDS))
    shared = packed.repartitionById(ranges, F.col("part")).mapInArrow(lambda b: _shared_words(b, ranges), _spark_schema(_PACKED_SHARED))
    rarest = shared.repartitionById(ranges, F.col("part")).mapInArrow(_rarest_words, "word bigint, set bigint")
    links = rarest.repartition(ranges, "word").mapInArrow(_stars, "src bigint, dst bigint").checkpoint()
    return connected_components(links).select(F.col("node").alias("set"), F.col("component").alias("cluster"))


def _verified_links(texts: DataFrame, members: DataFrame, similarity: int, length: int) -> DataFrame:
    """(src, dst) sets that join all linked members of a cluster, counted on the whole shingle sets."""
    members = members.checkpoint()
    blocks = members.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).checkpoint()
    placed = members.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
    pairs = (
        _only_members(texts, members)
        .dropDuplicates(["id", "of"])
        .join(placed, ["id", "of"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("set", "text", "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    return pairs.groupBy("cluster", "low", "high").applyInArrow(lambda t: _links_within(t, similarity, length), "src bigint, dst bigint")


def _only_members(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Drop most texts outside ``members`` before they are shuffled, by a bitmap of fixed size (1 MB)."""
    place = F.pmod(F.xxhash64("id", "of"), F.lit(MEMBER_BITS))
    bitmap = members.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (
        texts.withColumn("bucket", F.bitmap_bucket_number(place))
        .join(F.broadcast(bitmap), "bucket")
        .where(F.getbit(byte, (bit % 8).cast("int")) == 1)
        .select("id", "of", "text")
    )


def _links_within(docs: pa.Table, similarity: int, length: int) -> pa.Table:
    """Join every set to the smallest one it reaches by links among ``docs``."""
    found = [s for _, data, bounds in text_slices(docs.column("text")) for s in shingle_sets(data, bounds, length)]
    names, first = np.unique(docs.column("set").to_numpy(), return_index=True)
    sets = [found[i] for i in first]
    linked = overlaps(sets)
    size = np.array([len(s) for s in sets])
    linked = 100 * linked >= similarity * (size[:, None] + size[None, :] - linked)
    root = np.arange(len(names))
    while True:
        low = np.where(linked, root[None, :], len(names)).min(axis=1, initial=len(names))
        low = np.minimum(low, root)
        low = low[low]
        if (low == root).all():
            break
        root = low
    moved = root != np.arange(len(names))
    return pa.table({"src": pa.array(names[moved], pa.int64()), "dst": pa.array(names[root[moved]], pa.int64())})


def overlaps(sets: list[np.ndarray], cells: int = 1 << 22) -> np.ndarray:
    """Size of the intersection of every two sets, by products of 0/1 matrices of at most ``cells`` cells."""
    out = np.zeros((len(sets), len(sets)), np.int64)
    if len(sets) > 1:
        value = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(value)
        value, owner = value[order], owner[order]
        same = value[1:] == value[:-1]
        several = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        owner, column = owner[several], np.cumsum(np.concatenate([[True], ~same])[several])
        step = max(1, min(cells // len(sets), int(column[-1]) if len(column) else 1))
        for low in range(1, int(column[-1]) + 1 if len(column) else 1, step):
            a, b = np.searchsorted(column, [low, low + step])
            matrix = np.zeros((len(sets), step), np.float32)
            matrix[owner[a:b], column[a:b] - low] = 1
            out += (matrix @ matrix.T).astype(np.int64)
    np.fill_diagonal(out, [len(s) for s in sets])
    return out
