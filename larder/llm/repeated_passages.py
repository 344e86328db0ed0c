"""Remove passages that occur more than once in a corpus, byte-exact, by refining buckets of suffixes.

All suffixes start in the bucket of their first bytes. Buckets are refined by
the bucket identifiers at later offsets: the identifier of 2q bytes is made
from those of q bytes at the position and q further on, so each refinement
uses the one before it, up to the length asked for. Only suffixes whose bucket
has a second member go on; what is left in shared buckets at the end starts a
passage that is repeated.

Sorting every suffix of a corpus against every other would shuffle many times
its size, so a suffix is first named by the smallest 32-byte bucket among the
ones inside its passage (equal passages have the same). Neighbouring suffixes
mostly share that name and travel as one run, whose whole extent is compared
at once; single suffixes are only sent where runs agree in part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.blocks import BLOCK, cut_like, in_blocks, joined, ranges_of, split_ranges
from larder.llm.words import BYTE_VALUES, mix, span_hashes, text_slices

BLOCK_BYTES = 8 << 20
SEED = 32
_REPEATED, _SEND = 1, 2
_ASKED = "part int, _larder_block int, name binary, extent binary, flags binary"
_ANSWERED = "_larder_block int, part int, answer binary"


def remove_repeated_passages(docs: DataFrame, text_col: str = "text", length: int = 200) -> DataFrame:
    """``docs`` with kept (binary), n_bytes, n_removed and n_spans for each row.

    Every byte covered by a string of ``length`` bytes that also starts
    anywhere else in the column, the same text included, is removed; kept are
    the remaining bytes, n_spans counts the maximal removed runs. Strings never
    cross texts. NULL counts as empty. Repeated rows remove each other's bytes.
    Columns of ``docs`` with the names of the new ones are replaced.
    """
    if length < 2 * SEED:
        raise ValueError(f"length must be {2 * SEED} bytes or more")
    new = "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans", BLOCK)
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema) + ", " + new
    ranges = ranges_of(docs)
    blocks = in_blocks(docs, text_col, BLOCK_BYTES)
    grouped = blocks.groupBy(BLOCK)

    runs = grouped.applyInArrow(lambda key, t: _ask_runs(key, t, text_col, length, ranges), _ASKED)
    about_runs = runs.repartitionById(ranges, F.col("part")).mapInArrow(_answer_runs, _ANSWERED)
    starts = grouped.cogroup(about_runs.groupBy(BLOCK)).applyInArrow(
        lambda key, t, a: _ask_starts(key, t, a, text_col, length, ranges), _ASKED
    )
    about_starts = starts.repartitionById(ranges, F.col("part")).mapInArrow(_answer_starts, _ANSWERED)
    answers = about_runs.withColumn("step", F.lit(0)).unionByName(about_starts.withColumn("step", F.lit(1)))
    return grouped.cogroup(answers.groupBy(BLOCK)).applyInArrow(
        lambda t, a: _without_repeats(t, a, text_col, length, ranges), schema
    )


def without_repeated_passages(docs: DataFrame, text_col: str = "text", length: int = 200) -> DataFrame:
    """``docs`` with the remaining text in ``text_col``; a character cut in half at a passage's edge goes too."""
    # Numbered, the given columns can't clash with the new ones.
    names = {c: f"_{i}" for i, c in enumerate(docs.columns)}
    kept = remove_repeated_passages(docs.toDF(*names.values()), names[text_col], length)
    text = F.when(F.col("n_removed") > 0, F.try_validate_utf8(F.col("kept").cast("string"))).otherwise(F.col(names[text_col]))
    whole = F.when((F.col("n_removed") > 0) & text.isNull(), F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")).otherwise(text)
    return kept.select(*((whole if c == text_col else F.col(n)).alias(c) for c, n in names.items()))


_ODD = np.uint64(0x9E3779B97F4A7C15)


def _refined(bucket: np.ndarray, offset: int) -> np.ndarray:
    """Bucket identifiers made from those at each position and at ``offset`` further on."""
    x = bucket[:-offset] * _ODD
    x += bucket[offset:]
    x ^= x >> np.uint64(31)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x


def _seeds(data: np.ndarray) -> np.ndarray:
    """Bucket identifiers of the ``SEED`` bytes from every position."""
    x = data.astype(np.uint64)
    for q in (1, 2, 4):
        x = x[:-q] | x[q:] << np.uint64(8 * q)
    return mix(_refined(_refined(x, 8), 16))


def _passages(seed: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """Bucket identifiers of ``length`` bytes from the given positions: those at later offsets refine the first."""
    bucket = seed[start]
    for offset in [*range(SEED, length - SEED, SEED), length - SEED]:
        bucket = mix(bucket * _ODD + seed[start + offset])
    return bucket


def _over_windows(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every ``width`` neighbouring values."""
    q = 1
    while q < width:
        step = min(q, width - q)
        values = pick(values[: len(values) - step], values[step:])
        q += step
    return values


def _runs(data: np.ndarray, bounds: np.ndarray, length: int, flagged: bool):
    """Suffixes long enough for a passage, as runs of the same name.

    (first, last + 1, name, extent, seed bucket of each position, names that
    occur twice within a passage's reach; empty unless ``flagged``).
    """
    if len(data) < length:
        return None
    seed, width = _seeds(data), length - SEED + 1
    name = _over_windows(np.minimum, seed, width)
    inside = np.ones(len(name), bool)
    change = np.zeros(len(name) + 1, bool)
    change[0] = True
    change[1:-1] = name[1:] != name[:-1]
    for end in bounds[1:-1]:
        inside[max(0, end - length + 1) : end] = False
        change[min(end, len(name))] = change[max(0, min(end - length + 1, len(name)))] = True
    first = np.flatnonzero(change[:-1])
    last = np.append(first[1:], len(name))
    kept = inside[first]
    first, last = first[kept], last[kept]
    twice = np.zeros(0, np.uint64)
    if flagged:
        # Positions that name some passage; two of one value can lie in two equal passages of the same run.
        edge = np.zeros(width - 1, np.uint64)
        named = np.flatnonzero(_over_windows(np.maximum, np.concatenate([edge, np.where(inside, name, np.uint64(0)), edge]), width) == seed)
        near = (seed[named[1:]] == seed[named[:-1]]) & (np.diff(named) < width)
        twice = seed[named[1:][near & (np.searchsorted(bounds, named[1:], "right") == np.searchsorted(bounds, named[:-1], "right"))]]
    return first, last, name[first], span_hashes(data, first, last + length - 1, BYTE_VALUES), seed, twice


def _distinct(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that sorts the rows, the first of each distinct row in it, and each row's place among the distinct ones."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[order][1:] != k[order][:-1]
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    return order, np.flatnonzero(new), place


def _block_runs(table: pa.Table, text_col: str, length: int, flagged: bool = False):
    """The runs of each slice, and the block's distinct (name, extent) with their flags and each run's place among them."""
    slices = [(data, bounds, _runs(data, bounds, length, flagged)) for _, data, bounds in text_slices(table.column(text_col))]
    gather = lambda i: np.concatenate([s[2][i] for s in slices if s[2]] or [np.zeros(0, np.uint64)])
    name, extent = gather(2).astype(np.uint64), gather(3).astype(np.uint64)
    order, first, place = _distinct(name, extent)
    n = len(first)
    flags = (np.bincount(place, minlength=n) > 1) * np.uint8(1) | (np.bincount(place, np.isin(name, gather(5)), minlength=n) > 0) * np.uint8(2)
    return slices, name[order[first]], extent[order[first]], flags.astype(np.uint8), place


def _pack(part: list, block: int, arrays: list[np.ndarray]) -> pa.Table:
    rows = [(r, own) for r, own in enumerate(part) if len(own)]
    columns = [pa.array([r for r, _ in rows], pa.int32()), pa.array([block] * len(rows), pa.int32())]
    columns += [pa.array([a[own].tobytes() if len(a) else b"" for _, own in rows], pa.binary()) for a in arrays]
    return pa.table(columns, ["part", BLOCK, "name", "extent", "flags"])


def _ask_runs(key, table: pa.Table, text_col: str, length: int, ranges: int) -> pa.Table:
    _, name, extent, flags, _ = _block_runs(table, text_col, length, flagged=True)
    return _pack(split_ranges(name, ranges), key[0].as_py(), [name, extent, flags])


def _answers(table: pa.Table, answer: np.ndarray) -> pa.RecordBatch:
    pieces = [p.tobytes() for p in cut_like(answer.astype(np.uint8), table, "name", 8)]
    return pa.RecordBatch.from_arrays([table.column(BLOCK).combine_chunks(), table.column("part").combine_chunks(), pa.array(pieces, pa.binary())], [BLOCK, "part", "answer"])


def _answer_runs(batches):
    """For each run: is its whole extent repeated, and do its suffixes have to be compared one by one?"""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    name, extent, flags = joined(table, "name", np.uint64), joined(table, "extent", np.uint64), joined(table, "flags", np.uint8)
    # The lowest block that holds a run sends its suffixes, in whatever order the blocks arrive.
    block = np.repeat(table.column(BLOCK).to_numpy(), [len(x) // 8 for x in table.column("name").to_pylist()])
    by_block = np.argsort(block, kind="stable")
    order, first, place = _distinct(name[by_block], extent[by_block])
    order, place[by_block] = by_block[order], place.copy()
    n = len(first)
    repeated = (np.bincount(place, minlength=n) > 1) | (np.bincount(place, flags & 1, minlength=n) > 0)
    names = name[order[first]]
    group = np.cumsum(np.concatenate([[True], names[1:] != names[:-1]])[:n]) - 1
    several = (np.bincount(group) > 1) | (np.bincount(group, np.bincount(place, flags & 2, minlength=n)) > 0) if n else np.zeros(0, bool)
    sender = np.zeros(len(name), bool)
    sender[order[first]] = True
    compare = several[group][place] & (sender | ~repeated[place])
    yield _answers(table, repeated[place] * _REPEATED + compare * _SEND)


def _answer_starts(batches):
    """For each suffix: is its final bucket shared?"""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    name, flags = joined(table, "name", np.uint64), joined(table, "flags", np.uint8)
    order, first, place = _distinct(name)
    yield _answers(table, ((np.bincount(place, minlength=len(first)) > 1) | (np.bincount(place, flags, minlength=len(first)) > 0))[place])


def _told(answers: pa.Table, keys: np.ndarray, ranges: int) -> np.ndarray:
    """The answers in the order of the keys they were asked for."""
    out = np.zeros(len(keys), np.uint8)
    parts = split_ranges(keys, ranges)
    for part, answer in zip(answers.column("part").to_pylist(), answers.column("answer").to_pylist()):
        out[parts[part]] = np.frombuffer(answer, np.uint8)
    return out


def _sent_starts(slices, answer: np.ndarray, place: np.ndarray, length: int):
    """Positions of each slice whose suffixes are compared one by one, and the block's distinct buckets of them."""
    at, found = 0, []
    for _, _, runs in slices:
        if runs:
            first, last, _, _, seed, _ = runs
            own = answer[place[at : at + len(first)]]
            at += len(first)
            size = np.where(own & _SEND, last - first, 0)
            start = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
            repeated = np.repeat(own & _REPEATED, size)
            found.append((start, _passages(seed, start, length), repeated))
        else:
            found.append((np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint8)))
    bucket = np.concatenate([f[1] for f in found] or [np.zeros(0, np.uint64)])
    repeated = np.concatenate([f[2] for f in found] or [np.zeros(0, np.uint8)])
    order, one, spot = _distinct(bucket)
    flags = (np.bincount(spot, minlength=len(one)) > 1) | (np.bincount(spot, repeated, minlength=len(one)) > 0)
    return found, bucket[order[one]], flags.astype(np.uint8), spot


def _ask_starts(key, table: pa.Table, answers: pa.Table, text_col: str, length: int, ranges: int) -> pa.Table:
    slices, name, _, _, place = _block_runs(table, text_col, length)
    _, bucket, flags, _ = _sent_starts(slices, _told(answers, name, ranges), place, length)
    return _pack(split_ranges(bucket, ranges), key[0].as_py(), [bucket, np.zeros(0, np.uint64), flags])


def _without_repeats(table: pa.Table, answers: pa.Table, text_col: str, length: int, ranges: int) -> pa.Table:
    step = answers.column("step").to_numpy()
    about_runs, about_starts = (answers.filter(pa.array(step == s)) for s in (0, 1))
    slices, name, _, _, place = _block_runs(table, text_col, length)
    answer = _told(about_runs, name, ranges)
    found, bucket, _, spot = _sent_starts(slices, answer, place, length)
    shared = _told(about_starts, bucket, ranges)[spot]
    kept, removed, spans, sizes = [], [], [], []
    at = sent = 0
    for (data, bounds, runs), (start, _, _) in zip(slices, found):
        edge = np.zeros(len(data) + 1, np.int32)
        if runs:
            first, last = runs[:2]
            whole = (answer[place[at : at + len(first)]] & _REPEATED).astype(bool)
            at += len(first)
            single = start[shared[sent : sent + len(start)].astype(bool)]
            sent += len(start)
            for begin, end in ((first[whole], last[whole] + length - 1), (single, single + length)):
                edge += np.bincount(begin, minlength=len(edge)).astype(np.int32) - np.bincount(end, minlength=len(edge)).astype(np.int32)
        covered = np.cumsum(edge[:-1]) > 0
        begins = covered.copy()
        begins[1:] &= ~covered[:-1]
        inner = bounds[:-1][bounds[:-1] < bounds[1:]]
        begins[inner] = covered[inner]
        totals = [np.concatenate([[0], np.cumsum(x)])[bounds] for x in (covered, begins)]
        left = data[~covered].tobytes()
        cuts = bounds - totals[0]
        kept += [left[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        removed += np.diff(totals[0]).tolist()
        spans += np.diff(totals[1]).tolist()
        sizes += np.diff(bounds).tolist()
    table = table.drop_columns([BLOCK])
    for column, values, kind in (("kept", kept, pa.binary()), ("n_bytes", sizes, pa.int64()), ("n_removed", removed, pa.int64()), ("n_spans", spans, pa.int64())):
        table = table.append_column(column, pa.array(values, kind))
    return table
