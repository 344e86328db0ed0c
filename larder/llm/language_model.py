"""Score texts by prediction by partial matching, learnt from the training part of a corpus.

The model is a trie of byte contexts, four bytes deep. A byte is predicted from
the longest context in which it was seen: a context gives each byte its share of
the count and keeps a share for bytes new to it, by how many different ones it
has seen. On such an escape the next shorter context takes over, without the bytes that the
longer one had (they would have been predicted there).

The trie is never in one place. Blocks of texts ask for the byte strings they
hold; the task that owns a context answers with probabilities. Only the trie's
upper part, contexts of up to two bytes, goes to all tasks: it has at most 2**24
nodes. Word counts for a plain unigram score travel the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.blocks import BLOCK, cut_like, in_blocks, joined, ranges_of, split_ranges
from larder.llm.words import mix, span_hashes, text_slices, word_spans

BLOCK_BYTES = 12 << 20
DEPTH = 4
END = np.uint64(0x5DEECE66D)
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

Table = tuple[np.ndarray, np.ndarray]


def byte_strings(data: np.ndarray, bounds: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(string, row): each byte of each text with the ``depth`` bytes before it, and the text's end as a byte 0.

    A text begins after zeros. A-Z count as a-z.
    """
    size = np.diff(bounds)
    shift = np.arange(len(size)) * (depth + 1) + depth
    row = np.repeat(np.arange(len(size)), size)
    padded = np.zeros(len(data) + len(size) * (depth + 1), np.uint64)
    padded[np.arange(len(data)) + shift[row]] = FOLD[data]
    string = padded[depth:].copy()
    for i in range(1, depth + 1):
        string |= padded[depth - i : len(padded) - i] << np.uint64(8 * i)
    row = np.repeat(np.arange(len(size)), size + 1)
    return string[np.arange(len(row)) + row * depth], row


def summed(keys: np.ndarray, counts: np.ndarray) -> Table:
    """Distinct keys in order with the sum of their counts; keys without a count go."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order].astype(np.float64)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    total = np.add.reduceat(counts, first) if len(first) else counts
    return keys[first][total > 0], total[total > 0]


def looked_up(table: Table, keys: np.ndarray) -> np.ndarray:
    """The value of each key, 0 for unknown ones."""
    if not len(table[0]):
        return np.zeros(len(keys))
    place = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return np.where(table[0][place] == keys, table[1][place], 0)


def log_probabilities(strings: np.ndarray, seen: Table, upper: Table) -> np.ndarray:
    """log10 probability of the last byte of each string after those before it.

    ``seen`` has the strings of DEPTH + 1 bytes that share their last three context bytes
    with the ones asked for, ``upper`` all strings of three bytes.
    """
    cut = lambda keys, order: keys & np.uint64((1 << 8 * (order + 1)) - 1)
    levels = {DEPTH: seen, 2: upper}
    for order in (3, 1, 0):
        keys, counts = levels[order + 1]
        levels[order] = summed(cut(keys, order), counts)
    out, left, above = np.zeros(len(strings)), np.arange(len(strings)), None
    for order in range(DEPTH, -1, -1):
        keys, counts = levels[order]
        asked = cut(strings[left], order)
        context = keys >> np.uint64(8)
        mass, kinds = looked_up(summed(context, counts), asked >> np.uint64(8)), looked_up(summed(context, np.ones(len(keys))), asked >> np.uint64(8))
        if above is not None:
            longer = above >> np.uint64(8)
            known = cut(strings[left], order + 1) >> np.uint64(8)
            mass = mass - looked_up(summed(longer, looked_up(levels[order], cut(above, order))), known)
            kinds = kinds - looked_up(summed(longer, np.ones(len(above))), known)
        count, total = looked_up(levels[order], asked), mass + kinds
        hit = count > 0
        out[left[hit]] += np.log10(count[hit] / total[hit])
        out[left[~hit]] += np.log10(np.where(total[~hit] > 0, kinds[~hit] / np.maximum(total[~hit], 1), 1))
        left, above = left[~hit], keys
    out[left] -= np.log10(max(1, 256 - len(levels[0][0])))
    return out


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) per row of ``docs``.

    ``held_out`` is a condition; the rows where it is not true are learnt from.
    score is the log10 probability of the text's bytes and its end, base_score
    that of its words and its end by their counts: (c + 0.1) / (N + 0.1 * (V + 1)).
    NULL and empty texts consist of an end. Repeated rows count each time.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    ranges = ranges_of(docs)
    upper = _upper_trie(texts)
    blocks = in_blocks(texts, "text", BLOCK_BYTES)
    grouped = blocks.groupBy(BLOCK)
    asked = grouped.applyInArrow(lambda key, t: _ask(key, t, ranges), f"part int, {BLOCK} int, words binary, word_counts binary, strings binary, string_counts binary")
    owned = asked.repartitionById(ranges, F.col("part"))
    answers = owned.mapInArrow(lambda b: _answer(b, upper), f"{BLOCK} int, part int, known binary, chances binary")
    scored = grouped.cogroup(answers.groupBy(BLOCK)).applyInArrow(
        lambda t, a: _score(t, a, ranges), f"id {dict(texts.dtypes)['id']}, held_out boolean, n_tokens bigint, n_known bigint, base double, score double"
    )
    totals = owned.mapInArrow(_totals, "tokens double, kinds double").agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("n"), F.coalesce(F.sum("kinds"), F.lit(0)).alias("v"))
    base = F.col("base") - F.col("n_tokens") * F.log10(F.col("n") + 0.1 * (F.col("v") + 1))
    return scored.crossJoin(F.broadcast(totals)).select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.col("n").cast("bigint").alias("train_tokens"), base.alias("base_score"), "score"
    )


def _upper_trie(texts: DataFrame) -> Table:
    """Counts of all strings of three bytes in the training texts: at most 2**24."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0)
        for batch in batches:
            for _, data, bounds in text_slices(batch.column("text")):
                found = np.unique(byte_strings(data, bounds, 2)[0].astype(np.uint32), return_counts=True)
                keys, counts = summed(np.concatenate([keys, found[0].astype(np.uint64)]), np.concatenate([counts, found[1]]))
        yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts)], ["string", "n"])

    counted = texts.where("not held_out").select("text").mapInArrow(count, "string bigint, n double").groupBy("string").agg(F.sum("n").alias("n"))
    found = counted.toArrow()
    return summed(found.column("string").to_numpy().astype(np.uint64), found.column("n").to_numpy())


def _slice_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, rows = word_spans(data, bounds)
    return np.concatenate([span_hashes(data, starts, ends), np.full(len(bounds) - 1, END)]), np.concatenate([rows, np.arange(len(bounds) - 1)])


def _block_keys(table: pa.Table) -> tuple[Table, Table]:
    """The block's distinct words and strings with their counts in its training texts."""
    held = table.column("held_out").to_numpy()
    found = [[], []]
    for first, data, bounds in text_slices(table.column("text")):
        for i, (keys, rows) in enumerate((_slice_words(data, bounds), byte_strings(data, bounds, DEPTH))):
            training = ~held[first + rows]
            found[i].append(np.unique(keys[training], return_counts=True))
            if not training.all():
                others = np.unique(keys[~training])
                found[i].append((others, np.zeros(len(others), np.int64)))
    out = []
    for parts in found:
        keys, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        out.append((keys, np.bincount(place, np.concatenate([p[1] for p in parts]), minlength=len(keys))))
    return out[0], out[1]


def _owners(words: np.ndarray, strings: np.ndarray, ranges: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Strings go by the three bytes before the last one, so that an owner has all of a context's bytes."""
    return split_ranges(words, ranges), split_ranges(mix(strings >> np.uint64(8) & np.uint64(0xFFFFFF)), ranges)


def _ask(key: tuple, table: pa.Table, ranges: int) -> pa.Table:
    (words, word_counts), (strings, string_counts) = _block_keys(table)
    rows = [
        (part, key[0].as_py(), words[w].tobytes(), word_counts[w].astype(np.uint32).tobytes(), strings[s].tobytes(), string_counts[s].astype(np.uint32).tobytes())
        for part, (w, s) in enumerate(zip(*_owners(words, strings, ranges)))
        if len(w) or len(s)
    ]
    kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["part", BLOCK, "words", "word_counts", "strings", "string_counts"])


def _answer(batches: Iterator[pa.RecordBatch], upper: Table) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    words, strings = joined(table, "words", np.uint64), joined(table, "strings", np.uint64)
    known = looked_up(summed(words, joined(table, "word_counts", np.uint32)), words)
    distinct, place = np.unique(strings, return_inverse=True)
    chances = log_probabilities(distinct, summed(strings, joined(table, "string_counts", np.uint32)), upper)[place].astype(np.float32)
    columns = [pa.array([x.tobytes() for x in cut_like(v, table, c, 8)], pa.binary()) for v, c in ((known, "words"), (chances, "strings"))]
    yield pa.RecordBatch.from_arrays([table.column(BLOCK).combine_chunks(), table.column("part").combine_chunks(), *columns], [BLOCK, "part", "known", "chances"])


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training tokens and distinct ones of a range."""
    for table in [pa.Table.from_batches(b) for b in [list(batches)] if b]:
        keys, counts = summed(joined(table, "words", np.uint64), joined(table, "word_counts", np.uint32))
        yield pa.RecordBatch.from_arrays([pa.array([float(counts.sum())]), pa.array([float(len(keys))])], ["tokens", "kinds"])


def _score(table: pa.Table, answers: pa.Table, ranges: int) -> pa.Table:
    (words, _), (strings, _) = _block_keys(table)
    known, chances = np.zeros(len(words)), np.zeros(len(strings))
    word_parts, string_parts = _owners(words, strings, ranges)
    for part, k, c in zip(*(answers.column(x).to_pylist() for x in ("part", "known", "chances"))):
        known[word_parts[part]] = np.frombuffer(k, np.float64)
        chances[string_parts[part]] = np.frombuffer(c, np.float32)
    columns = [[], [], [], []]
    for _, data, bounds in text_slices(table.column("text")):
        n = len(bounds) - 1
        keys, rows = _slice_words(data, bounds)
        count = known[np.searchsorted(words, keys)]
        columns[0].append(np.bincount(rows, minlength=n))
        columns[1].append(np.bincount(rows[count > 0], minlength=n))
        columns[2].append(np.bincount(rows, np.log10(count + 0.1), minlength=n))
        keys, rows = byte_strings(data, bounds, DEPTH)
        columns[3].append(np.bincount(rows, chances[np.searchsorted(strings, keys)], minlength=n))
    arrays = [pa.array(np.concatenate(c)) for c in columns]
    return pa.table([table.column("id"), table.column("held_out"), *arrays], ["id", "held_out", "n_tokens", "n_known", "base", "score"])
