"""Quality rules: plain counts per document and its distance from the way its language is usually written.

Two histograms describe a document: its characters by class and its words by
the common words of its language. The references are the same histograms over
all documents of the language. The Jensen-Shannon distance between the two is
0 for equal shares and 1 for disjoint ones; junk such as lists of symbols or
shouted text lies far from any language. Short texts have rough histograms that
lie further off by chance, so they are allowed a larger distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import checkpoint_dir

SPACE = r"[ \t-\r]+"
SYMBOLS = r"[^#*$%&|<>]+"
# Everything but the class, which is what gets taken out to count it.
CLASSES = {"symbols": SYMBOLS, "capitals": r"[^A-Z]+", "digits": r"[^0-9]+", "marks": r"[^.,;:!?'\"()\-]+"}

# Frequent function words of the languages with a word histogram.
COMMON_WORDS = {
    "de": ["auf", "das", "dem", "den", "der", "des", "die", "ein", "für", "ist", "mit", "sich", "und", "von", "zu"],
    "en": ["a", "and", "are", "for", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with"],
    "es": ["con", "de", "del", "el", "en", "la", "las", "los", "no", "para", "por", "que", "se", "un", "una"],
    "fr": ["au", "dans", "de", "des", "du", "en", "est", "et", "la", "le", "les", "pour", "que", "un", "une"],
}

_PLACE_BITS = 14


def quality_counts(text: Column, words: Column) -> dict[str, Column]:
    """The plain counts of a text, given its words."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return {
        "n_words": F.size(words).cast("bigint"),
        "word_chars": F.char_length(F.regexp_replace(text, SPACE, "")).cast("bigint"),
        "n_symbols": F.char_length(F.regexp_replace(text, SYMBOLS, "")).cast("bigint"),
        "n_dup_lines": _bound(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("bigint")),
        "n_repeat_words": _bound(words, _repeated_words),
    }


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words covered by a window of three that the text holds twice or more.

    A sort by hash and place brings equal windows together. Texts of up to
    16,384 words keep both in one number, which sorts faster and leaves the hash
    50 bits; longer ones sort pairs with the whole hash.
    """

    def covered(window, hashed, place) -> Column:
        windows = F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: window(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), i)
        )
        same = lambda a, b: F.coalesce(hashed(a) == hashed(b), F.lit(False))
        repeated = lambda s: F.filter(s, lambda x, k: same(x, F.get(s, k - 1)) | same(x, F.get(s, k + 1)))
        starts = F.array_sort(F.transform(_bound(F.sort_array(windows), repeated), lambda x: place(x).cast("bigint")))
        new = lambda s: F.transform(s, lambda x, k: F.coalesce(F.least(x - F.get(s, k - 1), F.lit(3)), F.lit(3)).cast("bigint"))
        return _bound(starts, lambda s: F.aggregate(new(s), F.lit(0).cast("bigint"), lambda a, x: a + x))

    one_number = covered(
        lambda h, i: F.shiftleft(h, _PLACE_BITS).bitwiseOR(i.cast("bigint")),
        lambda x: F.shiftright(x, _PLACE_BITS),
        lambda x: x.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1).cast("bigint")),
    )
    pairs = covered(lambda h, i: F.struct(h.alias("hash"), i.alias("place")), lambda x: x["hash"], lambda x: x["place"])
    return F.when(F.size(words) <= 1 << _PLACE_BITS, one_number).otherwise(pairs)


def judge_quality(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
    min_words: int = 50, settled_words: int = 100, max_class_distance: float = 0.22, max_word_distance: float = 0.26,
) -> DataFrame:
    """(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, class_distance, word_distance).

    base_failed: fewer than ``min_words`` words, or more than half of them in
    repeated windows of three. kept is false for those and for texts that lie
    further from their language than the distances given, which hold from
    ``settled_words`` words on. Texts of n words below that may lie further off by
    1 / sqrt(n) - 1 / sqrt(``settled_words``), as chance moves them. NULL and empty texts have no words and fail; an unknown or
    NULL language is compared by character class with all texts of its kind.
    One row for each row of ``docs``, repeated rows included.
    """
    checkpoint_dir(docs.sparkSession)
    lang = F.coalesce(F.when(F.col(lang_col).isin(*COMMON_WORDS), F.col(lang_col)), F.lit("other"))
    common = F.create_map(*(c for k, v in COMMON_WORDS.items() for c in (F.lit(k), F.array(*map(F.lit, v)))))
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"), lang.alias("lang"))
    every = sorted({w for words in COMMON_WORDS.values() for w in words})

    def shares(words: Column) -> Column:
        frequent = F.filter(F.transform(words, F.lower), lambda w: w.isin(every))
        counted = lambda found: F.transform(F.coalesce(common[F.col("lang")], F.array().cast("array<string>")), lambda w: F.size(found) - F.size(F.array_remove(found, w)))
        return _bound(frequent, counted)

    words = F.array_remove(F.split("text", SPACE), "")
    measured = texts.select(
        F.col(id_col), "lang",
        _bound(words, lambda w: F.struct(*(c.alias(n) for n, c in quality_counts(F.col("text"), w).items()), shares(w).alias("common"))).alias("m"),
        F.char_length("text").cast("bigint").alias("chars"),
        F.array(*(F.char_length(F.regexp_replace("text", c, "")).cast("bigint") for n, c in CLASSES.items() if n != "symbols")).alias("classes"),
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    inner = F.concat(F.array("m.n_symbols"), F.col("classes"), F.array(F.col("chars") - F.col("m.word_chars")))
    total = lambda a: F.aggregate(a, F.lit(0).cast("bigint"), lambda s, x: s + x)
    measured = measured.select(
        F.col(id_col), "lang", *(f"m.{c}" for c in counts),
        F.concat(inner, F.array(F.col("chars") - total(inner))).alias("classes"),
        F.concat(F.col("m.common").cast("array<bigint>"), F.array(F.col("m.n_words") - total(F.col("m.common").cast("array<bigint>")))).alias("common"),
    ).checkpoint()

    # At most one row for each language in COMMON_WORDS and one for the others.
    sums = lambda name, n: F.array(*(F.sum(F.coalesce(F.get(name, F.lit(i)), F.lit(0))) for i in range(n))).alias(f"usual_{name}")
    usual = measured.groupBy("lang").agg(sums("classes", len(CLASSES) + 2), sums("common", max(map(len, COMMON_WORDS.values())) + 1))
    judged = measured.join(F.broadcast(usual), "lang").withColumns({
        "class_distance": jensen_shannon(F.col("classes"), F.col("usual_classes")),
        "word_distance": jensen_shannon(F.col("common"), F.slice("usual_common", 1, F.size("common"))),
        "base_failed": (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    })
    chance = 1 / F.sqrt(F.least(F.greatest("n_words", F.lit(1)), F.lit(settled_words))) - settled_words**-0.5
    far = (F.col("class_distance") > max_class_distance + chance) | (F.col("word_distance") > max_word_distance + chance)
    return judged.select(id_col, *counts, "base_failed", (~F.col("base_failed") & ~far).alias("kept"), "class_distance", "word_distance")


def jensen_shannon(a: Column, b: Column) -> Column:
    """Distance from 0 to 1 between two histograms of the same bins; 0 if either is empty."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda s, v: s + v)
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    spread = lambda n, m: total(F.zip_with(a, b, lambda x, y: part(x / n, y / m) + part(y / m, x / n)))
    return F.when((total(a) > 0) & (total(b) > 0), F.sqrt(F.greatest(spread(total(a), total(b)) / 2, F.lit(0.0)))).otherwise(0.0)
