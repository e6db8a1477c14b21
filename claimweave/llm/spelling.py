"""Spelling variants: rare words one edit away from a common one.

Words within one edit (a character inserted, deleted or replaced) are found by
their letters.  A word's letters, with repeats, are a binary vector with one
dimension for each letter's first, second, third ... occurrence; an edit
changes at most two dimensions.  Letters are dealt into six parts, so two near
words agree on four parts at least, and on five if one is longer.  Every word
registers a signature for each choice of parts that may be left out; near words
meet in one of them and are verified by edit distance.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimweave.llm.tables import checkpointed

MIN_CHARS = 7
MIN_COUNT = 2
RATIO = 10
PARTS = 6
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(text: Column, min_chars: int = MIN_CHARS) -> Column:
    """Longest runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF) with at least ``min_chars``, A-Z lower-cased."""
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{min_chars},}}"), F.lit(0))
    return F.transform(runs, lambda w: F.when(F.lower(w) == w, w).otherwise(F.translate(w, _UPPER, _UPPER.lower())))


def _signatures(words: DataFrame) -> DataFrame:
    """``words`` with a column ``key``, one row for each signature.

    Words of one length share signatures without two parts.  A word and a
    longer one share signatures without one part; both name the longer length.
    """
    letters = F.array_sort(F.split("word", ""))
    parts = F.transform(F.array(*map(F.lit, range(PARTS))), lambda part: F.array_join(
        F.filter(letters, lambda c: F.ascii(c) % PARTS == part), ""))
    rows = words.withColumn("parts", parts).withColumn("chars", F.char_length("word"))

    def key(left_out: tuple[int, ...], longest: Column) -> Column:
        return F.xxhash64(F.lit(str(left_out)), longest, *(F.col("parts")[p] for p in range(PARTS) if p not in left_out))

    keys = [key(two, F.col("chars")) for two in combinations(range(PARTS), 2)]
    keys += [key((one,), F.col("chars") + more) for one in range(PARTS) for more in (0, 1)]
    return rows.select(*words.columns, F.explode(F.array(*keys)).alias("key"))


def near_words(words: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``(word, n, other, other_n)`` for every ordered pair of words exactly one edit apart.

    ``words`` holds ``(word, n)``, each word once and with at least
    ``min_chars`` characters, two or more.  One edit leaves the first or the
    last half of the characters in place; that test spares most candidates the
    edit distance.
    """
    if min_chars < 2:
        raise ValueError("min_chars must be at least 2: a half may not be empty")
    half = min_chars // 2
    keyed = _signatures(words.select("word", "n", F.hash(F.left("word", F.lit(half))).alias("head"),
                                     F.hash(F.right("word", F.lit(half))).alias("tail")))
    a, b = keyed.alias("a"), keyed.alias("b")
    meet = ((F.col("a.key") == F.col("b.key")) & (F.col("a.word") < F.col("b.word"))
            & ((F.col("a.head") == F.col("b.head")) | (F.col("a.tail") == F.col("b.tail")))
            & (F.levenshtein("a.word", "b.word", 1) == 1))
    pairs = a.join(b, meet).select(F.col("a.word").alias("word"), F.col("a.n").alias("n"),
                                   F.col("b.word").alias("other"), F.col("b.n").alias("other_n")).distinct()
    ways = F.array(F.struct("word", "n", "other", "other_n"),
                   F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"),
                            F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.inline(ways))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``(word, form)`` ends, in steps that double."""
    paths = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(paths.join(ahead, "root", "left").select("word", "root", "next"))
        if moved.filter("next is not null").isEmpty():
            return paths
        paths = moved.select("word", F.coalesce("next", "root").alias("root"))


def variant_forms(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT,
                  ratio: int = RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word with enough characters and occurrences.

    The first column of ``words`` holds one occurrence a row; nulls are no
    words.  ``n`` counts a word, ``n_near`` the words one edit away.  ``form``
    is the most frequent of those (ties: the smallest) if it occurs at least
    ``ratio`` times as often as the word, else null; ``root`` is where
    following forms ends, the word itself if it has none.  ``ratio`` is above
    1, so forms never lead back.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or two words can be each other's form")
    word = F.col(words.columns[0])
    counts = checkpointed(words.select(word.alias("word")).filter(F.char_length("word") >= min_chars)
                          .groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("word")))
    near = near_words(counts, min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    judged = checkpointed(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best")).alias("best")))
    roots = _roots(judged.filter("best is not null").select("word", F.col("best.word").alias("form")))
    return judged.join(roots, "word", "left").select(
        "word", F.col("best.word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        (-F.col("best.less")).alias("form_n"))


def spelling_variants(docs: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """:func:`variant_forms` of the Latin-letter words in all texts; null and empty texts have none."""
    runs = letter_runs(F.col(text_col).cast("string"), min_chars)
    return variant_forms(docs.select(F.explode(runs).alias("word")), min_chars, min_count, ratio)
