"""Document fingerprints from the words that follow common words.

After every common word, sentence sign or bracket a chain of the next content
words is read; the set of these chains is the document's fingerprint.  Common
words are spread evenly over prose and rare in menus, so the chains follow what
is written rather than how it is laid out.  Fingerprints are compared by the
Jaccard likeness of their sets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHAIN_WORDS = 3
SIMILARITY = 0.8
# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = ("the", "a", "an", "is", "was", "of", "to", "and", "in", "that", "for", "with",
                "der", "die", "das", "ist", "und", "von", "ein", "eine", "den", "mit", "zu",
                "le", "la", "les", "est", "et", "un", "une", "des", "du", "que",
                "el", "los", "las", "es", "de", "y", "en", "del", "por")
_MARK = "\u0001"


def signatures(text: Column, chain_words: int = CHAIN_WORDS) -> Column:
    """Ascending array of the 32-bit hashes of a text's chains.

    A text that has no chain, for want of content words, gets the hash of the
    whole text instead, and a null or blank text an empty array.
    """
    text = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.regexp_replace(F.concat(F.lit(f" {_MARK} "), text, F.lit(" ")), r"[\s,]+", " ")
    signed = F.regexp_replace(spaced, rf"[^\p{{L}}\p{{N}} ]+", f" {_MARK} ")
    marked = F.regexp_replace(signed, f"(?<= )(?:(?:{_MARK}|{'|'.join(COMMON_WORDS)}) ++)++", _MARK)
    chain = f"{_MARK}(?=([^ {_MARK}]+(?: ++{_MARK}?[^ {_MARK}]+){{0,{chain_words - 1}}}))"
    hashes = F.transform(F.regexp_extract_all(marked, F.lit(chain), F.lit(1)),
                         lambda c: F.crc32(F.replace(c, F.lit(_MARK), F.lit(""))))
    found = F.sort_array(F.array_distinct(hashes))
    return F.when(F.size(found) > 0, found).when(F.trim(text) != "", F.array(F.crc32(text))).otherwise(
        F.array().cast("array<bigint>"))


def fingerprint(found: Column) -> Column:
    """Signatures as a string of hexadecimal numbers."""
    return F.array_join(F.transform(found, lambda s: F.lower(F.hex(s))), " ")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard likeness of two signature arrays, 0 where it is below ``at_least``; two empty ones are alike.

    The sets are only compared if their sizes allow that likeness.
    """
    smaller, larger = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    both = F.size(F.array_intersect(a, b))
    exact = both / (F.size(a) + F.size(b) - both)
    return (F.when(larger == 0, F.lit(1.0)).when(smaller < at_least * larger, F.lit(0.0))
            .otherwise(F.when(exact >= at_least, exact).otherwise(F.lit(0.0))))


def similar_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         similarity: float = SIMILARITY) -> DataFrame:
    """``(a, b, likeness)`` of the different fingerprints that are at least ``similarity`` alike.

    Documents are represented by the smallest id with their fingerprint, so
    copies add nothing.  Sets are partitioned by length: partners stand in the
    same or the next part.  Among sets that alike, the first signatures in
    ascending order, as many as can be missing and one more, must meet.
    """
    if not 0 < similarity < 1:
        raise ValueError("similarity must lie between 0 and 1")
    sets = (docs.select(F.col(id_col).alias("id"), signatures(F.col(text_col)).alias("found"))
            .filter(F.size("found") > 0).groupBy("found").agg(F.min("id").alias("id"))
            .withColumn("part", F.floor(F.ln(F.size("found")) / F.lit(-math.log(similarity)) + 1e-9)))
    first = F.slice("found", 1, F.size("found") - F.ceil(F.size("found") * similarity - 1e-9).cast("int") + 1)
    left = sets.select(F.col("id").alias("a"), F.col("found").alias("of_a"), F.explode(first).alias("signature"), "part")
    right = sets.select(F.col("id").alias("b"), F.col("found").alias("of_b"), F.explode(first).alias("signature"),
                        F.col("part").alias("own")).withColumn("part", F.explode(F.array("own", F.col("own") - 1)))
    met = left.join(right, ["signature", "part"]).filter((F.col("own") > F.col("part")) | (F.col("a") < F.col("b")))
    return (met.withColumn("likeness", likeness(F.col("of_a"), F.col("of_b"), similarity)).filter("likeness > 0")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "likeness").distinct())
