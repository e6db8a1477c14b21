"""Removing lines that equal or nearly equal an earlier line, in this or another document.

Lines within ``max_edits`` edits are found by segments: of a line cut into
``max_edits + 1`` segments, at least one stands unchanged in any line that
near.  Every line registers the pieces of its text where a segment of a line as
long or slightly shorter could stand, its own segments among them.  Lines that
meet are compared by how often common letters occur, which many edits change,
and then by edit distance within a band of ``max_edits``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
# Two edits in a shorter line often make another one: a further date, number or name.
MIN_CHARS = 30
# Frequent letters whose counts tell lines apart.
PROFILE_LETTERS = "etaoinsrhldc"
PROFILE_BITS = 2 * len(PROFILE_LETTERS)


def _segment(chars: Column, number: int, segments: int) -> tuple[Column, Column]:
    """Start (from 1) and length of segment ``number`` (from 0) of a line; the last ones are the longer."""
    short = F.floor(chars / segments)
    first_longer = segments - chars % segments
    start = 1 + number * short + F.greatest(number - first_longer, F.lit(0))
    return start.cast("int"), (short + (first_longer <= number).cast("int")).cast("int")


def letter_profile(line: Column) -> Column:
    """24 bits of which an edit changes two at most: how often twelve letters occur, modulo 4.

    The remainders are written in Gray code, where neighbours differ in one bit.
    """
    profile = F.lit(0)
    for letter in PROFILE_LETTERS:
        count = (F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter)))).bitwiseAND(F.lit(3))
        profile = F.shiftleft(profile, 2).bitwiseOR(count.bitwiseXOR(F.shiftright(count, 1)))
    return profile.cast("long")


def segment_keys(line: Column, chars: Column, profile: Column, max_edits: int) -> Column:
    """Keys under which a line meets lines as long or up to ``max_edits`` characters shorter.

    One for each place where a segment of such a line can stand: a segment has
    moved by no more than the edits before it, and the edits after it must make
    up the rest of the difference in length.  A key holds a hash of the segment
    in its upper bits, whether it is the line's own segment in its own place,
    and the line's profile in the lowest bits.
    """
    keys = []
    for shorter in range(max_edits + 1):
        other = chars - shorter
        for number in range(max_edits + 1):
            start, length = _segment(other, number, max_edits + 1)
            after = max_edits - number
            for shift in range(max(-number, shorter - after), min(number, shorter + after) + 1):
                hashed = F.xxhash64(F.lit(number), other, F.substring(line, start + shift, length))
                own = 0 if shorter or shift else 1 << PROFILE_BITS
                keys.append(F.shiftleft(F.shiftright(hashed, PROFILE_BITS + 1), PROFILE_BITS + 1)
                            .bitwiseOR(F.lit(own).cast("long")).bitwiseOR(profile))
    return F.array(*keys)


def near_pairs(lines: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``(a, b)`` hashes of lines that share a segment and so may be within ``max_edits`` edits.

    ``lines`` holds ``(line_hash, line)``, each different line once.  Lines
    that meet in one's own segment go on if their profiles are near enough, so
    long lines with one segment in common and more edits elsewhere do not.
    """
    # Length and profile are columns of their own, so that they are not taken anew for every key.
    known = lines.select("line_hash", "line", F.char_length("line").alias("chars"), letter_profile(F.col("line")).alias("profile"))
    keyed = known.select("line_hash", F.explode(segment_keys(F.col("line"), F.col("chars"), F.col("profile"), max_edits)).alias("key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    own, profile = F.lit(1 << PROFILE_BITS), F.lit((1 << PROFILE_BITS) - 1)
    meet = ((F.shiftright("a.key", PROFILE_BITS + 1) == F.shiftright("b.key", PROFILE_BITS + 1))
            & (F.col("a.line_hash") < F.col("b.line_hash"))
            & (F.col("a.key").bitwiseOR(F.col("b.key")).bitwiseAND(own) != 0)
            & (F.bit_count(F.col("a.key").bitwiseXOR(F.col("b.key")).bitwiseAND(profile)) <= 2 * max_edits))
    return a.join(b, meet).select(F.col("a.line_hash").alias("a"), F.col("b.line_hash").alias("b")).distinct()


def _without(lines: Column | str, gone: Column | str) -> Column:
    """The lines whose numbers, from 0, are not in the ascending array ``gone``."""
    count, gone = F.greatest(F.size(lines), F.lit(0)), F.coalesce(gone, F.array().cast("array<int>"))
    return F.flatten(F.zip_with(F.concat(F.array(F.lit(-1)), gone), F.concat(gone, F.array(count)),
                                lambda a, b: F.slice(lines, a + 2, b - a - 1)))


def _texts_of(places: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the column ``line`` to ``(line_hash, first)``, looking the lines up in the documents."""
    by_row = (places.groupBy("first.row_id", "first.row_hash")
              .agg(F.collect_list(F.struct("line_hash", "first")).alias("wanted")))
    return (texts.join(by_row, ["row_id", "row_hash"])
            .select(F.split("text", "\n", -1).alias("lines"), F.explode("wanted").alias("wanted"))
            .select("wanted.*", F.element_at("lines", F.col("wanted.first.line_no") + 1).alias("line")))


def remove_near_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int = MAX_EDITS,
                      min_chars: int = MIN_CHARS) -> DataFrame:
    """``(doc_id, n_lines, n_removed, text)``, one row per row of ``docs``.

    Lines end at a line feed.  A line is removed if it equals an earlier line,
    or if both have at least ``min_chars`` characters and are within
    ``max_edits`` edits (insertions, deletions, replacements); earlier means a
    smaller id, then a place further up.  Blank lines part paragraphs and
    always stay.  A null text has no lines.  Rows equal in id and text count
    as one document.

    Hashes only bring lines together; the texts decide.  The texts are
    shuffled once, by document: every step that needs some lines looks them up
    there, and the other tables hold hashes and places.
    """
    if max_edits < 0 or min_chars <= 2 * max_edits:
        raise ValueError("min_chars must be above twice max_edits, or segments can be empty")
    text, number = F.col(text_col).cast("string"), F.col(id_col).cast("long")
    # The lowest bit of row_hash tells a null id.
    row_hash = F.xxhash64(text).bitwiseAND(F.lit(-2)).bitwiseOR(number.isNull().cast("long"))
    keyed = docs.select(F.coalesce(number, F.lit(0)).alias("row_id"), row_hash.alias("row_hash"), text.alias("text"))
    texts = keyed.repartition("row_id", "row_hash")
    every = (keyed.select("row_id", "row_hash", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
             .filter(F.col("line").rlike(r"\S"))
             .select("row_id", "row_hash", "line_no", F.xxhash64("line").alias("line_hash"),
                     F.xxhash64(F.lit(1), "line").alias("check")))
    place = F.struct("row_id", "row_hash", "line_no", "check")
    firsts = every.groupBy("line_hash").agg(F.min(place).alias("first"))

    placed = every.join(firsts, "line_hash").filter(F.col("check") == F.col("first.check"))
    again = (placed.filter(place > F.col("first")).groupBy("row_id", "row_hash")
             .agg(F.sort_array(F.collect_set("line_no")).alias("again")))
    once = (texts.join(again, ["row_id", "row_hash"], "left").select(F.split("text", "\n", -1).alias("lines"), "again")
            .select(F.explode(_without("lines", "again")).alias("line")).filter(F.char_length("line") >= min_chars))

    met = near_pairs(once.select(F.xxhash64("line").alias("line_hash"), "line"), max_edits)
    either = met.select(F.explode(F.array("a", "b")).alias("line_hash")).distinct()
    compared = _texts_of(firsts.join(either, "line_hash"), texts)
    later = F.when(F.col("first_a") > F.col("first_b"), F.col("a")).otherwise(F.col("b"))
    near = (met.join(compared.toDF("a", "first_a", "line_a"), "a").join(compared.toDF("b", "first_b", "line_b"), "b")
            .filter(F.levenshtein("line_a", "line_b", max_edits) >= 0)
            .select(later.alias("line_hash"), F.lit(True).alias("near")).distinct())

    gone = (every.join(firsts.join(near, "line_hash", "left"), "line_hash")
            .filter((F.col("check") == F.col("first.check")) & (F.col("near").isNotNull() | (place > F.col("first"))))
            .groupBy("row_id", "row_hash").agg(F.sort_array(F.collect_set("line_no")).alias("gone")))
    rows = (texts.join(gone, ["row_id", "row_hash"], "left")
            .select(F.when(F.col("row_hash").bitwiseAND(F.lit(1)) == 0, F.col("row_id")).alias("doc_id"),
                    F.split("text", "\n", -1).alias("lines"), "gone"))
    return rows.select("doc_id", F.greatest(F.size("lines"), F.lit(0)).alias("n_lines"),
                       F.greatest(F.size("gone"), F.lit(0)).alias("n_removed"),
                       F.coalesce(F.array_join(_without("lines", "gone"), "\n"), F.lit("")).alias("text"))
