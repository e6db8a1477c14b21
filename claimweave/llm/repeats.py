"""Removing passages that occur more than once in a corpus.

A passage is repeated if its ``min_words`` consecutive words start at more than
one place.  Repeats are found from anchors: among the short word sequences in
every window of ``min_words`` words, the one with the smallest hash.  Equal
windows have equal anchors, so only stretches of text around an anchor that
occurs twice are looked at.  Such a stretch runs as far both ways as its
anchor holds.  Stretches that are equal as a whole are repeated whole; where
stretches of one anchor differ, one of each kind is compared window by window,
which gives the exact ends of what they share.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimweave.llm.tables import stored
from claimweave.llm.words import mix, window_hashes, window_minima, word_hashes

MIN_WORDS = 35
ANCHOR_WORDS = 8
_SECOND = 0xD1342543DE82EF95  # factor of a second, independent window hash


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def stretches(words: np.ndarray, min_words: int, anchor_words: int) -> tuple[np.ndarray, ...]:
    """``(anchor, content, start, windows)`` of each stretch of windows with one anchor.

    ``content`` is a hash of all its windows in order.
    """
    anchors = window_minima(window_hashes(words, anchor_words), min_words - anchor_words + 1)
    if not len(anchors):
        none = np.empty(0, np.int64)
        return anchors, anchors, none, none
    start = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    windows = np.diff(np.append(start, len(anchors)))
    offset = (np.arange(len(anchors)) - np.repeat(start, windows)).astype(np.uint64)
    content = np.add.reduceat(mix(window_hashes(words, min_words) + mix(offset)), start)
    return anchors[start], content, start, windows


def _stretch_table(docs: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches(word_hashes(_bytes(t.as_py())), min_words, anchor_words) for t in batch.column(2)]
            if not found:
                continue
            rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            anchor, content, start, windows = (np.concatenate(part) for part in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                 pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                 pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))],
                ["row_id", "row_hash", "anchor", "content", "start", "windows"])

    return docs.mapInArrow(run, "row_id long, row_hash long, anchor long, content long, start int, windows int")


def _window_table(docs: DataFrame, min_words: int) -> DataFrame:
    """One row for each window of the listed stretches, with a 128-bit hash of its words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (text, spans) in enumerate(zip(batch.column(2), batch.column(3))):
                words = word_hashes(_bytes(text.as_py()))
                first, second = window_hashes(words, min_words), window_hashes(words, min_words, _SECOND)
                at = np.unique(np.concatenate([np.arange(s["start"], s["start"] + s["windows"])
                                               for s in spans.as_py()]))
                own = pa.array(np.full(len(at), row))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(own), batch.column(1).take(own), pa.array(first[at].view(np.int64)),
                     pa.array(second[at].view(np.int64)), pa.array(at.astype(np.int32))],
                    ["row_id", "row_hash", "first", "second", "start"])

    return docs.mapInArrow(run, "row_id long, row_hash long, first long, second long, start int")


def covered_words(words: np.ndarray, spans: list[dict], min_words: int) -> np.ndarray:
    """Which words lie in a repeated window: one of ``spans``, or one that this text repeats itself."""
    windows = window_hashes(words, min_words)
    if not len(windows):
        return np.zeros(len(words), bool)
    _, back, count = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = count[back] > 1
    for span in spans:
        repeated[span["start"]:span["start"] + span["windows"]] = True
    steps = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(repeated)
    steps[at] += 1
    steps[at + min_words] -= 1
    return np.cumsum(steps)[:-1] > 0


def _remove(docs: DataFrame, min_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, texts = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data = _bytes(text.as_py())
                gone = covered_words(word_hashes(data), spans.as_py() or [], min_words)
                kept = data.split()
                total.append(len(kept))
                removed.append(int(gone.sum()))
                texts.append(b" ".join(compress(kept, ~gone) if removed[-1] else kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return docs.mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS,
                   anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)``, one row per row of ``docs``.

    Every word covered by a repeated window is removed, in all places it
    occurs, the first one included; the others are joined by one space.  Words
    are runs of anything but ASCII white space.  A null text has no words.
    Rows that are equal repeat each other.  A task holds one document's word
    hashes, some hundred bytes per word.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")
    text = F.col(text_col).cast("string")
    keyed = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias("row_id"),
                        F.xxhash64(text).alias("row_hash"), text.alias("text"), F.col(id_col).alias("doc_id"))
    every = stored(_stretch_table(keyed.select("row_id", "row_hash", "text"), min_words, anchor_words), "stretches")
    # Counts are stored before they are joined: a join of two plain tables can split a frequent key.
    twice = stored(every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor"),
                   "shared-anchors")
    shared = stored(every.join(twice, "anchor"), "shared-stretches")
    kinds = stored(shared.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row_id", "row_hash", "start", "windows")).alias("one")),
        "stretch-kinds")
    whole = (shared.join(kinds.filter("n > 1").select("anchor", "content"), ["anchor", "content"])
             .select("row_id", "row_hash", "start", "windows"))
    differing = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("k")).filter("k > 1").select("anchor")
    compared = (kinds.join(differing, "anchor").select("one.*").groupBy("row_id", "row_hash")
                .agg(F.collect_list(F.struct("start", "windows")).alias("spans")))
    # Both joins with the texts use one shuffle of them.
    texts = keyed.repartition("row_id", "row_hash")
    windows = _window_table(texts.join(compared, ["row_id", "row_hash"])
                            .select("row_id", "row_hash", "text", "spans"), min_words)
    windows = stored(windows, "windows")
    again = stored(windows.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
                   .select("first", "second"), "repeated-windows")
    parts = (windows.join(again, ["first", "second"])
             .select("row_id", "row_hash", "start", F.lit(1).alias("windows")))
    spans = (whole.unionAll(parts).groupBy("row_id", "row_hash")
             .agg(F.collect_list(F.struct("start", "windows")).alias("spans")))
    return _remove(texts.join(spans, ["row_id", "row_hash"], "left").select("doc_id", "text", "spans"), min_words)
