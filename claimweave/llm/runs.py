"""Periodic runs: stretches of words in which a phrase repeats over and over.

Two words ``p`` places apart that are equal lie on the diagonal of lag ``p``.
Going through a text, each word's latest earlier occurrence makes the match of
its lag one longer; when the lag changes the diagonal ends, and it is a run if
it was long enough.  Following single words that way costs the square of a
common word's count, so a lag between ``w / 2`` and ``w`` is followed by blocks
of ``w`` words, ``w`` being a power of two: within a run, the latest earlier
occurrence of such a block lies exactly one period back.  Blocks that occur
once have no diagonal, and only blocks made of recurring ones go on to the next
``w``, so ordinary text is done after a few short steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimweave.llm.words import word_hashes

MIN_WORDS = 6
MIN_REPEATS = 4
RUN_TYPE = "array<struct<start: long, length: long, period: long>>"
_ARROW_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _recurring(first: np.ndarray, second: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(place, code, lag)`` of the pairs of codes that occur more than once, by place.

    Equal pairs get equal codes; ``lag`` is the distance to the latest earlier
    place of the pair, 0 at its first.
    """
    order = np.lexsort((second, first)) if len(second) else np.argsort(first, kind="stable")
    a, new = first[order], np.ones(len(order), bool)
    new[1:] = a[1:] != a[:-1]
    if len(second):
        b = second[order]
        new[1:] |= b[1:] != b[:-1]
    at = places[order]
    lag = np.zeros(len(at), np.int64)
    lag[1:] = np.where(new[1:], 0, at[1:] - at[:-1])
    keep = ~new
    keep[:-1] |= ~new[1:]
    at, code, lag = at[keep], np.cumsum(new)[keep], lag[keep]
    back = np.argsort(at)
    return at[back], code[back], lag[back]


def periodic_runs(hashes: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs of a word sequence, by start, then period.

    A run is a longest stretch with smallest period ``p`` and at least
    ``max(min_words, min_repeats * p)`` words.
    """
    n, width, found = len(hashes), 1, [np.empty((0, 3), np.int64)]
    at, code, lag = _recurring(hashes, hashes[:0], np.arange(n))
    while len(at):
        on = np.flatnonzero((lag > width // 2) & (lag <= width))
        if len(on):
            begins = np.concatenate(([True], (np.diff(at[on]) != 1) | (np.diff(lag[on]) != 0)))
            firsts = on[begins]
            matches = np.diff(np.concatenate((np.flatnonzero(begins), [len(on)]))) + width - 1
            period = lag[firsts]
            rows = np.column_stack((at[firsts] - period, matches + period, period))
            found.append(rows[rows[:, 1] >= np.maximum(min_words, min_repeats * period)])
        if width >= n // min_repeats:
            break
        # A block of twice the width recurs only where both its halves do.
        later = np.searchsorted(at, at + width)
        later[later == len(at)] = 0
        both = np.flatnonzero(at[later] == at + width)
        width *= 2
        if not len(both):
            break
        at, code, lag = _recurring(code[both], code[later[both]], at[both])
    rows = np.concatenate(found)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def repeated_words(runs: np.ndarray, n_words: int) -> np.ndarray:
    """True for each word that a run contains after its first period."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges[:-1]) > 0


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS,
                  min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``(doc_id, runs, text)``, one row per row of ``docs``: its runs, and its words with each run cut to one period.

    Words are runs of anything but ASCII white space, numbered from 0, and are
    joined by one space.  ``runs`` holds ``(start, length, period)`` by start,
    then period.  A null text has no words and gives an empty text; ids may be
    null or repeated, other columns are not read.
    """
    if min_words < 1 or min_repeats < 3:
        raise ValueError("a run takes at least one word and three periods: below, no block need recur in it")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, kept = [], []
            for text in batch.column(1):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                found = periodic_runs(word_hashes(data), min_words, min_repeats)
                words = data.split()
                if len(found):
                    words = [words[i] for i in np.flatnonzero(~repeated_words(found, len(words)))]
                runs.append([dict(zip(("start", "length", "period"), row)) for row in found.tolist()])
                kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(runs, _ARROW_RUNS), pa.array(kept, pa.string())], ["doc_id", "runs", "text"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, runs {RUN_TYPE}, text string")
