"""Finding benchmark items inside documents, word changes included.

An item that may have e word edits is cut into e + 1 segments.  Each edit
changes one segment at most, so some segment stands unchanged in every text
that holds the item: looking up the segments of all items in a document misses
nothing, whatever the item's length.  Where one is met, the words around it are
counted first, and the edit distance between the item and the text there
decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimweave.llm.tables import keep_rows, keyed_texts
from claimweave.llm.words import window_hashes, word_hashes

MAX_EDIT_SHARE = 0.2
# One edit in a shorter item often makes another phrase, so those have to stand unchanged.
MIN_WORDS = 10
# Words of a segment that are looked up; more would hardly tell places apart.
WIDEST = 6
# Words around possible places that are counted at once.
COUNTED_AT_ONCE = 1 << 20
# Items searched for in one pass over the documents, as bytes of text.
BLOCK_BYTES = 4_000_000
# Words of documents searched at once.
WORDS_AT_ONCE = 50_000

# White space and ASCII punctuation separate words; letters of other scripts belong to them.
SEPARATORS = np.array([not (chr(b).isalnum() or b >= 128) if b < 128 else False for b in range(256)])


# Scripts written without spaces (Thai, Lao, Burmese, Khmer, kana, Han), and the punctuation used with them.
UNSPACED = re.compile("([\u0e01-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30fa\u30fc-\u30ff"
                      "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
WIDE_MARKS = re.compile("[\u3000-\u3003\u3008-\u3020\u3030\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")


def item_words(text: str | None) -> np.ndarray:
    """Word hashes of a text, A-Z lower-cased and without punctuation.

    In scripts written without spaces every character is a word.
    """
    text = text or ""
    if not text.isascii():
        text = UNSPACED.sub(r" \1 ", WIDE_MARKS.sub(" ", text))
    return word_hashes(text.encode("utf-8", "surrogatepass").lower(), SEPARATORS)


class ItemIndex:
    """Segments of the benchmark items of one block."""

    def __init__(self, items: list[tuple[int, str]], max_edit_share: float = MAX_EDIT_SHARE):
        self.items = [(i, w) for i, w in ((i, item_words(t)) for i, t in items) if len(w)]
        sizes = np.array([len(w) for _, w in self.items], np.int64)
        self.max_edits = np.where(sizes < MIN_WORDS, 0, (max_edit_share * sizes).astype(np.int64))
        words = np.concatenate([w for _, w in self.items] + [np.empty(0, np.uint64)])
        segments = np.minimum(self.max_edits + 1, sizes)
        owner = np.repeat(np.arange(len(sizes)), segments)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(segments) - segments, segments)
        start = number * sizes[owner] // segments[owner]
        width = np.minimum((number + 1) * sizes[owner] // segments[owner] - start, WIDEST)
        begin = (np.cumsum(sizes) - sizes)[owner] + start
        self.bits = max(16, int(np.ceil(np.log2(64 * len(owner) + 1))))
        self.tables = []
        for wide in np.unique(width).tolist():
            own = np.flatnonzero(width == wide)
            keys = window_hashes(words, wide)[begin[own]]
            met = np.zeros(1 << self.bits, bool)
            met[keys >> np.uint64(64 - self.bits)] = True
            order = np.argsort(keys, kind="stable")
            self.tables.append((wide, met, keys[order], owner[own[order]], start[own[order]]))

    def places(self, words: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Rows ``(item, text, place)``, ascending: where items would begin by the segments that are met."""
        found = [np.empty((0, 3), np.int64)]
        for wide, met, keys, owner, start in self.tables:
            hashes = window_hashes(words, wide)
            at = np.flatnonzero(met[hashes >> np.uint64(64 - self.bits)])
            low, high = np.searchsorted(keys, hashes[at]), np.searchsorted(keys, hashes[at], "right")
            times = high - low
            entry = np.arange(times.sum()) + np.repeat(low - (np.cumsum(times) - times), times)
            at = np.repeat(at, times)
            text = np.searchsorted(begins, at, "right") - 1
            found.append(np.stack((owner[entry], text, at - begins[text] - start[entry]), 1))
        every = np.concatenate(found)
        every = every[np.lexsort(every.T[::-1])]
        return every[np.concatenate(([True], (every[1:] != every[:-1]).any(1)))[:len(every)]]

    def search(self, texts: list[np.ndarray]) -> list[tuple[int, int, int, int, int]]:
        """``(text, item_id, first_word, edits, words)`` for each item found in each text, at its best place."""
        begins = np.cumsum([0, *map(len, texts)])
        words = np.concatenate([*texts, np.empty(0, np.uint64)])
        places = self.places(words, begins)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for own in np.split(places, np.flatnonzero(np.diff(places[:, 0])) + 1) if len(places) else ():
            item = int(own[0, 0])
            wanted, max_edits = self.items[item][1], int(self.max_edits[item])
            for text, place in own[enough_shared(wanted, max_edits, words, begins, own[:, 1], own[:, 2]), 1:].tolist():
                if best.get((text, item), (1, 0))[0] == 0:
                    continue
                found = best_match(wanted, texts[text], place, max_edits)
                if found is not None and found < best.get((text, item), (len(wanted) + 1, 0)):
                    best[text, item] = found
        return [(text, self.items[i][0], place, edits, len(self.items[i][1]))
                for (text, i), (edits, place) in sorted(best.items())]


def enough_shared(item: np.ndarray, max_edits: int, words: np.ndarray, begins: np.ndarray, text: np.ndarray,
                  place: np.ndarray) -> np.ndarray:
    """Whether around each place so many words are the item's as ``max_edits`` edits leave at least."""
    known = np.sort(item)
    around = np.arange(-max_edits, len(item) + max_edits)
    rows = max(1, COUNTED_AT_ONCE // len(around))
    out = [np.empty(0, bool)]
    for first in range(0, len(place), rows):
        own = slice(first, first + rows)
        at = (begins[text[own]] + place[own])[:, None] + around
        inside = (at >= begins[text[own]][:, None]) & (at < begins[text[own] + 1][:, None])
        read = words[np.clip(at, 0, len(words) - 1)]
        same = known[np.minimum(np.searchsorted(known, read), len(known) - 1)] == read
        out.append((same & inside).sum(1) >= len(item) - max_edits)
    return np.concatenate(out)


def best_match(item: np.ndarray, words: np.ndarray, place: int, max_edits: int) -> tuple[int, int] | None:
    """``(edits, start)`` of the piece of text near ``place`` with the fewest word edits to ``item``.

    None if that takes more than ``max_edits``.  ``start`` is where the text
    around it begins to be searched unless the item stands there unchanged.
    """
    if place >= 0 and np.array_equal(words[place:place + len(item)], item):
        return 0, place
    low = max(0, place - max_edits)
    text = words[low:max(0, place + len(item) + max_edits)]
    # A word that the text lacks costs an edit wherever the item stands.
    if len(item) - np.isin(item, text).sum() > max_edits:
        return None
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)  # the item may begin anywhere in the text
    for number, word in enumerate(item, 1):
        new = np.concatenate(([number], np.minimum(row[1:] + 1, row[:-1] + (text != word))))
        row = np.minimum.accumulate(new - columns) + columns
        if row.min() > max_edits:
            return None
    return int(row.min()), low


def find_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text",
               max_edit_share: float = MAX_EDIT_SHARE) -> DataFrame:
    """``(doc_id, item_id, first_word, edits, item_words)``: each item found in each document.

    An item of n words is found if some piece of the document turns into it
    with at most ``max_edit_share * n`` word edits.  Case and punctuation do
    not count.  Items under ``MIN_WORDS`` words are found where they stand
    unchanged; null ones and those without words are not searched for.  The
    benchmark is taken in blocks of about ``BLOCK_BYTES``, each sent to all
    tasks for one pass over the documents, so its size is free.
    """
    items = benchmark.select(F.col(item_id_col).cast("long").alias("item_id"),
                             F.col(item_text_col).cast("string").alias("text")).filter("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // BLOCK_BYTES) + 1
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    found = None
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        passed = rows.mapInArrow(_searcher([tuple(r) for r in own], max_edit_share),
                                 "doc_id long, item_id long, first_word int, edits int, item_words int")
        found = passed if found is None else found.unionAll(passed)
    return found


def _searcher(items: list[tuple[int, str]], max_edit_share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items, max_edit_share)
        names = ["doc_id", "item_id", "first_word", "edits", "item_words"]
        for batch in batches:
            first, count, texts = 0, 0, []
            for row, text in enumerate(batch.column(1), 1):
                texts.append(item_words(text.as_py()))
                count += len(texts[-1])
                if count < WORDS_AT_ONCE and row < batch.num_rows:
                    continue
                found = index.search(texts)
                if found:
                    at, item, *rest = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first).take(pa.array(at)), pa.array(item, pa.int64()),
                         *(pa.array(c, pa.int32()) for c in rest)], names)
                first, count, texts = row, 0, []

    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **settings) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, columns unchanged."""
    found = find_items(keyed_texts(docs, id_col, text_col), benchmark, **settings)
    return keep_rows(docs, found.select("doc_id").distinct(), id_col, text_col, keep=False)
