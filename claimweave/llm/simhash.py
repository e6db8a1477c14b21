"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found without comparing all
pairs.  A fingerprint is cut into two-bit segments and mapped to the number of
set bits in each; the Manhattan distance of two such count vectors never
exceeds the bit distance of their fingerprints.  If two fingerprints differ in
at most ``max_bits`` = 3 bits, then one of their halves differs in at most one
bit, so the count vectors of that half are equal or differ by one in one
segment.  Every fingerprint therefore registers in the grid cell of each
half's counts and in each cell one step below; candidates meet in a cell and
are verified by their exact bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimweave.llm.components import connected_components
from claimweave.llm.tables import checkpointed, free_name, keep_rows, keyed_texts, row_key

SEED = 42
MAX_BITS = 3
SHINGLE_WORDS = 3
# Shingle hashes whose bits are counted at once.
_BLOCK = 1 << 16
# Runs of a cell up to this length are compared by shifting; longer ones by search.
_SHORT_RUN = 48
_LOW_BITS = np.uint64(0x5555555555555555)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text, as an unsigned integer.

    Words are runs of anything but ASCII white space, with A-Z lower-cased;
    shingles are joined by one space and hashed with XXH64.  A shorter text is
    one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    firsts, lasts = starts[: len(words) - k + 1].tolist(), ends[k - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(firsts), _BLOCK):
        spans = zip(firsts[at:at + _BLOCK], lasts[at:at + _BLOCK])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(firsts), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)`` for every row; ``fp`` is the fingerprint as a signed bigint."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def grid_cells(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(cell, index)``: the cells in which each fingerprint registers.

    Two-bit segments hold counts 0, 1 or 2, packed side by side.  A cell number
    is the packed counts of one half, with the half as an extra high bit.
    """
    counts = (fps & _LOW_BITS) + ((fps >> np.uint64(1)) & _LOW_BITS)
    cells, index = [], []
    for half in (0, 1):
        home = (counts >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
        tag = np.uint64(half << 32)
        cells.append(home | tag)
        index.append(np.arange(len(fps)))
        for segment in range(16):
            step = np.uint64(1 << (2 * segment))
            lower = np.flatnonzero(home & np.uint64(3 << (2 * segment)))
            cells.append((home[lower] - step) | tag)
            index.append(lower)
    return np.concatenate(cells), np.concatenate(index)


def _search(fps: np.ndarray, max_bits: int) -> tuple[list, list]:
    """Links that connect whatever all links within ``max_bits`` connect.

    Breadth-first search over the rows not yet reached: a dense group is used
    up after a few steps, and each row is reached by one link at most.
    """
    left, right, rest = [], [], fps
    while len(rest):
        todo, rest = [rest[0]], rest[1:]
        while todo and len(rest):
            at = todo.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                left.append(np.full(len(found), at))
                right.append(found)
                todo.extend(found)
    return left, right


def link_cells(cell: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints of each cell; rows are sorted by cell."""
    left, right = [], []
    edges = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1], [True])))
    sizes = np.diff(edges)
    long_runs = np.flatnonzero(sizes > _SHORT_RUN)
    for run in long_runs:
        a, b = _search(np.unique(fps[edges[run]:edges[run + 1]]), max_bits)
        left += a
        right += b
    short = np.repeat(sizes <= _SHORT_RUN, sizes)
    cell, fps = cell[short], fps[short]
    for shift in range(1, int(sizes[sizes <= _SHORT_RUN].max(initial=1))):
        near = (cell[shift:] == cell[:-shift]) & (np.bitwise_count(fps[shift:] ^ fps[:-shift]) <= max_bits)
        left.append(fps[:-shift][near])
        right.append(fps[shift:][near])
    none = [np.empty(0, np.uint64)]
    return np.concatenate(left + none), np.concatenate(right + none)


def near_links(distinct_fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)`` links whose components are those of all pairs within ``max_bits`` bits.

    ``distinct_fps`` has one bigint column without repeats.  Rows of a cell are
    brought together by a shuffle on the cell and read in order, so a task
    holds one Arrow batch and the distinct fingerprints of one cell (8 bytes
    each).
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3: the grid finds one-bit differences per half")

    def register(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            cells, index = grid_cells(fps)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells.view(np.int64)), pa.array(fps[index].view(np.int64))], ["cell", "fp"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # rows of the last cell seen, which may go on

        def linked(cell: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
            a, b = link_cells(cell, fps, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            cell = batch.column(0).to_numpy(zero_copy_only=False)
            fps = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            cut = int(np.searchsorted(cell, cell[-1]))
            if cut or (held and held[-1][0][0] != cell[0]):
                yield linked(np.concatenate([c for c, _ in held] + [cell[:cut]]),
                             np.concatenate([f for _, f in held] + [fps[:cut]]))
                held = []
            held.append((cell[cut:], fps[cut:]))
        if held:
            yield linked(np.concatenate([c for c, _ in held]), np.concatenate([f for _, f in held]))

    cells = distinct_fps.mapInArrow(register, "cell long, fp long")
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``docs``.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest
    id reachable over links of at most ``max_bits`` differing bits.  Equal
    fingerprints are linked too, those of texts without words among them.  A
    null text counts as empty; a null id takes part in links but never names a
    group (``component_id`` is null where no linked row has an id).
    """
    marked = checkpointed(fingerprints(docs, id_col, text_col, shingle_words))
    nodes = marked.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = connected_components(near_links(nodes.select("fp"), max_bits))
    nodes = (nodes.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
             .select("fp", "least", F.coalesce("root", "fp").alias("root")))
    named = nodes.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = nodes.join(named, "root").select("fp", "component_id")
    return marked.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, columns unchanged.

    A null id comes after all others.  Rows equal in id and text are copies of
    one document: one of them stays.
    """
    groups = near_duplicate_groups(keyed_texts(docs, id_col, text_col), "doc_id", "text", shingle_words, max_bits)
    ids = docs.select(row_key(docs[id_col], docs[text_col]).alias("doc_id"), docs[id_col].alias("id")).distinct()
    first = F.min(F.struct(F.col("id").isNull(), "id", "doc_id"))["doc_id"]
    kept = groups.select("doc_id", "component_id").distinct().join(ids, "doc_id").groupBy("component_id").agg(first.alias("key"))
    key = free_name(docs, "row_key")
    return (keep_rows(docs, kept.select("key"), id_col, text_col)
            .withColumn(key, row_key(F.col(id_col), F.col(text_col))).dropDuplicates([key]).drop(key))
