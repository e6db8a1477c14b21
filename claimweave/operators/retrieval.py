"""The best documents of many word searches at once.

A common word is in most documents and in many searches, so the pairs of a
search and a document that share a word outnumber both.  They never become rows
here: documents are dealt into blocks and searches into chunks, and a task adds
up the scores of one block for one chunk and returns only the best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimweave.operators.extraction import persisted
from claimweave.operators.neighbors import grid
from claimweave.operators.ranking import top_k_per_group
from claimweave.operators.weighting import BROADCAST_TERM_LIMIT
from claimweave.session import reliable_checkpoint

# Scores are compared to so many decimals.
DIGITS = 9
# Sizes of a cell at most.
DOCUMENTS_PER_BLOCK = 50_000
SEARCHES_PER_CHUNK = 250_000
# Weights that are added up at once, unless one search needs more.
PAIRS_AT_ONCE = 1_000_000


def _entries(lists: pa.ChunkedArray, value: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, term number and value of each entry of a column of lists."""
    rows = np.repeat(np.arange(len(lists)), pa.compute.list_value_length(lists).to_numpy())
    entries = pa.compute.list_flatten(lists)
    return rows, *(pa.compute.struct_field(entries, name).to_numpy() for name in ("number", value))


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new group begins in columns that are sorted together."""
    return np.flatnonzero(np.logical_or.reduce([np.diff(c, prepend=c[:1] - 1) != 0 for c in columns]))


def score_cell(searches: pa.Table, documents: pa.Table, n: int) -> pa.Table:
    """``(search, source_file, score)``: the ``n`` best of some documents for each of some searches.

    ``searches`` holds ``(search, words)``, lists of term number and
    similarity, ``documents`` ``(source_file, terms)``, lists of term number
    and weight.  Weights and similarities are above 0.
    """
    documents = documents.take(pa.compute.sort_indices(documents["source_file"], null_placement="at_start"))
    search, wanted, similarity = _entries(searches["words"], "similarity")
    document, number, weight = _entries(documents["terms"], "tfidf")
    order = np.argsort(number, kind="stable")
    document, number, weight = document[order], number[order], weight[order]
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(number) and len(wanted):
        first = _starts(number, document)
        document, number, weight = document[first], number[first], np.add.reduceat(weight, first)
        begin = _starts(number)
        terms, size = number[begin], np.diff(begin, append=len(number))
        # So many documents reach the n-th highest weight of a term; what scores less is not among the best.
        highest = weight[np.lexsort((-weight, number))]
        nth = np.where(size >= n, highest[np.minimum(begin + n, begin + size) - 1], 0.0)
        place = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
        known = terms[place] == wanted
        search, place, similarity = search[known], place[known], similarity[known]
        least = np.zeros(len(searches))
        np.maximum.at(least, search, similarity * nth[place])
        pairs = np.bincount(search, size[place], len(searches)).cumsum()
        edges = np.searchsorted(search, np.append(_starts(pairs // PAIRS_AT_ONCE), len(searches)))
        for some in map(slice, edges[:-1], edges[1:]):
            count = size[place[some]]
            at = np.repeat(begin[place[some]] - count.cumsum() + count, count) + np.arange(count.sum())
            pair = np.repeat(search[some], count) * len(documents) + document[at]
            order = np.argsort(pair, kind="stable")
            first = _starts(pair[order])
            if len(first):
                score = np.add.reduceat((np.repeat(similarity[some], count) * weight[at])[order], first)
                asked, held = np.divmod(pair[order[first]], len(documents))
                good = score >= least[asked] - 10.0 ** -DIGITS
                asked, held, score = asked[good], held[good], np.round(score[good], DIGITS)
                order = np.lexsort((held, -score, asked))
                begins = _starts(asked[order])
                rank = np.arange(len(order)) - np.repeat(begins, np.diff(begins, append=len(order)))
                best = order[(rank < n) & (score[order] > 0)]
                found.append((asked[best], held[best], score[best]))
    asked, held, score = (np.concatenate(x) for x in zip(*found))
    return pa.table({"search": searches["search"].take(pa.array(asked)),
                     "source_file": documents["source_file"].take(pa.array(held)), "score": score})


def best_documents(words: DataFrame, weights: DataFrame, n: int) -> DataFrame:
    """``(search, rank, source_file, score)``: the ``n`` best documents of each search.

    ``words`` holds ``(search, term, similarity)`` with similarities above 0,
    ``weights`` ``(source_file, term, tfidf)``.  A document scores the sum of
    similarity times TF-IDF over the words it holds, rounded to ``DIGITS``
    decimals; ties go by ``source_file``, and scores of 0 do not count.
    """
    words = persisted(words)
    numbers = reliable_checkpoint(words.select("term").distinct().withColumn("number", F.monotonically_increasing_id()))
    if numbers.count() <= BROADCAST_TERM_LIMIT:
        numbers = F.broadcast(numbers)

    def lists(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
        return persisted(rows.join(numbers, "term").groupBy(key).agg(F.collect_list(F.struct("number", value)).alias(name)))

    searches = lists(words, "search", "similarity", "words")
    documents = lists(weights.filter(F.col("tfidf") > 0), "source_file", "tfidf", "terms")
    blocks, chunks = grid(documents.count(), searches.count(), SEARCHES_PER_CHUNK, DOCUMENTS_PER_BLOCK)

    def cells(rows: DataFrame, key: str, own: str, parts: int, other: str, copies: int) -> DataFrame:
        every: Column = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        return rows.select("*", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias(own), every.alias(other)).groupBy("block", "chunk")

    def score(asked: pa.Table, held: pa.Table) -> pa.Table:
        return score_cell(asked, held, n)

    scores = (cells(searches, "search", "chunk", chunks, "block", blocks)
              .cogroup(cells(documents, "source_file", "block", blocks, "chunk", chunks))
              .applyInArrow(score, "search long, source_file string, score double"))
    return top_k_per_group(scores, ["search"], [F.desc("score"), F.asc("source_file")], n)
