"""Vocabulary, term counts, inverse document frequency and TF-IDF as tables.

A corpus is any DataFrame with one row per document, identified by one or
more key columns, and a ``tokens`` array column.  Vocabularies and weights are
ordinary tables, so they can be stored, joined and checked in SQL.

Plan shape (one shuffle for the corpus statistics, none for the weights):

* term frequencies are computed inside each document's row -- the tokens are
  sorted and runs of equal tokens are counted -- so no (document, term) pairs
  are shuffled;
* the vocabulary is one partial aggregation by term, cut at the capped size
  with a histogram of counts (small) and numbered with a distributed global
  index;
* weights join the per-document counts to the capped vocabulary, which is at
  most ``cap`` rows and is broadcast only while that bound is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimweave.operators.ranking import global_index

# Default vocabulary size of Spark ML's CountVectorizer: 2^18 terms.
DEFAULT_VOCAB_SIZE = 1 << 18

# The vocabulary is broadcast to the weighting join only while its cap keeps it
# below this many terms (about 50 bytes a term); above it the join shuffles.
BROADCAST_TERM_LIMIT = 2_000_000


def _maybe_broadcast(vocab: DataFrame, cap: int | None) -> DataFrame:
    return F.broadcast(vocab) if cap is not None and cap <= BROADCAST_TERM_LIMIT else vocab


def term_frequencies(corpus: DataFrame, keys: Sequence[str], tokens: str = "tokens",
                     keep_empty: bool = False) -> DataFrame:
    """``(keys..., term, tf)``: how often each distinct token occurs per document.

    Counting happens inside the row: the array is sorted, the start of every
    run of equal tokens is found, and run lengths are the counts.  With
    ``keep_empty`` a document without tokens keeps one row with null term.
    """
    keys = list(keys)
    sorted_tokens = corpus.select(*keys, F.array_sort(F.col(tokens)).alias("_s"))
    n = F.size("_s")
    starts = F.when(n > 0, F.filter(
        F.sequence(F.lit(1), n),
        lambda i: (i == 1) | (F.element_at("_s", i) != F.element_at("_s", F.greatest(i - 1, F.lit(1))))
    )).otherwise(F.array().cast("array<int>"))
    with_starts = sorted_tokens.select(*keys, "_s", starts.alias("_starts"))
    runs = F.transform("_starts", lambda st, j: F.struct(
        F.element_at("_s", st).alias("term"),
        (F.coalesce(F.try_element_at("_starts", j + 2), F.size("_s") + 1) - st).cast("long").alias("tf")))
    exploded = with_starts.select(*keys, (F.inline_outer if keep_empty else F.inline)(runs))
    return exploded


def term_statistics(tf_rows: DataFrame) -> DataFrame:
    """``(term, term_count, doc_freq)`` over all documents; one partial aggregation."""
    return tf_rows.groupBy("term").agg(F.sum("tf").alias("term_count"),
                                       F.count(F.lit(1)).alias("doc_freq"))


def count_cutoff(stats: DataFrame, cap: int) -> Column:
    """Scalar subquery: the total count of the term ranked ``cap``-th, else 0.

    Computed from a histogram ``term_count -> number of terms``, which has one
    row per distinct count value and so stays small however large the corpus.
    """
    hist = stats.groupBy("term_count").agg(F.count(F.lit(1)).alias("n_terms"))
    at_least = Window.orderBy(F.desc("term_count")).rowsBetween(Window.unboundedPreceding, 0)
    cumulative = hist.withColumn("n_at_least", F.sum("n_terms").over(at_least))
    return (cumulative.filter(F.col("n_at_least") >= cap)
            .agg(F.coalesce(F.max("term_count"), F.lit(0)).alias("cutoff")).scalar())


def vocabulary(tf_rows: DataFrame, cap: int | None = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """``(term_index, term, term_count, doc_freq)`` for the ``cap`` most frequent terms.

    Terms are ranked by total count descending, ties by term ascending (byte
    order of UTF-8, which is code-point order); ``term_index`` is the 0-based
    rank.  Only terms tied with or above the cut-off count are sorted.  The
    statistics are kept, so finding the cut-off does not read the corpus again.
    """
    return capped_vocabulary(term_statistics(tf_rows).persist(StorageLevel.MEMORY_AND_DISK), cap)


def capped_vocabulary(stats: DataFrame, cap: int | None = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """:func:`vocabulary` from already aggregated ``(term, term_count, doc_freq)``."""
    if cap is not None:
        stats = stats.filter(F.col("term_count") >= count_cutoff(stats, cap))
    indexed = global_index(stats, [F.desc("term_count"), F.asc("term")], "term_index")
    if cap is not None:
        indexed = indexed.filter(F.col("term_index") < cap)
    return indexed.select("term_index", "term", "term_count", "doc_freq")


def document_count(corpus: DataFrame) -> Column:
    """Scalar subquery: number of documents, those without terms included."""
    return corpus.select(F.count(F.lit(1))).scalar()


def with_idf(vocab: DataFrame, n_docs: Column) -> DataFrame:
    """Add ``idf = ln((N + 1) / (doc_freq + 1))``; a term in every document gets 0."""
    n = n_docs.cast("double")
    return vocab.withColumn("idf", F.log((n + F.lit(1.0)) / (F.col("doc_freq") + F.lit(1.0))))


def restrict_to_vocabulary(tf_rows: DataFrame, vocab: DataFrame, cap: int | None = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """Keep the per-document counts of vocabulary terms only."""
    return tf_rows.join(_maybe_broadcast(vocab.select("term"), cap), "term", "left_semi")


def tfidf(tf_rows: DataFrame, vocab_idf: DataFrame, keys: Sequence[str],
          cap: int | None = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """``(keys..., term, tf, tfidf)`` with ``tfidf = tf * idf``, unnormalised."""
    weights = tf_rows.join(_maybe_broadcast(vocab_idf.select("term", "idf"), cap), "term")
    return weights.select(*keys, "term", "tf", (F.col("tf") * F.col("idf")).alias("tfidf"))


def sparse_vectors(corpus: DataFrame, vocab_idf: DataFrame, keys: Sequence[str], tokens: str = "tokens",
                   cap: int | None = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """One sparse TF-IDF vector per document, documents without terms included.

    ``(keys..., size, indices, values)``: indices ascending without repeats,
    values the matching weights.  Term counts are exploded with their document
    (empty documents keep one null row), joined to the vocabulary and regrouped
    by document key.
    """
    keys = list(keys)
    rows = term_frequencies(corpus, keys, tokens, keep_empty=True)
    lookup = _maybe_broadcast(vocab_idf.select("term", "term_index", "idf"), cap)
    joined = rows.join(lookup, "term", "left")
    entry = F.when(F.col("term_index").isNotNull(),
                   F.struct(F.col("term_index").alias("i"), (F.col("tf") * F.col("idf")).alias("v")))
    grouped = joined.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("_entries"))
    size = vocab_idf.select(F.count(F.lit(1)).cast("int")).scalar()
    return grouped.select(*keys, size.alias("size"),
                          F.transform("_entries", lambda e: e["i"]).alias("indices"),
                          F.transform("_entries", lambda e: e["v"]).alias("values"))


def top_terms(weights: DataFrame, keys: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` highest-weighted terms per document, ties by term; rank from 1."""
    w = Window.partitionBy(*keys).orderBy(F.desc("tfidf"), F.asc("term"))
    return (weights.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k))
