"""Frequent terms and document frequencies of token tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Share of all tokens from which a term counts as frequent.
SUPPORT = 0.001


def frequent_terms(docs: DataFrame, tokens: str = "tokens", support: float = SUPPORT) -> DataFrame:
    """``(term, term_count_est)`` for terms holding at least ``support`` of all tokens.

    Each task counts its own tokens first, so the shuffle carries one partial
    count per term and task; the counts are exact.
    """
    total = docs.agg(F.sum(F.greatest(F.size(tokens), F.lit(0)))).scalar()
    counts = docs.select(F.explode(tokens).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("term_count_est"))
    return counts.filter(F.col("term_count_est") >= total * F.lit(support))


def document_frequencies(docs: DataFrame, tokens: str = "tokens", method: str = "rows",
                         relative_error: float = 0.01, key: str | None = None) -> DataFrame:
    """``(term, doc_freq_est)``: the number of documents holding each term.

    With ``method='rows'`` (each document one row) the tokens are made
    distinct inside the row and simply counted: exact, and the shuffle carries
    one partial count per term and partition.  With ``method='sketch'``, for
    documents spread over several rows, a HyperLogLog sketch of the document
    ``key`` is kept per term (``approx_count_distinct``).
    """
    if method == "rows":
        terms = docs.select(F.explode(F.array_distinct(tokens)).alias("term"))
        return terms.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq_est"))
    if key is None:
        raise ValueError("method='sketch' needs the document key column")
    pairs = docs.select(key, F.explode(tokens).alias("term"))
    return pairs.groupBy("term").agg(F.approx_count_distinct(key, relative_error).alias("doc_freq_est"))
