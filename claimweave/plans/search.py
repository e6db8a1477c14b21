"""Searching patent files by word, widened by an embedding model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.operators import embeddings as E
from claimweave.operators import extraction as X
from claimweave.operators.retrieval import best_documents
from claimweave.plans.embeddings import synonym_requests, word_vectors
from claimweave.plans.patents import patent_tfidf


def search_documents(requests: DataFrame, vectors: DataFrame, weights: DataFrame, n: int = 10) -> DataFrame:
    """``(request_id, rank, source_file, score)``: the ``n`` best files of each request.

    A request looks for its word, exactly as typed, and for the word's nearest
    words in its model, each counted by its similarity where that is above 0.
    A file scores the sum of similarity times TF-IDF over the words it holds.
    A word without synonyms is searched alone; a null word finds nothing.
    Equal requests are searched once.
    """
    asked = ["model_name", "word", "k"]
    requests = requests.filter(F.col("word").isNotNull())
    searches = X.persisted(requests.groupBy(*asked).agg(F.min("request_id").alias("search")))
    single = searches.select(F.col("search").alias("request_id"), *asked)
    near = E.answer_requests(X.persisted(E.resolve_requests(single, vectors)), vectors)
    words = (single.select(F.col("request_id").alias("search"), F.col("word").alias("term"), F.lit(1.0).alias("similarity"))
             .union(near.filter(F.col("similarity") > 0).select("request_id", "word", "similarity")))
    best = best_documents(words, weights, n)
    same = [requests[c].eqNullSafe(searches[c]) for c in asked]
    return (requests.join(searches, same).select("request_id", "search").join(best, "search")
            .select("request_id", F.col("rank").cast("int").alias("rank"), "source_file", "score"))


def search_patents(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """:func:`search_documents` for the stored requests over the claims of all patent files."""
    return search_documents(synonym_requests(spark, folder), word_vectors(spark, folder),
                            patent_tfidf(spark, folder), n)
