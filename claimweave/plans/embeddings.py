"""Queries that train, store and use word embeddings."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.functions import text as T
from claimweave.operators import embeddings as E
from claimweave.operators import extraction as X
from claimweave.operators import neighbors as N
from claimweave.operators import skipgram as S
from claimweave.operators import synonym_index as SI
from claimweave.plans import archives as AR
from claimweave.plans import patents as P
from claimweave.session import read_table, scratch_path, spread

DEFAULT_WORD = "the"


def word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_vectors")


def synonym_requests(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "synonym_requests"))


def claim_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """One unfiltered token list per patent file (tolerant extraction)."""
    tol = X.tolerant(P.parsed_files(spark, folder))
    return tol.select("source_file", T.claim_tokens("patent_claims").alias("tokens"))


def record_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """One unfiltered token list per archive record (tolerant extraction)."""
    from claimweave.sources import archives as A

    records = A.spread_records(AR.split_archives(spark, folder))
    parsed = X.parse_patents(records, AR.RECORD_KEYS)
    tol = X.tolerant(parsed, AR.RECORD_KEYS)
    return tol.select(*AR.RECORD_KEYS, T.claim_tokens("patent_claims").alias("tokens"))


def embedding_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return E.vocabulary_counts(claim_sentences(spark, folder))


def train_and_save(sentences: DataFrame, model_root: str, now: dt.datetime | None = None, **training) -> DataFrame:
    """Train on ``sentences``, save under ``model_root``, and return the saved
    model's vectors as read back from storage.  ``training`` overrides
    settings; the number of tasks follows the size of the corpus unless
    ``numPartitions`` is given."""
    sentences = X.persisted(sentences.select("tokens"))
    training = {"numPartitions": E.training_partitions(sentences), **training}
    model = E.train_word_vectors(sentences, **training)
    path = E.save_model(model, model_root, now)
    return E.model_vectors(E.load_model(path))


def train_large_corpus(sentences: DataFrame, model_root: str, now: dt.datetime | None = None, **training) -> DataFrame:
    """Train with :func:`~claimweave.operators.skipgram.skipgram_vectors` and store the vectors as a table.

    For vocabularies whose vectors outgrow one machine.  The table is named
    like any other model, by its local save time under ``model_root``; an
    existing one is an error, never overwritten.
    """
    path = os.path.join(model_root, E.model_name(now))
    S.skipgram_vectors(X.persisted(sentences.select("tokens")), **training).write.parquet(path)
    return sentences.sparkSession.read.parquet(path)


def embeddings_of_files(files: DataFrame, model_root: str, **training) -> DataFrame:
    """Train on the unfiltered claim tokens of a ``(source_file, xml)`` table
    (tolerant extraction), save under ``model_root``, return the stored vectors."""
    tol = X.tolerant(X.parse_patents(files.select("source_file", "xml")))
    sentences = tol.select("source_file", T.claim_tokens("patent_claims").alias("tokens"))
    return train_and_save(sentences, model_root, **training)


def synonyms_from_model(spark: SparkSession, path: str, word: str, k: int = E.DEFAULT_K) -> DataFrame:
    """``(word, similarity)``: the ``k`` nearest words of a model saved at ``path``."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    vectors = E.model_vectors(E.load_model(path)).select(F.lit(name).alias("model_name"), "word", "vector")
    return E.synonyms(vectors, word, k, name)


def train_claim_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of the claim words, trained in one task so that they do not depend on the size of the cluster."""
    return train_and_save(claim_sentences(spark, folder), scratch_path(spark, "models"), numPartitions=1)


def archive_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return train_and_save(record_sentences(spark, folder), scratch_path(spark, "models"))


def trained_patent_document_vectors(spark: SparkSession, folder: str) -> DataFrame:
    sentences = X.persisted(claim_sentences(spark, folder))
    vectors = train_and_save(sentences, scratch_path(spark, "models"))
    return E.document_vectors(sentences, ["source_file"], vectors)


def model_vectors(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """``(word, vector)`` of one stored model, the latest by default."""
    vectors = word_vectors(spark, folder)
    name = model or E.latest_model(vectors)
    return vectors.filter(F.col("model_name") == F.lit(name)).select("word", "vector")


def patent_document_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return E.document_vectors(claim_sentences(spark, folder), ["source_file"], model_vectors(spark, folder))


def model_synonyms(spark: SparkSession, folder: str, word: str = DEFAULT_WORD, k: int = E.DEFAULT_K,
                   model: str | None = None) -> DataFrame:
    return E.synonyms(word_vectors(spark, folder), word, k, model)


def batch_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    vectors = word_vectors(spark, folder)
    resolved = X.persisted(E.resolve_requests(synonym_requests(spark, folder), vectors))
    return E.answer_requests(resolved, vectors)


def unanswered_requests(spark: SparkSession, folder: str) -> DataFrame:
    """``(request_id, reason)`` of the requests :func:`batch_synonyms` cannot answer."""
    vectors = word_vectors(spark, folder)
    return E.unanswered(E.resolve_requests(synonym_requests(spark, folder), vectors))


def approx_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    vectors = word_vectors(spark, folder)
    resolved = X.persisted(E.resolve_requests(synonym_requests(spark, folder), vectors))
    return E.answer_requests(resolved, vectors, approximate=True)


def synonym_index(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The ten nearest words of every word of every stored model, from an index that is kept at ``path``.

    Only models that the index lacks are searched.  Without a path a new index
    is built below the shared checkpoint folder.
    """
    path = path or scratch_path(spark, "synonym-index")
    SI.update_index(word_vectors(spark, folder), path)
    return SI.read_index(spark, path)


def similar_patents(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """About the ``k`` most similar other files per file, by document vector."""
    return _similar_files(spark, folder, k, N.approx_neighbors)


def similar_patents_exact(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Exactly the ``k`` most similar other files per file, similarities compared to 9 decimals.

    Scores every file against every other: the measure of the recall of :func:`similar_patents`.
    """
    return _similar_files(spark, folder, k, partial(N.exact_neighbors, digits=9))


def _similar_files(spark: SparkSession, folder: str, k: int, search: Callable[..., DataFrame]) -> DataFrame:
    docs = X.persisted(patent_document_vectors(spark, folder)
                       .filter(F.exists("vector", lambda x: x != 0)))
    queries = docs.select(F.lit("").alias("part"), F.col("source_file").alias("qid"),
                          F.col("vector").alias("qvec"), F.lit(k).alias("k"))
    items = docs.select(F.lit("").alias("part"), F.col("source_file").alias("iid"), F.col("vector").alias("ivec"))
    found = search(queries, items)
    return found.select(F.col("qid").alias("source_file"), F.col("rank").cast("int").alias("rank"),
                        F.col("iid").alias("other_file"), "similarity")


def compare_models(spark: SparkSession, folder: str, k: int = E.DEFAULT_K) -> DataFrame:
    return E.compare_latest_models(word_vectors(spark, folder), k)


def model_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return E.model_inventory(word_vectors(spark, folder))


def check_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return E.vector_problems(word_vectors(spark, folder))


# DuckDB statements of the same results over views named after the tables.
_COSINE_SQL = """CASE WHEN list_dot_product(a, a) = 0 OR list_dot_product(b, b) = 0 THEN 0.0
        ELSE list_dot_product(a, b) / sqrt(list_dot_product(a, a) * list_dot_product(b, b)) END"""

MODEL_SYNONYMS_SQL = """
WITH m AS (SELECT word, CAST(vector AS DOUBLE[]) AS v FROM word_vectors
           WHERE model_name = (SELECT max(model_name) FROM word_vectors)),
q AS (SELECT v AS b FROM m WHERE word = 'the'),
s AS (SELECT word, """ + _COSINE_SQL + """ AS similarity
      FROM (SELECT m.word, m.v AS a, q.b FROM m, q WHERE m.word <> 'the'))
SELECT word, similarity FROM s ORDER BY similarity DESC, word LIMIT 5
"""

BATCH_SYNONYMS_SQL = """
WITH r AS (SELECT request_id, coalesce(model_name, (SELECT max(model_name) FROM word_vectors)) AS model,
                  word, coalesce(k, 5) AS k FROM synonym_requests),
v AS (SELECT model_name AS model, word, CAST(vector AS DOUBLE[]) AS vec FROM word_vectors),
q AS (SELECT DISTINCT r.model, r.word FROM r JOIN v USING (model, word) WHERE r.k > 0),
pairs AS (SELECT q.model, q.word, o.word AS other, qv.vec AS b, o.vec AS a
          FROM q JOIN v qv USING (model, word) JOIN v o ON o.model = q.model AND o.word <> q.word),
ranked AS (SELECT model, word, other, """ + _COSINE_SQL + """ AS similarity FROM pairs),
numbered AS (SELECT *, row_number() OVER (PARTITION BY model, word ORDER BY similarity DESC, other) AS rank
             FROM ranked)
SELECT r.request_id, CAST(n.rank AS INTEGER) AS rank, n.other AS word, n.similarity
FROM r JOIN numbered n ON n.model = r.model AND n.word = r.word AND n.rank <= r.k
WHERE r.k > 0
"""

UNANSWERED_REQUESTS_SQL = """
WITH r AS (SELECT request_id, coalesce(model_name, (SELECT max(model_name) FROM word_vectors)) AS model,
                  word, coalesce(k, 5) AS k FROM synonym_requests)
SELECT request_id,
       CASE WHEN word IS NULL THEN 'null word'
            WHEN model NOT IN (SELECT model_name FROM word_vectors) OR model IS NULL THEN 'unknown model'
            WHEN NOT EXISTS (SELECT 1 FROM word_vectors v WHERE v.model_name = r.model AND v.word = r.word)
                 THEN 'unknown word'
            WHEN k <= 0 THEN 'k not positive' END AS reason
FROM r
WHERE word IS NULL OR model IS NULL OR model NOT IN (SELECT model_name FROM word_vectors) OR k <= 0
   OR NOT EXISTS (SELECT 1 FROM word_vectors v WHERE v.model_name = r.model AND v.word = r.word)
"""

MODEL_INVENTORY_SQL = """
SELECT model_name,
       CASE WHEN regexp_matches(model_name, '^w2v_\\d{4}-\\d{2}-\\d{2}-\\d{2}\\.\\d{2}\\.\\d{2}$')
            THEN strptime(substr(model_name, 5), '%Y-%m-%d-%H.%M.%S') END AS saved_at,
       count(*) AS n_words, CAST(max(len(vector)) AS INTEGER) AS vector_size,
       CAST(count(*) FILTER (WHERE list_bool_and(list_transform(vector, lambda x: x = 0))) AS BIGINT) AS n_zero,
       model_name = (SELECT max(model_name) FROM word_vectors) AS is_latest
FROM word_vectors GROUP BY model_name
"""

CHECK_WORD_VECTORS_SQL = """
WITH g AS (SELECT model_name, word,
                  bool_or(len(vector) <> 100) AS length,
                  bool_or(list_bool_or(list_transform(vector, lambda x: isnan(x) OR isinf(x)))) AS non_finite,
                  bool_or(list_bool_and(list_transform(vector, lambda x: x = 0))) AS zero,
                  count(*) > 1 AS repeated
           FROM word_vectors GROUP BY model_name, word)
SELECT model_name, word, 'length' AS problem FROM g WHERE length
UNION ALL SELECT model_name, word, 'non_finite' FROM g WHERE non_finite
UNION ALL SELECT model_name, word, 'zero' FROM g WHERE zero
UNION ALL SELECT model_name, word, 'repeated' FROM g WHERE repeated
"""
