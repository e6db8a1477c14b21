"""Synonym requests answered as they arrive, exactly once each.

Requests stream in; the word vectors are a static table.  Each micro-batch
resolves its requests (model, k, whether the word is known, against a word
list kept once for the whole run), answers the answerable ones with the
blocked exact neighbour search, and writes the answers and the unanswered
requests as partition ``batch=<id>`` of two tables.  A replayed batch
replaces its own partitions, and the checkpoint says which request files
each batch took, so no request is answered twice or lost across stops and
restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from claimweave.operators import embeddings as E
from claimweave.operators import extraction as X
from claimweave.streaming.common import read_batches, read_folder_stream, start, write_batch

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("word", T.StringType()),
    T.StructField("k", T.IntegerType()),
])
ANSWER_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("rank", T.IntegerType()),
    T.StructField("word", T.StringType()), T.StructField("similarity", T.DoubleType())])
UNANSWERED_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()),
                                  T.StructField("reason", T.StringType())])


def _answerer(vectors: DataFrame, root: str):
    lookup = X.persisted(E.word_lookup(vectors))

    def apply(requests: DataFrame, batch_id: int) -> None:
        resolved = X.persisted(E.resolve_requests(requests, vectors, lookup))
        try:
            answers = E.answer_requests(resolved, vectors, keep_queries=False)
            write_batch(answers, f"{root}/answers", batch_id)
            write_batch(E.unanswered(resolved), f"{root}/unanswered", batch_id)
        finally:
            resolved.unpersist()

    return apply


def start_synonym_service(spark: SparkSession, landing: str, vectors: DataFrame, root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          interval: str | None = None) -> StreamingQuery:
    """Answer the requests arriving in ``landing`` against ``(model_name, word, vector)``."""
    requests = read_folder_stream(spark, landing, REQUEST_SCHEMA, max_files_per_trigger)
    writer = (requests.writeStream.queryName("synonym_service").option("checkpointLocation", checkpoint)
              .foreachBatch(_answerer(vectors, root)))
    return start(writer, available_now, interval)


def answers(spark: SparkSession, root: str) -> DataFrame:
    """``(request_id, rank, word, similarity)`` of every request answered so far."""
    return read_batches(spark, f"{root}/answers", ANSWER_SCHEMA)


def unanswered(spark: SparkSession, root: str) -> DataFrame:
    """``(request_id, reason)`` of the requests that could not be answered."""
    return read_batches(spark, f"{root}/unanswered", UNANSWERED_SCHEMA)
