"""Patent TF-IDF kept current while patent files arrive.

Weights depend on the whole corpus (N and document frequencies change with
every file), so each micro-batch does two things, both idempotent by batch id:

1. it parses only the new files and writes their per-file term counts, their
   names and their quarantine as partition ``batch=<id>`` of three tables;
2. it merges the batch's term statistics into the previous statistics
   version and writes version ``<id>`` (``term, term_count, doc_freq``),
   which is as large as the vocabulary, never as the corpus.

A replayed batch (after a stop or a lost executor) rewrites the same
partition and the same version, so nothing is lost or counted twice; the
file source's checkpoint says which files each batch took.  Readers take the
newest complete statistics version and the term counts of the batches it
covers, so :func:`current_weights` always equals a batch run over the files
received so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from claimweave.functions import text as TX
from claimweave.operators import extraction as X
from claimweave.operators import weighting as W
from claimweave.sources.files import PATENT_FILE_SCHEMA
from claimweave.streaming.common import (latest_version, read_batches, read_folder_stream, start, version_number,
                                         version_path, write_batch)

ROW_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("patent_name", T.StringType()),
    T.StructField("term", T.StringType()), T.StructField("tf", T.LongType())])
DOC_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()),
                           T.StructField("patent_name", T.StringType())])
QUARANTINE_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()),
                                  T.StructField("reason", T.StringType())])


def _paths(root: str) -> dict[str, str]:
    return {name: f"{root.rstrip('/')}/{name}" for name in ("rows", "docs", "quarantine", "stats")}


def _batch_writer(root: str):
    paths = _paths(root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = X.persisted(X.parse_patents(batch.select("source_file", "xml")))
        rows = None
        try:
            good, bad = X.strict(parsed)
            docs = good.select("source_file", "patent_name", TX.word_tokens("patent_claims").alias("tokens"))
            rows = X.persisted(W.term_frequencies(docs, ["source_file", "patent_name"]))
            write_batch(docs.select("source_file", "patent_name"), paths["docs"], batch_id)
            write_batch(rows, paths["rows"], batch_id)
            write_batch(bad, paths["quarantine"], batch_id)
            previous = latest_version(spark, paths["stats"], before=batch_id)
            stats = W.term_statistics(rows)
            if previous is not None:
                stats = (spark.read.parquet(previous).unionByName(stats)
                         .groupBy("term").agg(F.sum("term_count").alias("term_count"),
                                              F.sum("doc_freq").alias("doc_freq")))
            stats.write.mode("overwrite").parquet(version_path(paths["stats"], batch_id))
        finally:
            parsed.unpersist()
            if rows is not None:
                rows.unpersist()

    return apply


def start_incremental_tfidf(spark: SparkSession, landing: str, root: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True,
                            interval: str | None = None) -> StreamingQuery:
    """Keep the TF-IDF tables under ``root`` current with the files arriving in ``landing``."""
    stream = read_folder_stream(spark, landing, PATENT_FILE_SCHEMA, max_files_per_trigger)
    writer = (stream.writeStream.queryName("incremental_tfidf").option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(root)))
    return start(writer, available_now, interval)


def current_weights(spark: SparkSession, root: str, cap: int | None = W.DEFAULT_VOCAB_SIZE) -> DataFrame:
    """``(source_file, patent_name, term, tf, tfidf)`` over every file received so far."""
    paths = _paths(root)
    newest = latest_version(spark, paths["stats"])
    if newest is None:
        return spark.createDataFrame([], "source_file string, patent_name string, term string, "
                                         "tf bigint, tfidf double")
    version = version_number(newest)
    rows = read_batches(spark, paths["rows"], ROW_SCHEMA, version)
    n_docs = read_batches(spark, paths["docs"], DOC_SCHEMA, version).select(F.count(F.lit(1))).scalar()
    vocab = W.with_idf(W.capped_vocabulary(spark.read.parquet(newest), cap), n_docs)
    return W.tfidf(rows, vocab, ["source_file", "patent_name"], cap).select(
        "source_file", "patent_name", "term", "tf", "tfidf")


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """``(source_file, reason)`` of received files that failed strict extraction."""
    return read_batches(spark, _paths(root)["quarantine"], QUARANTINE_SCHEMA)
