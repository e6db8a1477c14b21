"""Jobs that store everything made from patents: records, features and models.

Features go to a new folder for each run, named by its time, so nothing that
was stored before is replaced; an existing folder is an error.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.functions import text as T
from claimweave.operators import embeddings as E
from claimweave.operators import extraction as X
from claimweave.operators import weighting as W
from claimweave.plans.archives import RECORD_KEYS, archives
from claimweave.plans.patents import documents_of_files
from claimweave.session import scratch_path
from claimweave.sources import archives as A
from claimweave.sources.files import DEFAULT_NAME_PATTERN, name_matches, read_patent_folder

FEATURES = ("quarantine", "vocabulary", "weights", "feature_vectors")


def store_features(docs: DataFrame, quarantine: DataFrame, keys: list[str], folder: str) -> None:
    """Write the tables of ``FEATURES`` for tokenized documents below ``folder``.

    ``quarantine`` holds the documents left out, with reasons; ``vocabulary``
    the terms by ``term_index``; ``weights`` a row per document and term;
    ``feature_vectors`` a sparse vector per document.
    """
    quarantine.write.parquet(os.path.join(folder, "quarantine"))
    rows = W.term_frequencies(docs, keys)
    listing = os.path.join(folder, "vocabulary")
    W.with_idf(W.vocabulary(rows), W.document_count(docs)).write.parquet(listing)
    vocabulary = docs.sparkSession.read.parquet(listing)
    W.tfidf(rows, vocabulary, keys).write.parquet(os.path.join(folder, "weights"))
    W.sparse_vectors(docs, vocabulary, keys).write.parquet(os.path.join(folder, "feature_vectors"))


def run_folder(output: str, now: dt.datetime) -> str:
    return os.path.join(output, "features_" + now.strftime(E.MODEL_TIME_FORMAT))


def publish_patent_files(spark: SparkSession, glob: str, output: str, now: dt.datetime | None = None) -> str:
    """Store the features of the patent files matching ``glob``; returns their folder."""
    folder = run_folder(output, now or dt.datetime.now())
    docs, quarantine = documents_of_files(read_patent_folder(spark, glob))
    store_features(docs, quarantine, ["source_file", "patent_name"], folder)
    docs.unpersist()
    return folder


def publish_records(named: DataFrame, output: str, model_root: str, now: dt.datetime | None = None,
                    **training) -> DataFrame:
    """Store named records, features and an embedding model; ``(output, n_rows)`` says how much of each.

    Records go to ``output/records``, where they replace those of the same
    archives and leave others alone.  The model is trained on all records, in
    as many tasks as their size asks for unless ``training`` says otherwise,
    and saved under ``model_root`` by its time.  Fails if no token is frequent
    enough to train on.
    """
    spark, now = named.sparkSession, now or dt.datetime.now()
    records_path, folder = os.path.join(output, "records"), run_folder(output, now)
    A.write_records(named, records_path)
    records = A.read_records(spark, records_path).join(named.select("source_file").distinct(), "source_file", "left_semi")

    parsed = X.persisted(X.parse_patents(A.spread_records(records), RECORD_KEYS, keep=("record_name",)))
    keys = [*RECORD_KEYS, "record_name"]
    good, quarantine = X.strict(parsed, keys)
    store_features(good.select(*keys, T.word_tokens("patent_claims").alias("tokens")), quarantine, keys, folder)
    sentences = X.persisted(X.tolerant(parsed, RECORD_KEYS).select(T.claim_tokens("patent_claims").alias("tokens")))
    training = {"numPartitions": E.training_partitions(sentences), **training}
    model = E.load_model(E.save_model(E.train_word_vectors(sentences, **training), model_root, now))

    counts = [("records", parsed.count())]
    counts += [(name, spark.read.parquet(os.path.join(folder, name)).count()) for name in FEATURES]
    counts.append(("model", E.model_vectors(model).count()))
    sentences.unpersist()
    parsed.unpersist()
    return spark.createDataFrame(counts, "output string, n_rows long")


def publish_archives(archive_table: DataFrame, output: str, model_root: str, pattern: str = DEFAULT_NAME_PATTERN,
                     **settings) -> DataFrame:
    """:func:`publish_records` for the archives of a ``(file_name, content)`` table whose names match ``pattern``."""
    return publish_records(A.split_archives(archive_table, pattern), output, model_root, **settings)


def publish_archive_files(spark: SparkSession, glob: str, output: str, model_root: str,
                          pattern: str = DEFAULT_NAME_PATTERN, **settings) -> DataFrame:
    """:func:`publish_records` for archive files on disk, each read and split by many tasks."""
    records = A.read_archive_records(spark, glob).filter(name_matches("source_file", pattern))
    return publish_records(A.name_records(records), output, model_root, **settings)


def publish_patent_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`publish_archives` for the stored archives, to a new folder below the shared checkpoint folder."""
    output = scratch_path(spark, "corpus")
    return publish_archives(archives(spark, folder), output, os.path.join(output, "models"))
