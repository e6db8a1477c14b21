"""Choosing labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(id_col: str, folds: int) -> Column:
    """Fold of a document, from 0: the checksum of its id as text."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def training_sample(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(text, label)`` of at most ``max_rows`` labelled documents, the same ones each time.

    The rows of ``labels`` with the smallest hashes of their id are taken, so
    their number bounds what is broadcast to find their texts.  Null labels
    and null texts teach nothing.
    """
    chosen = (labels.select(F.col(id_col).alias("labelled"), F.col(label_col).cast("int").alias("label"))
              .filter("labelled is not null and label is not null").dropDuplicates(["labelled"])
              .orderBy(F.xxhash64("labelled"), "labelled").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("labelled"), F.col(text_col).cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "labelled").filter("text is not null").select("text", "label")
