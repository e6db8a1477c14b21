"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimweave.session import checkpoint_root, scratch_path


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as a Parquet table below the shared checkpoint folder and read back.

    Smaller than a checkpoint for wide or repetitive rows; like one, it
    outlives the executors that wrote it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not have (case-insensitively)."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


def row_key(id_col: Column, text_col: Column) -> Column:
    """A number for the rows equal in id and text, also where ids are null or repeated."""
    return F.xxhash64(id_col, text_col)


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, text)`` of ``docs`` with each row's key as its id."""
    return docs.select(row_key(docs[id_col], docs[text_col]).alias("doc_id"), docs[text_col].alias("text"))


def keep_rows(docs: DataFrame, keys: DataFrame, id_col: str, text_col: str, keep: bool = True) -> DataFrame:
    """Rows of ``docs`` whose key is (``keep``) or is not among the single column of ``keys``.

    Columns of ``docs`` are unchanged whatever they are called.
    """
    other = free_name(docs, "listed_key")
    listed = keys.toDF(other)
    return docs.join(listed, row_key(docs[id_col], docs[text_col]) == listed[other], "left_semi" if keep else "left_anti")
