"""Estimates over the clean claim terms of strictly extracted patent files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimweave.operators import sketches as S
from claimweave.plans.patents import strict_documents


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    docs, _ = strict_documents(spark, folder)
    return S.frequent_terms(docs)


def approx_doc_freq(spark: SparkSession, folder: str) -> DataFrame:
    docs, _ = strict_documents(spark, folder)
    return S.document_frequencies(docs)
