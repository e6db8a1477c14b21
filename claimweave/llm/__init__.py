"""Preparing text corpora for language-model training: deduplication, filtering,
decontamination, anonymising, mixing and sharding of a documents table.

Every operator takes a DataFrame and the names of its id and text columns, so
it works on any table; the named queries over a folder of Parquet tables are
in :mod:`claimweave.llm.queries`.
"""
