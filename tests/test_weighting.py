"""TF-IDF tables against Spark ML's CountVectorizer and IDF, and counting properties."""

import math

import pytest
from pyspark.ml.feature import CountVectorizer, IDF
from pyspark.sql import functions as F

from claimweave.operators import weighting as W

# Made-up token lists; one document is empty and one repeats a term.
DOCS = [(1, ["pump", "valve", "pump"]), (2, ["valve", "seal"]), (3, []), (4, ["seal", "seal", "seal", "ring"]),
        (5, ["pump", "ring", "gear"]), (6, ["gear"])]


@pytest.fixture()
def corpus(spark):
    return spark.createDataFrame(DOCS, "doc_id int, tokens array<string>").repartition(3)


def ours(corpus, cap=W.DEFAULT_VOCAB_SIZE):
    rows = W.term_frequencies(corpus, ["doc_id"])
    vocab = W.with_idf(W.vocabulary(rows, cap), W.document_count(corpus))
    return {(r["doc_id"], r["term"]): r["tfidf"] for r in W.tfidf(rows, vocab, ["doc_id"], cap).collect()}, vocab


def test_weights_equal_spark_ml(corpus):
    model = CountVectorizer(inputCol="tokens", outputCol="tf").fit(corpus)
    weighted = IDF(inputCol="tf", outputCol="w").fit(model.transform(corpus)).transform(model.transform(corpus))
    expected = {}
    for r in weighted.collect():
        for i, v in zip(r["w"].indices, r["w"].values):
            expected[(r["doc_id"], model.vocabulary[i])] = v
    got, _ = ours(corpus)
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-12, abs_tol=1e-15) for k in got)


def test_documents_without_terms_count_in_n(corpus):
    _, vocab = ours(corpus)
    idf = {r["term"]: r["idf"] for r in vocab.collect()}
    assert idf["gear"] == pytest.approx(math.log(7 / 3))


def test_term_counts_sum_to_tokens(corpus):
    rows = W.term_frequencies(corpus, ["doc_id"])
    assert rows.agg(F.sum("tf")).first()[0] == sum(len(t) for _, t in DOCS)


def test_cap_breaks_ties_by_term(corpus):
    _, vocab = ours(corpus, cap=3)
    assert [r["term"] for r in vocab.orderBy("term_index").collect()] == ["seal", "pump", "gear"]


def test_sparse_vectors_keep_empty_documents(corpus):
    _, vocab = ours(corpus)
    vectors = {r["doc_id"]: r for r in W.sparse_vectors(corpus, vocab, ["doc_id"]).collect()}
    assert vectors[3]["indices"] == [] and vectors[3]["size"] == 5
    assert vectors[1]["indices"] == sorted(vectors[1]["indices"])


def test_results_ignore_partitioning(spark, corpus):
    one, _ = ours(corpus.coalesce(1))
    many, _ = ours(corpus.repartition(5))
    assert one == many


def test_top_terms_rank_by_weight_then_term(spark, corpus):
    rows = W.term_frequencies(corpus, ["doc_id"])
    vocab = W.with_idf(W.vocabulary(rows), W.document_count(corpus))
    top = W.top_terms(W.tfidf(rows, vocab, ["doc_id"]), ["doc_id"], k=1).collect()
    best = {r["doc_id"]: r["term"] for r in top}
    assert best[4] == "seal" and best[1] == "pump"
    assert all(r["rank"] == 1 for r in top)


def test_vocabulary_reads_the_corpus_once(spark, corpus):
    read = spark.sparkContext.accumulator(0)

    def seen(tokens):
        read.add(1)
        return tokens

    counted = corpus.select("doc_id", F.udf(seen, "array<string>").asNondeterministic()("tokens").alias("tokens"))
    assert W.vocabulary(W.term_frequencies(counted, ["doc_id"])).count() == 5
    assert read.value == len(DOCS)
