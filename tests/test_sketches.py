"""Frequent terms and document frequencies against counts in Python."""

from collections import Counter

from claimweave.operators import sketches as S


def test_frequent_terms_are_counted_exactly(spark):
    # A made-up skewed corpus: one term is a third of all tokens.
    docs = [(i, ["hot"] * 5 + [f"t{i % 50}", f"u{i}"] + ["warm"] * (i % 3)) for i in range(3000)]
    df = spark.createDataFrame(docs, "doc_id int, tokens array<string>").repartition(6)
    exact = Counter(t for _, toks in docs for t in toks)
    total = sum(exact.values())
    got = [tuple(r) for r in S.frequent_terms(df, support=0.01).collect()]
    assert sorted(got) == sorted((t, n) for t, n in exact.items() if n >= 0.01 * total)


def test_document_frequencies_are_exact_by_rows(spark):
    docs = [(1, ["a", "a", "b"]), (2, ["b"]), (3, [])]
    df = spark.createDataFrame(docs, "doc_id int, tokens array<string>")
    got = {r["term"]: r["doc_freq_est"] for r in S.document_frequencies(df).collect()}
    assert got == {"a": 1, "b": 2}
    sketched = S.document_frequencies(df, method="sketch", key="doc_id")
    assert {r["term"]: r["doc_freq_est"] for r in sketched.collect()} == {"a": 1, "b": 2}
