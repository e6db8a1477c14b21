"""Searches that share common words, against every pair of a search and a document."""

import random
from collections import defaultdict

import pyarrow as pa

from claimweave.operators import retrieval as R


def expected(words, weights, n):
    scores = defaultdict(lambda: defaultdict(float))
    for search, term, similarity in words:
        for file, held, tfidf in weights:
            if term == held:
                scores[search][file] += similarity * tfidf
    return {(search, rank): file for search, files in scores.items() for rank, file in enumerate(
        sorted((f for f in files if round(files[f], 9) > 0), key=lambda f: (-round(files[f], 9), f))[:n], 1)}


def test_best_documents_over_blocks_and_chunks(spark, monkeypatch):
    monkeypatch.setattr(R, "DOCUMENTS_PER_BLOCK", 20)
    monkeypatch.setattr(R, "SEARCHES_PER_CHUNK", 10)
    rng = random.Random(1)
    words = [(s, t, rng.choice((0.25, 0.5, 1.0))) for s in range(25) for t in rng.sample("abcdefgh", 3)] + [(99, "zz", 1.0)]
    weights = [(f"f{f}", t, float(rng.choice((0, 1, 1, 2, 7)))) for f in range(60) for t in "abcdefg"]
    weights += weights[:30]  # a file's weights may come twice
    found = R.best_documents(spark.createDataFrame(words, "search long, term string, similarity double"),
                             spark.createDataFrame(weights, "source_file string, term string, tfidf double"), 4)
    assert {(r["search"], r["rank"]): r["source_file"] for r in found.collect()} == expected(words, weights, 4)


def test_a_cell_returns_only_the_best(monkeypatch):
    monkeypatch.setattr(R, "PAIRS_AT_ONCE", 50)
    searches = pa.table({"search": range(30), "words": [[{"number": 5, "similarity": 1.0}, {"number": 8, "similarity": 0.5}]] * 30})
    documents = pa.table({"source_file": [f"f{i:03}" for i in range(200)],
                          "terms": [[{"number": 5, "tfidf": 1.0}, {"number": 8, "tfidf": float(1 + i % 50)}] for i in range(200)]})
    got = R.score_cell(searches, documents, 3).to_pylist()
    assert got == [{"search": s, "source_file": f, "score": 26.0} for s in range(30) for f in ("f049", "f099", "f149")]
