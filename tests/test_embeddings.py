"""Word vectors: training, storage, document vectors and neighbour search."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimweave.operators import embeddings as E


@pytest.fixture()
def vectors(spark):
    rng = np.random.default_rng(7)
    rows = [(f"w{i:03d}", [float(x) for x in rng.normal(size=6)]) for i in range(120)]
    rows.append(("zero", [0.0] * 6))
    rows.append(("twin", rows[0][1]))  # an exact tie with w000
    return rows


def as_tables(spark, rows, k):
    items = spark.createDataFrame([("m", w, v) for w, v in rows], "part string, iid string, ivec array<double>")
    queries = spark.createDataFrame([("m", w, v, k) for w, v in rows],
                                    "part string, qid string, qvec array<double>, k int")
    return queries, items


def test_requests_resolve_defaults_and_reasons(spark, vectors):
    table = spark.createDataFrame([(m, w, v) for m in ("m1", "m2") for w, v in vectors[:20]],
                                  "model_name string, word string, vector array<float>")
    requests = spark.createDataFrame(
        [(1, None, "w001", None), (2, "m1", "w002", 2), (3, "m9", "w001", 1), (4, "m1", "nope", 1),
         (5, "m1", "w003", 0), (6, None, None, 3)],
        "request_id long, model_name string, word string, k int")
    resolved = E.resolve_requests(requests, table)
    reasons = {r["request_id"]: r["reason"] for r in resolved.collect()}
    assert reasons == {1: None, 2: None, 3: "unknown model", 4: "unknown word", 5: "k not positive", 6: "null word"}
    answers = E.answer_requests(resolved, table).collect()
    per_request = {}
    for r in answers:
        per_request.setdefault(r["request_id"], []).append(r["rank"])
    assert sorted(per_request[1]) == [1, 2, 3, 4, 5] and sorted(per_request[2]) == [1, 2]


def test_document_vectors_divide_by_all_tokens(spark):
    table = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 2.0])], "word string, vector array<float>")
    docs = spark.createDataFrame([(1, ["a", "b", "zz", "a"]), (2, ["zz"]), (3, [])],
                                 "doc_id int, tokens array<string>")
    got = {r["doc_id"]: r["vector"] for r in E.document_vectors(docs, ["doc_id"], table).collect()}
    assert got[1] == pytest.approx([0.5, 0.5])
    assert got[2] == [0.0, 0.0] and got[3] == [0.0, 0.0]


def test_training_saving_and_loading(spark, scratch):
    # A made-up corpus: 40 short sentences over a handful of words.
    words = ["pump", "valve", "seal", "ring", "gear", "shaft"]
    sentences = spark.createDataFrame([([words[(i + j) % 6] for j in range(5)],) for i in range(40)],
                                      "tokens array<string>")
    model = E.train_word_vectors(sentences, vectorSize=8)
    vectors = E.model_vectors(model)
    assert sorted(r["word"] for r in vectors.collect()) == sorted(words)
    assert {len(r["vector"]) for r in vectors.collect()} == {8}
    assert all(math.isfinite(x) for r in vectors.collect() for x in r["vector"])
    path = E.save_model(model, scratch)
    with pytest.raises(Exception):
        model.save(path)
    again = E.model_vectors(E.load_model(path))
    assert sorted(map(tuple, vectors.collect())) == sorted(map(tuple, again.collect()))
    counted = {r["word"]: r["count"] for r in E.vocabulary_counts(sentences).collect()}
    assert set(counted) == set(words)


def test_inventory_and_vector_checks(spark):
    table = spark.createDataFrame([("m", "a", [1.0, 2.0]), ("m", "b", [0.0, 0.0]), ("m", "c", [float("nan"), 1.0])],
                                  "model_name string, word string, vector array<float>")
    problems = E.vector_problems(table, expected_length=2)
    assert problems.filter(F.col("word") == "a").count() == 0
    assert problems.filter(F.col("word") == "c").count() >= 1


def test_document_vectors_leave_one_sum_for_each_document(spark, capsys, monkeypatch):
    docs = spark.createDataFrame([(1, ["a", "b", "a", "x"]), (2, ["b"]), (3, [])], "doc_id long, tokens array<string>")
    table = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [4.0, 0.0])], "word string, vector array<double>")
    want = {1: [1.5, 1.0], 2: [4.0, 0.0], 3: [0.0, 0.0]}
    together = E.document_vectors(docs, ["doc_id"], table)
    together.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    monkeypatch.setattr(E, "BROADCAST_NUMBERS", 3)
    for found in (together, E.document_vectors(docs, ["doc_id"], table)):
        assert {r["doc_id"]: r["vector"] for r in found.collect()} == want
