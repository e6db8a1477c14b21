"""Word vectors trained across tasks, and the stored index of nearest words."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from claimweave.operators import skipgram, synonym_index
from claimweave.plans import embeddings


def test_context_counts_equal_plain_windows(spark):
    rng = random.Random(4)
    sentences = [[rng.choice("abcde") for _ in range(rng.randint(0, 30))] for _ in range(20)] + [[], ["a"], None]
    want = Counter()
    for words in sentences:
        for i, a in enumerate(words or []):
            for d in range(1, 4):
                if i + d < len(words):
                    want[a, words[i + d]] += (4 - d) / 3
                    want[words[i + d], a] += (4 - d) / 3
    table = spark.createDataFrame([(s,) for s in sentences], "tokens array<string>")
    found = skipgram.context_counts(table, window=3).collect()
    sums = Counter()
    for r in found:
        sums[r["word"], r["context"]] += r["weight"]
    assert set(sums) == set(want) and all(abs(sums[p] - want[p]) < 1e-9 for p in want)


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up sentences on ten subjects; each subject has pairs of words that are used alike."""
    rng, rows = random.Random(6), []
    for i in range(1200):
        subject = i % 10
        rows.append(([f"s{subject}w{rng.randrange(6)}{rng.choice('xy')}" for _ in range(rng.randint(8, 40))] + ["the", "rare" if i == 0 else "the"],))
    return spark.createDataFrame(rows + [(None,), ([],)], "tokens array<string>").cache()


@pytest.mark.parametrize("words_per_bucket", [1000, 30])
def test_words_used_alike_get_similar_vectors(corpus, words_per_bucket):
    rows = skipgram.skipgram_vectors(corpus, words_per_bucket=words_per_bucket).collect()
    words = [r["word"] for r in rows]
    assert len(set(words)) == len(words) == 121 and "rare" not in words
    vectors = np.array([r["vector"] for r in rows])
    assert vectors.shape == (121, 100) and np.isfinite(vectors).all()
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    near = vectors @ vectors.T
    np.fill_diagonal(near, -1)
    subjects = [(w[:2], words[j][:2]) for w, j in zip(words, near.argmax(axis=1)) if w[0] == "s"]
    assert np.mean([a == b for a, b in subjects]) > 0.95


def test_stored_vectors_are_not_overwritten(spark, corpus, scratch):
    now = dt.datetime(2026, 3, 4, 5, 6, 7)
    few = corpus.limit(100)
    stored = embeddings.train_large_corpus(few, scratch, now, epochs=1, passes=1)
    assert stored.count() == spark.read.parquet(f"{scratch}/w2v_2026-03-04-05.06.07").count() > 0
    with pytest.raises(AnalysisException):
        embeddings.train_large_corpus(few, scratch, now, epochs=1, passes=1)
    with pytest.raises(ValueError):
        skipgram.skipgram_vectors(corpus.limit(0))


def model_rows(name, n, seed):
    """Made-up word vectors in clusters, some of them equal."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n // 15, 100))
    vectors = centres[rng.integers(0, len(centres), n)] + rng.normal(size=(n, 100)) * 0.6
    vectors[5] = vectors[6]
    return [(name, f"w{i}", v.tolist()) for i, v in enumerate(vectors)]


SCHEMA = "model_name string, word string, vector array<float>"


@pytest.mark.parametrize("words_per_pivot,max_passes", [(5000, 20), (120, 20), (120, 1)])
def test_nearest_words_against_all_words(spark, words_per_pivot, max_passes):
    rows = model_rows("m", 900, 1)
    words = spark.createDataFrame(rows, SCHEMA).select("word", "vector")
    found = synonym_index.nearest_words(words, 10, words_per_pivot, max_passes).collect()
    vectors = np.array([r[2] for r in rows], np.float32).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    near = vectors @ vectors.T
    np.fill_diagonal(near, -1)
    least = np.sort(near, axis=1)[:, -10]
    assert len(found) == len({(r["word"], r["rank"]) for r in found}) == len({(r["word"], r["neighbour"]) for r in found}) == 9000
    at = [(int(r["word"][1:]), int(r["neighbour"][1:]), r["similarity"]) for r in found]
    assert max(abs(near[i, j] - s) for i, j, s in at) < 1e-6 and all(i != j for i, j, _ in at)
    assert np.mean([s >= least[i] - 1e-6 for i, _, s in at[::50]]) >= 0.9
    if max_passes == 1:  # one pass is too few here, so all words are compared
        assert min(s - least[i] for i, _, s in at) > -1e-6


def test_index_grows_by_model(spark, scratch):
    odd = [("a", "zero", [0.0] * 100), ("a", "short", [1.0]), ("a", "", [1.0] * 100), ("a", "not", [float("nan")] * 100)]
    first = spark.createDataFrame(model_rows("a", 60, 2) + model_rows("a", 60, 2)[:3] + odd, SCHEMA)
    assert synonym_index.read_index(spark, scratch).count() == 0
    assert synonym_index.update_index(first, scratch, 4) == ["a"]
    before = sorted(map(tuple, synonym_index.read_index(spark, scratch).collect()))
    assert len(before) == 61 * 4 and {r[1] for r in before} == {f"w{i}" for i in range(60)} | {""}
    files = sorted(synonym_index.read_index(spark, scratch).inputFiles())

    small = [("b", word, [float(i + 1)] * 99 + [1.0]) for i, word in enumerate("xyz")]
    both = first.union(spark.createDataFrame(small, SCHEMA))
    assert synonym_index.update_index(both, scratch, 4) == ["b"]
    assert synonym_index.update_index(both, scratch, 4) == []
    after = synonym_index.read_index(spark, scratch)
    assert sorted(map(tuple, after.filter("model_name = 'a'").collect())) == before
    assert set(files) <= set(after.inputFiles()) and after.filter("model_name = 'b'").count() == 6

    requests = spark.createDataFrame([(1, None, "x", None), (2, "a", "w5", 1), (3, "a", "zero", 3), (4, "c", "x", 3), (5, None, None, 3)],
                                     "request_id long, model_name string, word string, k int")
    found = synonym_index.indexed_synonyms(after, requests).collect()
    assert Counter(r["request_id"] for r in found) == {1: 2, 2: 1}
    assert next(r["word"] for r in found if r["request_id"] == 2) == "w6"
