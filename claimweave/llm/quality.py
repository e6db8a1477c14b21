"""A quality classifier from subword embeddings.

Every word and every run of three bytes has a learned vector, found by hashing.
The vectors of a document are averaged and a softmax over two classes reads
quality from the average.  Training is stochastic gradient descent in numpy on
a bounded sample.  The softmax is linear in the vectors, so scoring needs one
number per hash bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimweave.llm.labelled import training_sample
from claimweave.llm.words import word_hashes

MAX_TRAINING_ROWS = 6_000
BUCKETS = 1 << 17
DIMENSIONS = 8
MIN_UPDATES = 30_000
RATE = 0.5
VECTOR_RATE = 0.2


class Model(NamedTuple):
    """What each bucket adds to the log odds of good quality, and their base value."""

    buckets: np.ndarray
    base: float


def text_features(text: str | None) -> np.ndarray:
    """Bucket numbers of a text's features: words, immediate repeats of a word, and runs of three bytes.

    Case and signs are kept: they tell shouting and debris from prose.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words = word_hashes(data)
    raw = np.frombuffer(data, np.uint8).astype(np.uint32)
    runs = (raw[:-2] * np.uint32(65_599) + raw[1:-1]) * np.uint32(65_599) + raw[2:] if len(raw) > 2 else raw[:0]
    runs = (runs * np.uint32(2_654_435_761)) >> np.uint32(32 - 16)
    repeats = np.full(int((words[1:] == words[:-1]).sum()), 2 * (BUCKETS // 2) - 1, np.int32)
    return np.concatenate([(words >> np.uint64(48)).astype(np.int32) % (BUCKETS // 2),
                           BUCKETS // 2 + runs.astype(np.int32) % (BUCKETS // 2 - 1), repeats])


def train(texts: list[str], labels: list[int], seed: int = 1) -> Model:
    """Fit vectors and softmax weights by stochastic gradient descent, one document at a time."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    output, bias = rng.uniform(-0.1, 0.1, (DIMENSIONS, 2)), np.zeros(2)
    bags = []
    for text in texts:
        ids, counts = np.unique(text_features(text), return_counts=True)
        bags.append((ids, counts / max(1, counts.sum())))
    passes = max(5, -(-MIN_UPDATES // max(1, len(texts))))
    step, last = 0, passes * len(texts)
    for _ in range(passes):
        for i in rng.permutation(len(texts)):
            rate = RATE * (1 - step / last)
            step += 1
            ids, shares = bags[i]
            own = vectors[ids]
            mean = shares @ own
            logits = mean @ output + bias
            slope = np.exp(logits - logits.max())
            slope /= slope.sum()
            slope[labels[i]] -= 1
            # Scaled so that the average moves as far for a long text as for a short one.
            moved = shares * (VECTOR_RATE * rate / max(1e-9, float(shares @ shares)))
            vectors[ids] -= moved[:, None] * (output @ slope)
            output -= rate * np.outer(mean, slope)
            bias -= rate * slope
    towards = output[:, 1] - output[:, 0]
    return Model((vectors @ towards).astype(np.float32), float(bias[1] - bias[0]))


def learn(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
          text_col: str = "text", max_rows: int = MAX_TRAINING_ROWS) -> Model:
    """Train on at most ``max_rows`` labelled documents; equal texts teach once.

    Without labelled documents every score is one half.
    """
    rows = (training_sample(docs, labels, label_col, max_rows, id_col, text_col).dropDuplicates(["text"])
            .orderBy(F.xxhash64("text"), "text").collect())
    if not rows:
        return Model(np.zeros(BUCKETS, np.float32), 0.0)
    return train([r["text"] for r in rows], [r["label"] for r in rows])


def score_text(text: str | None, model: Model) -> float:
    """Probability of label 1; a text without features gets the base value's."""
    found = text_features(text)
    odds = model.base + (float(model.buckets[found].mean()) if len(found) else 0.0)
    return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def score_quality(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)``, one row per row: 0 to 1, higher for texts likelier to be good."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score_text(t.as_py(), model) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")
