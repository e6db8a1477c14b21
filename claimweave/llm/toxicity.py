"""Scoring toxicity with a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other alphabets and
digits used as letters become plain letters.  One Aho-Corasick automaton finds
all lexicon terms in a pass; a term inside an exception phrase does not count.
The weights found and their density per word give the score through a logistic
curve fitted to labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimweave.llm.labelled import training_sample
from claimweave.llm.tables import keep_rows, keyed_texts

MAX_TRAINING_ROWS = 10_000
THRESHOLD = 0.3
# Insults known beforehand; labelled documents set their weights where they occur there.
TERMS = ("idiot", "moron", "stupid", "scum", "loser", "worthless", "pathetic", "disgusting", "trash", "clown")
TERM_WEIGHT = 3.0
# Phrases in which a lexicon term is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "pond scum", "sore loser")
PREFIX_CHARS = (4, 5, 6, 7, 8)
# A term needs this much evidence (log-likelihood ratio) and this much weight (log odds) to enter the lexicon.
MIN_EVIDENCE, MIN_WEIGHT = 30.0, 2.0

# Letters of other alphabets that look like a Latin one, and signs and digits that stand for letters.
_LOOKALIKES = {"а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
               "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
               "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t",
               "@": "a", "$": "s"}
_FOLD = {c: " " for c in range(128) if not chr(c).isalnum()} | {ord(k): v for k, v in _LOOKALIKES.items()}


def fold(text: str | None) -> str:
    """Folded words of a text, each between single spaces."""
    return " ".join(["", *(text or "").lower().translate(_FOLD).split(), ""])


class Model(NamedTuple):
    """Lexicon entries, written as ``" whole "`` or ``" prefix"``, and the curve that turns finds into a score."""

    weights: dict[str, float]
    curve: tuple[float, float, float]

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in EXCEPTIONS:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        found.make_automaton()
        return found


def features(text: str | None, automaton: ahocorasick.Automaton) -> tuple[float, float]:
    """``(found, density)``: logarithms of the weight found and of the weight per hundred words."""
    folded = fold(text)
    hits, harmless = [], []
    for end, (size, weight) in automaton.iter(folded):
        (harmless if weight is None else hits).append((end - size + 1, end, weight))
    total = sum(w for a, b, w in hits if not any(x <= a and b <= y for x, y, _ in harmless))
    return math.log1p(total), math.log1p(100 * total / max(1, folded.count(" ") - 1))


def _entries(text: str) -> set[str]:
    words = set(fold(text).split())
    return {f" {w} " for w in words if len(w) > 2} | {f" {w[:n]}" for w in words for n in PREFIX_CHARS if len(w) >= n}


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Weights of the whole words and word beginnings that mark documents with label 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1)):
                entries = sorted(_entries(text.as_py()))
                one = label.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(entries, pa.string()), pa.array([one] * len(entries), pa.int64()),
                     pa.array([1 - one] * len(entries), pa.int64())], ["entry", "toxic", "clean"])

    counts = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n1, n0 = counts.get(1, 0) + 1.0, counts.get(0, 0) + 1.0
    t, c = F.col("toxic") + 0.5, F.col("clean") + 0.5
    share = F.lit(n1 / (n1 + n0))
    evidence = 2 * (t * F.ln(t / ((t + c) * share)) + c * F.ln(c / ((t + c) * (1 - share))))
    # At most so many entries can have the evidence: each needs its own share of the sample.
    marked = (sample.mapInArrow(run, "entry string, toxic long, clean long")
              .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .withColumn("weight", F.ln(t / n1) - F.ln(c / n0)).withColumn("evidence", evidence)
              .filter((F.col("evidence") >= MIN_EVIDENCE) & (F.col("weight") >= MIN_WEIGHT))
              .orderBy(F.desc("evidence"), F.length("entry"), "entry").limit(5000).collect())
    weights = {f" {term} ": TERM_WEIGHT for term in TERMS}
    chosen: list[str] = []
    for row in marked:
        entry = row["entry"]
        if entry in weights:
            weights[entry] = row["weight"]
        elif not any(entry.startswith(x.rstrip()) or x.startswith(entry.rstrip()) for x in (*chosen, *weights)):
            chosen.append(entry)
            weights[entry] = row["weight"]
    return weights


def fit_curve(points: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of the labels on the two features, by Newton steps with a weak prior."""
    x = np.column_stack([np.ones(len(points)), points])
    w = np.array([-2.0, 1.0, 0.0])
    prior = np.array([1e-3, 0.1, 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (labels - p) - prior * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(prior), slope)
    return tuple(float(v) for v in w)


def _scored(texts: DataFrame, keep: str, keep_type: str, model: Model) -> DataFrame:
    """``(keep, found, density)`` for each ``(keep, text)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            pairs = np.array([features(t.as_py(), automaton) for t in batch.column(1)]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                             [keep, "found", "density"])

    return texts.select(keep, "text").mapInArrow(run, f"{keep} {keep_type}, found double, density double")


def learn(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
          text_col: str = "text", max_rows: int = MAX_TRAINING_ROWS) -> Model:
    """Fit lexicon weights and score curve to at most ``max_rows`` labelled documents.

    Equal texts teach once.  Without labelled documents the known terms keep
    their default weight.
    """
    sample = training_sample(docs, labels, label_col, max_rows, id_col, text_col).dropDuplicates(["text"])
    lexicon = Model(learn_lexicon(sample), (0.0, 0.0, 0.0))
    points = np.array([tuple(r) for r in _scored(sample, "label", "int", lexicon).collect()]).reshape(-1, 3)
    if len(set(points[:, 0])) < 2:
        return lexicon._replace(curve=(-4.0, 5.0, 0.0))
    return lexicon._replace(curve=fit_curve(points[:, 1:], points[:, 0]))


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)``, one row per row: 0 to 1, higher for texts likelier to be toxic.

    A null text scores like an empty one, at the low end of the curve.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    base, found, density = model.curve
    line = F.lit(base) + found * F.col("found") + density * F.col("density")
    return _scored(rows, "doc_id", "long", model).select("doc_id", (1 / (1 + F.exp(-line))).alias("score"))


def drop_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more, columns unchanged."""
    toxic = score_toxicity(keyed_texts(docs, id_col, text_col), model).filter(F.col("score") >= threshold)
    return keep_rows(docs, toxic.select("doc_id").distinct(), id_col, text_col, keep=False)
