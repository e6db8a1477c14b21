"""Near lines against the edit distance of all pairs, on made-up lines."""

import random

import pytest
from pyspark.sql import functions as F

from claimweave.llm import lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def edited(rng, line, edits):
    for _ in range(edits):
        at, new = rng.randrange(len(line)), rng.choice("etaoinsж ")
        line = rng.choice([line[:at] + line[at + 1:], line[:at] + new + line[at:], line[:at] + new + line[at + 1:]])
    return line


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_near_lines_equal_all_pairs(spark, max_edits):
    rng, rows, doc = random.Random(max_edits), [], []
    for _ in range(14):
        line = "".join(rng.choice("etaoinsrhldub жé") for _ in range(rng.randint(12, 40))).strip().ljust(12, "x")
        doc += [line] + [edited(rng, line, rng.randint(0, 5)) for _ in range(9)]
    rng.shuffle(doc)
    rows = [(i, "\n".join(doc[i::7])) for i in range(7)]
    want, seen = [], []
    for doc_id, text in rows:
        kept = []
        for line in text.split("\n"):
            near = any(line == o or min(len(line), len(o)) >= 10 and distance(line, o) <= max_edits for o in seen)
            if not near or not line.strip():
                kept.append(line)
            seen.append(line)
        want.append((doc_id, "\n".join(kept)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = lines.remove_near_lines(docs, max_edits=max_edits, min_chars=10)
    assert sorted((r["doc_id"], r["text"]) for r in found.collect()) == want


def test_long_lines_with_one_common_part_are_not_paired(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("etaoinsrhldubcm") for _ in range(6))
    common = " ".join(word() for _ in range(20))
    texts = [common + " " + " ".join(word() for _ in range(40)) for _ in range(300)]
    table = spark.createDataFrame([(i, t[:400].ljust(400, "x")) for i, t in enumerate(texts)], "line_hash long, line string")
    assert lines.near_pairs(table).count() < 0.01 * 300 * 299 / 2
    assert table.select(lines.letter_profile(F.col("line"))).distinct().count() > 290


def test_variants_with_more_edits_are_not_paired(spark):
    # Made-up variants of one line, each with five letters replaced in its last two thirds.
    rng, texts = random.Random(4), []
    base = "".join(rng.choice("etaoinsrhldcum") for _ in range(150))
    for _ in range(300):
        letters = list(base)
        for at in rng.sample(range(50, 150), 5):
            letters[at] = rng.choice("etaoinsrhldcum")
        texts.append("".join(letters))
    table = spark.createDataFrame(list(enumerate(texts)), "line_hash long, line string")
    assert lines.near_pairs(table).count() < 0.2 * 300 * 299 / 2
