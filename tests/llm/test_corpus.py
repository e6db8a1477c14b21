"""Corpus operators against brute force on small rows, odd ones among them."""

import collections
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimweave.llm import (decontaminate, lines, mixing, quality, repeats, sharding, simhash, spotsigs, surrogates,
                            toxicity)
from claimweave.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, fp string, Anchor int"


def texts():
    """Made-up documents: copies, near copies, shared passages, and null, blank and repeated rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    base = [[word() for _ in range(rng.randint(40, 120))] for _ in range(12)]
    rows = [" ".join(b) for b in base] + [" ".join(base[0]), " ".join(base[1][:-1] + ["other"])]
    rows += [" ".join(base[i] + base[i + 1][5:50]) for i in range(4)]
    rows += ["one line of some forty characters, or so\nshort\none line of some forty charactres, or so",
             "one line of some forty characters, or so", "so " * 60, None, "", " \t\n", "x"]
    out = [(i, t, f"s{i % 3}" if i % 7 else None, "fp", i) for i, t in enumerate(rows)]
    return out + [out[3], (None, "a text without an id", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), SCHEMA).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_simhash_groups_equal_all_pairs(docs, none):
    rows = [(i, simhash.fingerprint(t)) for i, t, *_ in texts()]
    group = {f: {f} for _, f in rows}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
                merged = group[a] | group[b]
                group.update(dict.fromkeys(merged, merged))
    want = collections.Counter((i, f"{f:016x}", min((j for j, g in rows if g in group[f] and j is not None), default=None))
                               for i, f in rows)
    assert collections.Counter(map(tuple, simhash.near_duplicate_groups(docs).collect())) == want
    assert simhash.near_duplicate_groups(none).count() == 0
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({c for _, _, c in want})


def test_dense_cells_keep_every_connection():
    rng = np.random.default_rng(1)
    fps = np.unique(np.uint64(7) ^ (np.uint64(1) << rng.integers(0, 64, 200).astype(np.uint64)))
    a, b = simhash.link_cells(np.zeros(len(fps), np.int64), fps, 3)
    assert len(set(a.tolist()) | set(b.tolist())) == len(fps) and len(a) == len(fps) - 1


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(100, 100), (200, 201), (None, 3)], "a long, b long")
    roots = dict(map(tuple, connected_components(links).collect()))
    assert roots == {i: 0 for i in range(61)} | {200: 200, 201: 200}


def test_repeats_equal_a_count_of_all_windows(docs, none):
    width, rows = 12, [(i, (t or "").split()) for i, t, *_ in texts()]
    seen = collections.Counter(tuple(w[k:k + width]) for _, w in rows for k in range(len(w) - width + 1))
    want = []
    for i, words in rows:
        gone = [any(seen[tuple(words[k:k + width])] > 1 for k in range(max(0, j - width + 1), min(j, len(words) - width) + 1))
                for j in range(len(words))]
        want.append((i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    got = repeats.remove_repeats(docs, min_words=width, anchor_words=4)
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(want)
    assert repeats.remove_repeats(none).count() == 0


def test_near_lines_leave_the_first(docs, none):
    got = {r["doc_id"]: r for r in lines.remove_near_lines(docs).collect()}
    first = next(i for i, t, *_ in texts() if t and t.startswith("one line"))
    assert got[first]["text"] == "one line of some forty characters, or so\nshort"
    assert (got[first + 1]["n_lines"], got[first + 1]["n_removed"], got[first + 1]["text"]) == (1, 1, "")
    assert got[12]["text"] == "" and got[0]["n_removed"] == 0
    assert len(got) == len({i for i, *_ in texts()}) and lines.remove_near_lines(none).count() == 0


def test_short_lines_leave_only_when_repeated_exactly(spark):
    df = spark.createDataFrame([(1, "Menu\n\nPage 1\n\nMenu"), (2, "Page 2\n \nMenu\n \nPage 1")], "doc_id long, text string")
    got = {r["doc_id"]: (r["n_lines"], r["n_removed"], r["text"]) for r in lines.remove_near_lines(df).collect()}
    assert got == {1: (5, 1, "Menu\n\nPage 1\n"), 2: (5, 2, "Page 2\n \n ")}


@pytest.mark.parametrize("edit", ["same", "insert", "delete", "replace", "two"])
def test_segments_find_lines_two_edits_apart(spark, edit):
    rng = random.Random(3)
    for _ in range(3):
        line = "".join(rng.choice("abcdef ") for _ in range(rng.randint(30, 50))).replace("  ", "xy")
        at, to = sorted(rng.sample(range(len(line)), 2))
        other = {"same": line[:-1] + "Z", "insert": line[:at] + "QQ" + line[at:], "delete": line[:at] + line[at + 2:],
                 "replace": line[:at] + "Q" + line[at + 1:], "two": line[:at] + "Q" + line[at:to] + line[to + 1:]}[edit]
        df = spark.createDataFrame([(1, line), (2, other)], "line_hash long, line string")
        assert lines.near_pairs(df, 2).count() > 0


def test_mix_comes_near_its_targets(docs, none):
    rows = mixing.mix_copies(docs).collect()
    total = sum(r["size"] for r in rows)
    by_target = {(r["source_size"], r["target"]) for r in rows}
    assert len(rows) == docs.count() and sum(t for _, t in by_target) == pytest.approx(1.5 * total)
    assert all(0 <= r["copies"] <= 2 and r["target"] <= 2 * r["source_size"] for r in rows)
    assert rows == mixing.mix_copies(docs).collect() and mixing.mix_copies(none).count() == 0
    assert mixing.mix_documents(docs).columns == docs.columns


def test_a_very_long_document_leaves_its_place_to_short_ones(spark):
    # Made-up sizes: half of all words are wanted, and one document alone has more than a third.
    df = spark.createDataFrame([(i, "w " * (6000 if i == 0 else 10), "s") for i in range(1000)],
                               "doc_id long, text string, source string")
    for seed in range(3):
        got = mixing.mix_copies(df, total_share=0.5, seed=seed).collect()
        assert abs(sum(r["size"] * r["copies"] for r in got) - got[0]["target"]) <= 10


def test_new_shard_takes_rows_only_for_itself(docs, none):
    placed = sharding.assign_shards(docs, 5, grown_col="grown")
    assert placed.filter("grown <> shard and grown <> 5").count() == 0
    slots = sharding.number_slots(placed, ["doc_id"], 5).groupBy("shard").agg(F.collect_set("slot").alias("s"), F.count("*").alias("n"))
    assert all(sorted(r["s"]) == list(range(r["n"])) for r in slots.collect())
    assert sharding.assign_shards(none, 5).count() == 0


def test_benchmark_items_are_found_with_word_edits(spark, docs, none):
    item = "the quick brown fox jumps over one lazy dog while seven old wizards mix a potion"
    edited = item.replace("brown ", "").replace("seven", "eight").upper()
    more = docs.select("doc_id", "text").unionAll(spark.createDataFrame(
        [(90, f"some words before {item}, and after"), (91, f"before {edited} after")], "doc_id long, text string"))
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["edits"]) for r in decontaminate.find_items(more, bench).collect()}
    assert found == {(90, 1, 0), (91, 1, 2)}
    assert decontaminate.find_items(none, bench).count() == 0


@pytest.mark.parametrize("words", [10, 12, 15, 20, 25, 33, 50, 80])
def test_items_of_any_length_are_found_at_the_full_edit_allowance(words):
    # Made-up words.
    rng = random.Random(words)
    prose = lambda n: ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]
    items = [prose(words) for _ in range(100)]
    texts = []
    for item in items:
        text = [[w] for w in item]
        for at in rng.sample(range(words), words // 5):
            text[at] = rng.choice([[], prose(1), [*text[at], *prose(1)]])
        texts.append(decontaminate.item_words(" ".join([*prose(30), *(w for t in text for w in t), *prose(30)])))
    index = decontaminate.ItemIndex([(i, " ".join(item)) for i, item in enumerate(items)])
    found = index.search(texts)
    assert {(text, item) for text, item, *_ in found} == {(i, i) for i in range(100)}
    assert all(edits <= words // 5 for *_, edits, _ in found)


def test_short_items_and_scripts_without_spaces_are_found(spark):
    # Made-up documents and items.
    docs = spark.createDataFrame([(1, "they asked: what is the tallest hill here? nobody knew"), (2, "what is the smallest hill"),
                                  (3, "昨天老师问我们世界上最高的山峰叫什么名字，没有人知道"), (4, "世界很大")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "What is the tallest hill?"), (2, "世界上最高的山峰叫什么名字？"), (3, "?!")],
                                  "item_id long, text string")
    assert {r[:3] for r in decontaminate.find_items(docs, bench).collect()} == {(1, 1, 2), (3, 2, 7)}


def test_toxicity_sees_through_look_alikes(spark, none):
    # Made-up insults.
    model = toxicity.learn(none, spark.createDataFrame([], "doc_id long, toxic int"))
    df = spark.createDataFrame([(1, "what an 1d10t"), (2, "sсum of the earth"), (3, "put it in the trash can"), (4, None)],
                               "doc_id long, text string")
    scores = dict(map(tuple, toxicity.score_toxicity(df, model).collect()))
    assert scores[1] > 0.9 and scores[2] > 0.9 and scores[3] < 0.1 and scores[4] < 0.1


def test_quality_learns_from_labels():
    rng = random.Random(2)
    good = lambda: " ".join(rng.choice(["plain", "words", "of", "calm", "prose"]) for _ in range(30))
    bad = lambda: " ".join(rng.choice(["BUY!!", "NOW!!", "$$$", "%%%"]) for _ in range(30))
    model = quality.train([f() for _ in range(40) for f in (good, bad)], [1, 0] * 40)
    assert all(quality.score_text(good(), model) > 0.5 > quality.score_text(bad(), model) for _ in range(20))
    assert 0 <= quality.score_text(None, model) <= 1


def test_surrogates_keep_kind_and_reference(spark, none):
    # Made-up personal data.
    df = spark.createDataFrame([(1, "Mail anna.k@mail.test.com or +1 (234) 555-7713, Mrs Anna Kovac."),
                                (2, "Mrs Kovac wrote from 192.168.4.7; anna.k@mail.test.com"), (3, "Nothing here, 12 times."),
                                (4, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in surrogates.replace_entities(df, "secret").collect()}
    assert [got[i]["n_entities"] for i in (1, 2, 3, 4)] == [3, 3, 0, 0] and got[4]["text"] is None
    assert got[3]["text"] == "Nothing here, 12 times."
    for original in ("anna.k", "555-7713", "Kovac", "192.168"):
        assert original not in got[1]["text"] + got[2]["text"]
    assert got[2]["text"].split()[-1] in got[1]["text"]
    assert got[1]["text"].split()[-1].rstrip(".") == got[2]["text"].split()[1]
    assert surrogates.replace_entities(none, "k").count() == 0


def test_phone_numbers_of_many_forms_are_replaced(spark):
    # Made-up phone numbers.
    numbers = ["+33612345678", "+15551234567", "06 12 34 56 78", "(555)123-4567", "+49 30 1234567", "+33 6 12 34 56 78",
               "+1 (017) 555-7713"]
    df = spark.createDataFrame([(i, f"Call {n} 12 times.") for i, n in enumerate(numbers)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in surrogates.replace_entities(df, "key").collect()}
    for i, (number, code) in enumerate(zip(numbers, ["+33", "+1", "", "", "+49 ", "+33 ", "+1 "])):
        text = got[i]["text"]
        assert got[i]["n_entities"] == 1 and number not in text and text.startswith(f"Call {code}")
        assert text.endswith(" 12 times.") and len(text) == len(f"Call {number} 12 times.")


def test_likeness_of_fingerprints(docs, none):
    found = docs.select("doc_id", spotsigs.signatures(F.col("text")).alias("f"))
    pairs = found.alias("x").join(found.alias("y")).select(F.col("x.f").alias("a"), F.col("y.f").alias("b"),
                                                          spotsigs.likeness(F.col("x.f"), F.col("y.f")).alias("j")).collect()
    for r in pairs:
        a, b = set(r["a"]), set(r["b"])
        assert r["j"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
    assert spotsigs.similar_fingerprints(none).count() == 0


def test_similar_fingerprints_equal_all_pairs(spark):
    # Made-up prose in which every fourth word is a common one, with copies and lightly edited copies.
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("klmnop") for _ in range(6))
    rows = []
    for size in (12, 20, 40, 60):
        base = ["the" if k % 4 == 0 else word() for k in range(4 * size)]
        for edits in (0, 0, 1, 2, 4, 12):
            changed = list(base)
            for at in rng.sample(range(size), edits):
                changed[4 * at + 1] = word()
            rows.append((len(rows), " ".join(changed[:len(base) - 4 * rng.randint(0, size // 6)])))
    rows += [(100, None), (101, " "), (102, "alone")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {}
    for r in df.select("doc_id", spotsigs.signatures(F.col("text")).alias("f")).orderBy("doc_id").collect():
        sets.setdefault(frozenset(r["f"]), r["doc_id"])
    want = {(i, j): len(a & b) / len(a | b) for a, i in sets.items() for b, j in sets.items()
            if i < j and a and b and len(a & b) >= 0.8 * len(a | b)}
    got = {(r["a"], r["b"]): r["likeness"] for r in spotsigs.similar_fingerprints(df).collect()}
    assert len(want) > 10 and got == pytest.approx(want)


def test_filters_decide_by_row_where_ids_are_null_or_repeated(spark):
    # Made-up documents: an insult and a benchmark item beside clean texts under the same ids.
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choice("bcdfglmnrst") + rng.choice("aeiou") for _ in range(3)) for _ in range(n))
    item, clean = prose(20), [(i, prose(60)) for i in (None, None, None, 7, 7)]
    df = spark.createDataFrame([*clean, (None, "you stupid worthless idiot"), (7, f"{prose(9)} {item}")], "doc_id long, text string")
    model = toxicity.learn(df.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))
    kept = simhash.drop_near_duplicates(toxicity.drop_toxic(df, model))
    kept = decontaminate.drop_contaminated(kept, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert collections.Counter(map(tuple, kept.collect())) == collections.Counter(clean)


def test_pipeline_keeps_clean_documents_once(spark, scratch):
    import corpus_pipeline

    # Made-up documents with a benchmark passage, a copy, an insult, and null, empty and repeated rows.
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choice("bcdfglmnrst") + rng.choice("aeiou") for _ in range(3)) for _ in range(n))
    item = prose(20)
    rows = [(i, prose(60), "en", f"s{i % 2}", i) for i in range(40)]
    rows += [(50, rows[3][1], "en", "s1", 0), (51, f"{prose(30)} {item} {prose(30)}", "en", "s1", 0),
             (52, "you stupid worthless idiot", None, None, None), (53, None, None, None, None), (54, "", "en", "s0", 0),
             (None, prose(60), "en", "s0", 0), rows[5]]
    schema = "doc_id long, text string, lang string, source string, copies int"
    labels = spark.createDataFrame([(0, None, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    for name, data in {"some": rows, "none": []}.items():
        folder = f"{scratch}/{name}"
        docs = spark.createDataFrame(data, schema)
        for table, df in (("documents", docs), ("labels", labels), ("benchmark", bench)):
            df.write.parquet(f"{folder}/{table}.parquet")
        out = corpus_pipeline.run(spark, folder)
        assert out.columns == [*docs.columns, "shard"]
        found = out.collect()
        if not data:
            assert not found
            continue
        # The mix takes some documents twice and leaves others out.
        ids = {r["doc_id"] for r in found if r["text"]}
        assert ids <= {None, *range(40)} and len(ids) > 20
        kept = docs
        for _, stage in corpus_pipeline.STAGES[:3]:
            kept = stage(spark, kept, folder)
        assert collections.Counter(r["doc_id"] for r in kept.filter("text <> ''").collect()) == \
            collections.Counter([None, *range(40)])
        assert all(0 <= r["shard"] < 40 for r in found)
