"""Stored corpora, searches and model comparison, on small made-up patents and vectors."""

import datetime as dt

import pytest

from claimweave.operators import embeddings as E
from claimweave.plans.publish import FEATURES, publish_archive_files, publish_archives, publish_patent_files
from claimweave.plans.search import search_documents
from claimweave.sources.archives import XML_DECLARATION, read_records


def patent(number, claim):
    return (f"<p><country>US</country><doc-number>{number}</doc-number>"
            f"<claims><claim>{claim}</claim></claims></p>")


def archive(spark, name, claims):
    content = "".join(XML_DECLARATION + patent(n, c) for n, c in enumerate(claims)) + XML_DECLARATION + "broken <"
    return spark.createDataFrame([(name, dt.datetime(2024, 1, 1), content)],
                                 "file_name string, modified_at timestamp, content string")


def test_published_archives_add_up_and_stay(spark, scratch):
    first = archive(spark, "a.xml", ["pump valve " * 5, "pump seal", "the of"])
    second = archive(spark, "b.xml", ["gear " * 6])
    counts = []
    for number, table in enumerate([first, second, first]):
        now = dt.datetime(2024, 1, 1, 0, 0, number)
        published = publish_archives(table, scratch, scratch + "/models", now=now, vectorSize=4, numPartitions=2)
        counts.append({r["output"]: r["n_rows"] for r in published.collect()})
    assert counts[0] == counts[2] == {"records": 4, "quarantine": 1, "vocabulary": 3, "weights": 4,
                                      "feature_vectors": 3, "model": 2}
    assert counts[1]["records"] == 2 and counts[1]["model"] == 1
    assert read_records(spark, scratch + "/records").groupBy("source_file").count().collect().__len__() == 2
    assert read_records(spark, scratch + "/records").count() == 6
    with pytest.raises(Exception, match="(?i)exist"):
        publish_archives(first, scratch, scratch + "/models", now=dt.datetime(2024, 1, 1), vectorSize=4)


def test_archive_files_give_what_the_table_gives(spark, scratch, tmp_path):
    table = archive(spark, "a.xml", ["pump valve " * 5, "pump\r\nseal", "the of"]).union(archive(spark, "b.txt", ["gear " * 9]))
    for row in table.collect():
        (tmp_path / row["file_name"]).write_text(row["content"], newline="")
    now, settings = dt.datetime(2024, 1, 1), {"vectorSize": 4}
    a = publish_archives(table, scratch + "/a", scratch + "/a/models", now=now, **settings).collect()
    b = publish_archive_files(spark, str(tmp_path / "*"), scratch + "/b", scratch + "/b/models", now=now, **settings).collect()
    assert sorted(a) == sorted(b) and dict(a)["records"] == 4
    stored = [sorted(map(tuple, read_records(spark, f"{scratch}/{x}/records").collect())) for x in "ab"]
    assert stored[0] == stored[1]


def test_published_files_are_read_back(spark, scratch, tmp_path):
    (tmp_path / "good.xml").write_text(patent(1, "pump pump valve"))
    (tmp_path / "bad.xml").write_text("<p>")
    folder = publish_patent_files(spark, str(tmp_path / "*.xml"), scratch)
    stored = {name: spark.read.parquet(f"{folder}/{name}").collect() for name in FEATURES}
    assert [r["reason"].split(":")[0] for r in stored["quarantine"]] == ["not_xml"]
    assert {(r["term_index"], r["term"]) for r in stored["vocabulary"]} == {(0, "pump"), (1, "valve")}
    assert {(r["term"], r["tf"]) for r in stored["weights"]} == {("pump", 2), ("valve", 1)}
    assert [list(r["indices"]) for r in stored["feature_vectors"]] == [[0, 1]]


@pytest.fixture()
def vectors(spark):
    rows = [("w2v_1", "a", [1.0, 0.0]), ("w2v_1", "b", [1.0, 0.1]), ("w2v_1", "c", [0.0, 1.0]),
            ("w2v_2", "a", [1.0, 0.0]), ("w2v_2", "b", [-1.0, 0.0]), ("w2v_2", "d", [0.6, 0.8]),
            ("w2v_0", "a", [1.0, 0.0])]
    return spark.createDataFrame(rows, "model_name string, word string, vector array<float>")


def test_repeated_words_count_once(spark, vectors):
    twice = vectors.union(vectors)
    assert [r["word"] for r in E.synonyms(twice, "a", 5, "w2v_1").collect()] == ["b", "c"]
    requests = spark.createDataFrame([(1, "a", "w2v_1", 5)], "request_id long, word string, model_name string, k int")
    found = E.answer_requests(E.resolve_requests(requests, twice), twice).orderBy("rank").collect()
    assert [r["word"] for r in found] == ["b", "c"]
    docs = spark.createDataFrame([(1, ["a", "b"])], "doc int, tokens array<string>")
    own = twice.filter("model_name = 'w2v_1'").select("word", "vector")
    assert [round(x, 6) for x in E.document_vectors(docs, ["doc"], own).first()["vector"]] == [1.0, 0.05]


def test_training_tasks_follow_the_corpus(spark, monkeypatch):
    docs = spark.createDataFrame([(["a"] * 7,), (None,), ([],)], "tokens array<string>")
    assert E.training_partitions(docs) == E.training_partitions(docs.limit(0)) == 1
    monkeypatch.setattr(E, "TRAINING_WORDS_PER_TASK", 3)
    assert E.training_partitions(docs) == 3


def test_search_sums_similar_words(spark, vectors):
    requests = spark.createDataFrame([(1, "a", None, None), (2, "a", None, None), (3, None, None, 5),
                                      (4, "zz", None, 5), (5, "a", None, 0)],
                                     "request_id long, word string, model_name string, k int")
    weights = spark.createDataFrame([("f", "a", 1.0), ("f", "d", 2.0), ("g", "d", 2.0), ("h", "b", 9.0),
                                     ("i", "zz", 3.0), ("j", "a", 0.0)],
                                    "source_file string, term string, tfidf double")
    got = {(r["request_id"], r["rank"]): (r["source_file"], round(r["score"], 6))
           for r in search_documents(requests, vectors, weights).collect()}
    assert got == {(1, 1): ("f", 2.2), (1, 2): ("g", 1.2), (2, 1): ("f", 2.2), (2, 2): ("g", 1.2),
                   (4, 1): ("i", 3.0), (5, 1): ("f", 1.0)}


def test_latest_models_are_compared(vectors):
    got = {r["word"]: (r["old_synonyms"], r["new_synonyms"], r["n_shared"])
           for r in E.compare_latest_models(vectors, 2).collect()}
    assert got == {"a": (["b", "c"], ["d", "b"], 1), "b": (["a", "c"], ["d", "a"], 1)}
    assert E.compare_latest_models(vectors.filter("model_name = 'w2v_1'")).count() == 0


def test_short_vectors_end_in_zeros(spark):
    docs = spark.createDataFrame([("f", ["a", "b"])], "source_file string, tokens array<string>")
    vectors = spark.createDataFrame([("a", [2.0]), ("b", [2.0, 4.0])], "word string, vector array<float>")
    assert E.document_vectors(docs, ["source_file"], vectors).first()["vector"] == [2.0, 2.0]


def test_model_times_are_utc_in_any_session(spark):
    rows = spark.createDataFrame([("w2v_2024-01-01-12.00.00", "a", [1.0])],
                                 "model_name string, word string, vector array<float>")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        saved = E.model_inventory(rows).selectExpr("unix_seconds(saved_at) AS s").first()["s"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert saved == dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc).timestamp()
