"""Streaming jobs fed small made-up arrivals, with a restart after each one."""

import datetime as dt

import pytest

from claimweave.operators import geo as G
from claimweave.sources import archives as A
from claimweave.streaming import layer, records, synonyms
from claimweave.streaming.common import run_available

T0 = dt.datetime(2024, 1, 1)


def deliver(spark, arrivals, schema, scratch, start_job):
    landing, output, checkpoint = f"{scratch}/landing", f"{scratch}/output", f"{scratch}/checkpoint"
    for rows in arrivals:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        run_available(start_job(landing, output, checkpoint))
    return output


def test_archive_split_appends_each_file_once(spark, scratch):
    decl = A.XML_DECLARATION
    schema = "file_name string, modified_at timestamp, content string"
    arrivals = [[("a.xml", T0, decl + "<a/>" + decl + "<b/>"), ("skip", T0, decl + "<c/>")],
                [("b.xml", T0, "pre" + decl + "<d/>")], []]
    output = deliver(spark, arrivals, schema, scratch,
                     lambda landing, out, cp: records.start_archive_split(spark, landing, out, cp))
    got = sorted(tuple(r) for r in records.read_appended(spark, output).collect())
    assert got == [("a.xml", 0, "a.xml0.xml", "<a/>"), ("a.xml", 1, "a.xml1.xml", "<b/>"),
                   ("b.xml", 0, "b.xml0.xml", "pre"), ("b.xml", 1, "b.xml1.xml", "<d/>")]


def test_live_layer_takes_late_and_repeated_reports(spark, scratch):
    schema = ("position_id long, aircraft_id long, callsign string, reported_at timestamp, "
              "received_at timestamp, lat double, lon double, altitude_m double")
    first = [(1, 10, "A", T0 + dt.timedelta(minutes=5), T0, 50.0, 10.0, 1.0),
             (2, 20, "B", T0, T0, 10.0, 10.0, 1.0)]
    second = [(3, 10, "A", T0 + dt.timedelta(minutes=1), T0, 55.0, 10.0, 1.0),   # older: loses
              (1, 10, "A", T0 + dt.timedelta(minutes=5), T0, 50.0, 10.0, 1.0),   # repeated
              (4, 20, "B", T0 + dt.timedelta(hours=3), T0, 90.0, 10.0, 1.0)]     # at the pole: ignored
    third = [(5, 20, "B", T0 + dt.timedelta(minutes=2), T0, 11.0, 10.0, 1.0)]    # hours late but newest valid
    arrivals = [first, second, third]
    output = deliver(spark, arrivals, schema, scratch,
                     lambda landing, out, cp: layer.start_live_layer(spark, landing, out, cp))
    got = {r["aircraft_id"]: r["position_id"] for r in layer.current_layer(spark, output).collect()}
    everything = spark.createDataFrame([r for a in arrivals for r in a], schema)
    want = {r["aircraft_id"]: r["position_id"] for r in G.latest_positions(everything).collect()}
    assert got == want == {10: 1, 20: 5}


@pytest.mark.parametrize("batches", [1, 3])
def test_synonym_requests_answered_exactly_once(spark, scratch, batches):
    vectors = spark.createDataFrame([("m", w, v) for w, v in [("a", [1.0, 0.0]), ("b", [0.9, 0.1]),
                                                             ("c", [0.0, 1.0]), ("d", [-1.0, 0.0])]],
                                    "model_name string, word string, vector array<float>")
    schema = "request_id long, requested_at timestamp, model_name string, word string, k int"
    rows = [(i, T0, None, w, k) for i, (w, k) in enumerate([("a", 2), ("c", None), ("zz", 1), ("b", 1)])]
    arrivals = [rows[i::batches] for i in range(batches)]
    output = deliver(spark, arrivals, schema, f"{scratch}-{batches}",
                     lambda landing, out, cp: synonyms.start_synonym_service(spark, landing, vectors, out, cp))
    got = sorted((r["request_id"], r["rank"], r["word"]) for r in synonyms.answers(spark, output).collect())
    assert got == [(0, 1, "b"), (0, 2, "c"), (1, 1, "b"), (1, 2, "a"), (1, 3, "d"), (3, 1, "a")]
    assert [tuple(r) for r in synonyms.unanswered(spark, output).collect()] == [(2, "unknown word")]


def patent_xml(number, claims):
    return (f"<patent><country>US</country><doc-number>{number}</doc-number><claims>"
            + "".join(f"<claim>{c}</claim>" for c in claims) + "</claims></patent>")


def test_incremental_tfidf_equals_a_batch_run(spark, scratch):
    from claimweave.functions import text as TX
    from claimweave.operators import extraction as X
    from claimweave.plans.patents import weights_of
    from claimweave.streaming import weights

    schema = "source_file string, modified_at timestamp, xml string"
    # Made-up patent files; one is not XML and one has no words at all.
    arrivals = [[("a.xml", T0, patent_xml(1, ["A pump and a valve.", "The pump."])),
                 ("bad.xml", T0, "<patent><country>")],
                [("b.xml", T0, patent_xml(2, ["A valve seal."])), ("c.xml", T0, patent_xml(3, ["123 ..."]))],
                [("d.xml", T0, patent_xml(4, ["Seal ring, pump gear."]))]]
    output = deliver(spark, arrivals, schema, scratch,
                     lambda landing, out, cp: weights.start_incremental_tfidf(spark, landing, out, cp))
    got = sorted(tuple(r) for r in weights.current_weights(spark, output).collect())
    files = spark.createDataFrame([r for a in arrivals for r in a], schema)
    good, _ = X.strict(X.parse_patents(files.select("source_file", "xml")))
    docs = good.select("source_file", "patent_name", TX.word_tokens("patent_claims").alias("tokens"))
    batch, _ = weights_of(docs, ["source_file"], ["patent_name"])
    want = sorted(tuple(r) for r in batch.select("source_file", "patent_name", "term", "tf", "tfidf").collect())
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert all(abs(a[4] - b[4]) < 1e-12 for a, b in zip(got, want))
    assert [r["source_file"] for r in weights.quarantined(spark, output).collect()] == ["bad.xml"]


def test_replayed_batch_is_written_once(spark, scratch):
    from claimweave.streaming.common import read_batches, write_batch

    schema = "request_id long, reason string"
    first = spark.createDataFrame([(1, "a"), (2, "b")], schema)
    write_batch(first, f"{scratch}/t", 0)
    write_batch(spark.createDataFrame([(3, "c")], schema), f"{scratch}/t", 1)
    write_batch(first, f"{scratch}/t", 0)  # the same batch again, as after a failure
    got = sorted(tuple(r) for r in read_batches(spark, f"{scratch}/t", first.schema).collect())
    assert got == [(1, "a"), (2, "b"), (3, "c")]
    upto = sorted(tuple(r) for r in read_batches(spark, f"{scratch}/t", first.schema, upto=0).collect())
    assert upto == [(1, "a"), (2, "b")]


def test_patent_extraction_stream_keeps_bad_files(spark, scratch):
    schema = "source_file string, modified_at timestamp, xml string"
    good = ("<patent><country>US</country><doc-number>1</doc-number>"
            "<claims><claim>A pump.</claim></claims></patent>")
    # Made-up files; the second one is deliberately broken XML.
    arrivals = [[("a.xml", T0, good)], [("b.xml", T0, "<patent><country>"), ("c.xml", T0, "")]]
    output = deliver(spark, arrivals, schema, scratch,
                     lambda landing, out, cp: records.start_patent_extraction(spark, landing, out, cp))
    got = {r["source_file"]: r for r in records.read_appended(spark, output).collect()}
    assert sorted(got) == ["a.xml", "b.xml", "c.xml"]
    assert (got["a.xml"]["patent_name"], got["a.xml"]["patent_claims"], got["a.xml"]["error"]) == \
        ("US1", "A pump.", None)
    assert got["b.xml"]["patent_name"] == "" and got["b.xml"]["error"]
    assert got["c.xml"]["error"]
