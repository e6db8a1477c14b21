"""Patent extraction: names, claims and failures, on made-up XML documents."""

import tracemalloc

import pyarrow as pa
import pytest

from claimweave.functions.xml import _extract_array, extract_one
from claimweave.operators import extraction as X


def patent(country="US", number="00012345", claims=("A pump.", "A valve.")):
    parts = ["<patent>"]
    if country is not None:
        parts.append(f"<country>{country}</country>")
    if number is not None:
        parts.append(f"<doc-number>{number}</doc-number>")
    parts.append("<claims>" + "".join(f"<claim><claim-text>{c}</claim-text></claim>" for c in claims) + "</claims>")
    parts.append("</patent>")
    return '<?xml version="1.0" encoding="UTF-8"?>' + "".join(parts)


def fields(xml):
    outcome, name, _, claims, n_claims, error = extract_one(xml)
    return outcome, name, claims, n_claims


def test_name_is_country_then_number_with_leading_zeros():
    assert fields(patent()) == ("ok", "US00012345", "A pump.A valve.", 2)


def test_claims_survive_a_missing_name():
    outcome, name, claims, _ = fields(patent(country=None))
    assert (outcome, name, claims) == ("no_name", None, "A pump.A valve.")


def test_empty_tag_is_a_failure():
    assert fields(patent(number=""))[:2] == ("no_name", None)


def test_nested_claim_counts_twice():
    xml = "<p><country>EP</country><doc-number>1</doc-number><claim>a<claim>b</claim></claim></p>"
    assert fields(xml) == ("ok", "EP1", "abb", 2)


def test_no_claims_and_not_xml_and_empty():
    assert fields(patent(claims=()))[0] == "no_claims"
    assert fields("<patent><country>US")[0] == "not_xml"
    assert fields("   ")[0] == "empty"
    assert fields(None)[0] == "empty"


def test_external_entities_are_refused():
    # A made-up document that tries to read a local file through an entity.
    xml = ('<?xml version="1.0"?><!DOCTYPE p [<!ENTITY e SYSTEM "file:///etc/hostname">]>'
           "<p><country>&e;</country><doc-number>1</doc-number><claim>x</claim></p>")
    assert fields(xml)[0] == "not_xml"


def test_strict_and_tolerant_on_a_table(spark):
    rows = [("a.xml", patent()), ("b.xml", patent(country=None)), ("c.xml", "not xml at all"),
            ("d.xml", patent(claims=()))]
    parsed = X.parse_patents(spark.createDataFrame(rows, "source_file string, xml string"))
    tolerant = {r["source_file"]: r for r in X.tolerant(parsed).collect()}
    assert tolerant["a.xml"]["error"] is None
    assert tolerant["b.xml"]["patent_name"] == "" and tolerant["b.xml"]["patent_claims"] == "A pump.A valve."
    assert tolerant["c.xml"]["patent_claims"] == "" and tolerant["c.xml"]["error"]
    good, bad = X.strict(parsed)
    assert sorted(r["source_file"] for r in good.collect()) == ["a.xml", "d.xml"]
    assert sorted(r["source_file"] for r in bad.collect()) == ["b.xml", "c.xml"]


@pytest.mark.parametrize("text", ["a & b < c > d", "line\r\nbreak", "ünïcödé ✓"])
def test_extraction_undoes_wrapping(text):
    escaped = text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
    assert fields(patent(claims=(escaped,)))[2] == text.replace("\r\n", "\n")


def test_name_collisions_and_duplicates(spark):
    same = patent(number="7")
    rows = [("b.xml", same), ("a.xml", same), ("c.xml", patent(number="7", claims=("Other.",))),
            ("d.xml", patent(number="8")), ("e.xml", patent(country=None)), ("f.xml", patent(country=None))]
    files = spark.createDataFrame(rows, "source_file string, xml string")
    named = X.tolerant(X.parse_patents(files, keep=("xml",)), keep=("xml",))
    got = [r.asDict() for r in X.name_collisions(named).collect()]
    assert got == [{"patent_name": "US7", "n_files": 3, "n_distinct_xml": 2, "files": ["a.xml", "b.xml", "c.xml"]}]
    dups = sorted(tuple(r) for r in X.duplicate_files(files).collect())
    assert dups == [("b.xml", "a.xml", 2), ("f.xml", "e.xml", 2)]


def test_outcome_counts(spark):
    rows = [("a", patent()), ("b", patent(country=None)), ("c", "oops"), ("d", ""), ("e", patent(claims=()))]
    parsed = X.parse_patents(spark.createDataFrame(rows, "source_file string, xml string"))
    got = {r["outcome"]: (r["n_files"], r["share"]) for r in X.outcome_counts(parsed).collect()}
    assert got == {"ok": (1, 0.2), "no_name": (1, 0.2), "not_xml": (1, 0.2), "empty": (1, 0.2),
                   "no_claims": (1, 0.2)}


def test_declared_encodings_do_not_matter_for_decoded_text():
    from claimweave.functions.xml import _extract_array, extract_one

    for encoding in ("ISO-8859-1", "UTF-16", "Shift_JIS", "no-such-encoding"):
        xml = (f'<?xml version="1.0" encoding="{encoding}"?><p><country>DE</country><doc-number>1</doc-number>'
               "<claim>für</claim></p>")
        assert extract_one(xml)[:2] == ("ok", "DE1") and extract_one(xml)[3] == "für"


def numbered(*claims):
    return "<p>" + "".join(f'<claim num="{n}"><claim-text>{text}</claim-text></claim>' for n, text in claims) + "</p>"


def test_claims_are_followed_to_their_root(spark):
    chain = numbered(*[(f"{n:05}", f"{n}. The pump of claim {n - 1}, blue.") for n in range(1, 701)])
    odd = numbered(("1", "A pump."), ("2", "As in claim 3, CLAIM\n<b>1</b> or claim 9"), ("03", "Like claims 1 and reclaim 1"),
                   ("4", "Of Claim 2"), ("4", "Of claim 1"), ("x", "Of claim 1"), ("", "none"), ("6", "In claim 5 and claim 04."))
    texts = {"chain": chain, "odd": odd, "copy": odd, "broken": odd[:-4], "empty": "", "none": "<p/>", "null": None}
    files = spark.createDataFrame(list(texts.items()), "source_file string, xml string")
    got = {}
    for name, *row in X.claim_dependencies(files).collect():
        got.setdefault(name, []).append(tuple(row))
    want = [(1, None, 1, 0), (2, 1, 1, 1), (3, None, 3, 0), (4, 2, 1, 2), (6, 4, 1, 3)]
    assert sorted(got) == ["chain", "copy", "odd"] and sorted(got["odd"]) == sorted(got["copy"]) == want
    assert sorted(got["chain"]) == [(n, n - 1 or None, 1, n - 1) for n in range(1, 701)]


def test_a_batch_is_parsed_a_few_documents_at_a_time():
    # Made-up documents of 20 kB, 40 MB together.
    xml = pa.array([f"<p><country>US</country><doc-number>{n}</doc-number><claim>{'word ' * 4000}</claim></p>" for n in range(2000)])
    tracemalloc.start()
    parsed = _extract_array(xml, "")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 15e6
    assert len(parsed) == 2000 and parsed[1999]["patent_name"].as_py() == "US1999"
    assert len(_extract_array(pa.array([], pa.string()), "")) == 0


def test_documents_reach_the_parser_a_few_at_a_time(spark, capsys):
    files = spark.createDataFrame([("a", patent()), ("b", None)], "source_file string, xml string")
    for table in (X.parse_patents(files), X.claim_dependencies(files)):
        table.explain()
        plan = capsys.readouterr().out
        assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
    assert [r["parsed"]["outcome"] for r in X.parse_patents(files).orderBy("source_file").collect()] == ["ok", "empty"]
