"""Archive splitting: naming, empty pieces, and splitting as the inverse of joining."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from claimweave.sources import archives as A

DECL = A.XML_DECLARATION


def split(spark, rows):
    df = spark.createDataFrame(rows, "file_name string, modified_at timestamp, content string")
    return sorted(tuple(r) for r in A.split_archives(df).collect())


def test_names_keep_the_extension_and_whitespace_pieces_stay(spark):
    content = "preamble" + DECL + "<a/>" + DECL + DECL + " \n" + DECL
    got = split(spark, [("a.xml", None, content)])
    assert got == [("a.xml", 0, "a.xml0.xml", "preamble"), ("a.xml", 1, "a.xml1.xml", "<a/>"),
                   ("a.xml", 2, "a.xml2.xml", " \n")]


def test_name_pattern_is_unanchored_and_case_sensitive(spark):
    rows = [(n, None, DECL + "<a/>") for n in ("a.xml.bak", "axml", "xml", "A.XML", "b.xml")]
    assert sorted({r[0] for r in split(spark, rows)}) == ["a.xml.bak", "axml", "b.xml"]


def test_other_declarations_do_not_split(spark):
    other = "<?xml version='1.0' encoding='UTF-8'?>"
    got = split(spark, [("a.xml", None, DECL + "<a/>" + other + "<b/>")])
    assert [r[3] for r in got] == ["<a/>" + other + "<b/>"]


def test_statistics_count_pieces(spark):
    df = spark.createDataFrame([("a.xml", None, "x" + DECL + DECL + " "), ("e.xml", None, "")],
                               "file_name string, modified_at timestamp, content string")
    stats = {r["source_file"]: r.asDict() for r in A.split_statistics(df).collect()}
    assert stats["a.xml"]["n_records"] == 2
    assert stats["a.xml"]["has_preamble"] is True
    assert stats["e.xml"]["n_records"] == 0


pieces = st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), min_size=1, max_size=20)
                  .filter(lambda p: DECL not in p and not p.endswith("<?xml")), max_size=6)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pieces)
def test_splitting_undoes_joining(spark, records):
    content = "".join(DECL + r for r in records)
    got = split(spark, [("f.xml", None, content)])
    assert [r[3] for r in sorted(got, key=lambda r: r[1])] == [r for r in records if r]


def test_storing_other_archives_keeps_earlier_records(spark, scratch):
    def store(name, *records):
        df = spark.createDataFrame([(name, None, "".join(DECL + r for r in records))],
                                   "file_name string, modified_at timestamp, content string")
        A.write_records(A.split_archives(df), f"{scratch}/records")

    store("a.xml", *(f"<a>{i}</a>" for i in range(100)))
    store("b.xml", "<b/>")
    store("a.xml", *(f"<a>{i}</a>" for i in range(100)))
    names = [r["record_name"] for r in A.read_records(spark, f"{scratch}/records").collect()]
    assert len(names) == len(set(names)) == 101
