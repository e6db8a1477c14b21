"""Reading archive and patent files from a folder, against splitting the same text in a table."""

import os

from claimweave.plans import archives as AP
from claimweave.sources import archives as A
from claimweave.sources import files as FS

DECL = A.XML_DECLARATION


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def test_folder_split_equals_table_split(spark, scratch):
    folder = f"{scratch}/in"
    texts = {"a.xml": "lead" + "".join(DECL + f"<r>{i}\r\n</r>" for i in range(300)),
             "b.xml": DECL + DECL + " ",
             "marked.xml": "\ufeff" + DECL + "<r>1</r>" + DECL,
             "marked-text.xml": "\ufefflead" + DECL + "<r>1</r>",
             "notes.txt": DECL + "<r/>"}
    for name, text in texts.items():
        write(folder, name, text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        from_files = sorted(tuple(r) for r in A.read_archive_records(spark, f"{folder}/*").collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    table = spark.createDataFrame([(n, None, t) for n, t in texts.items()],
                                  "file_name string, modified_at timestamp, content string")
    from_table = sorted(tuple(r) for r in A.split_records(table).collect())
    assert from_files == from_table
    assert len([r for r in from_files if r[0] == "a.xml"]) == 301


def test_split_archive_folder_stores_named_records_once(spark, scratch):
    folder = f"{scratch}/in"
    write(folder, "a.xml", DECL + "<a/>" + DECL + "<b/>")
    write(folder, "skip", DECL + "<c/>")
    for _ in range(2):
        AP.split_archive_folder(spark, f"{folder}/*", f"{scratch}/records")
    got = sorted((r["record_name"], r["xml"]) for r in A.read_records(spark, f"{scratch}/records").collect())
    assert got == [("a.xml0.xml", "<a/>"), ("a.xml1.xml", "<b/>")]


def test_patent_folder_and_listing(spark, scratch):
    folder = f"{scratch}/patents"
    write(folder, "p1.xml", "<patent><country>US</country></patent>\n")
    write(folder, "empty.xml", "")
    write(folder, "xml", "<x/>")
    rows = {os.path.basename(r["source_file"]): r["xml"] for r in FS.read_patent_folder(spark, f"{folder}/*").collect()}
    # The glob picks the files; only the zero-length one is skipped.
    assert sorted(rows) == ["p1.xml", "xml"]
    assert rows["p1.xml"].endswith("</patent>\n")
    listed = sorted(r["source_file"] for r in FS.list_files(spark, folder).collect())
    # Spark's file sources skip zero-length files, so the listing does too.
    assert listed == ["p1.xml"]


def test_folder_pipelines(spark, scratch):
    from claimweave.plans import embeddings as EP
    from claimweave.plans import patents as PP

    folder = f"{scratch}/patents"
    words = ["pump", "valve", "seal", "ring", "gear", "shaft"]
    # Made-up patent files: twelve with claims over a few words, one broken.
    for i in range(12):
        claims = " ".join(words[(i + j) % 6] for j in range(8))
        write(folder, f"p{i:02d}.xml", f"<patent><country>US</country><doc-number>{i:04d}</doc-number>"
                                       f"<claims><claim>A {claims}.</claim></claims></patent>")
    write(folder, "broken.xml", "<patent><country>US")
    files = FS.read_patent_folder(spark, f"{folder}/*")
    weights = PP.tfidf_of_files(files)
    assert weights.select("source_file").distinct().count() == 12
    assert weights.filter("term = 'a'").count() == 0  # a stop word
    vectors = EP.embeddings_of_files(files, f"{scratch}/models")
    assert set(words) <= {r["word"] for r in vectors.collect()}
    import glob
    path = glob.glob(f"{scratch}/models/w2v_*")[0]
    near = EP.synonyms_from_model(spark, path, "pump", 3).collect()
    assert len(near) == 3 and all(r["word"] != "pump" for r in near)
