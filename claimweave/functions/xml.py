"""Patent XML extraction: one parse per document.

Spark's built-in ``xpath`` functions fail the whole job on malformed input and
lose text inside mixed content, and ``from_xml`` needs fixed paths, so the
parse is one Python UDF around the standard library's expat-based
``xml.etree.ElementTree``.  Documents reach it a hundred at a time, so what a
worker holds does not grow with the table.  It returns a struct holding everything
the extraction operators need, so each document is parsed exactly once:

* ``outcome``: ``empty``, ``not_xml``, ``no_name``, ``no_claims`` or ``ok``
  (the first that applies);
* ``patent_name``: text of the first ``country`` element followed by the text
  of the first ``doc-number`` element, null when that fails;
* ``name_error``: why the name failed, null otherwise;
* ``patent_claims``: all text inside every ``claim`` element in document order,
  joined with the separator; ``''`` without claims, null when unparseable;
* ``n_claims``: number of ``claim`` elements, null when unparseable;
* ``parse_error``: the parser's message, null when the document parses.

Untrusted input: DTDs are never fetched (a missing one is ignored) and a
document that declares or uses an external entity is rejected.  Names match
without namespaces, so a default namespace hides every element.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimweave.functions.text import WHITESPACE

EXTRACTION_TYPE = T.StructType([
    T.StructField("outcome", T.StringType()),
    T.StructField("patent_name", T.StringType()),
    T.StructField("name_error", T.StringType()),
    T.StructField("patent_claims", T.StringType()),
    T.StructField("n_claims", T.IntegerType()),
    T.StructField("parse_error", T.StringType()),
])

EXTRACTION_ARROW = pa.struct([(f.name, pa.int32() if f.name == "n_claims" else pa.string()) for f in EXTRACTION_TYPE.fields])
# Documents of a batch that are Python objects at once.
DOCUMENTS_AT_ONCE = 100

NAME_TAGS = ("country", "doc-number")
CLAIM_TAG = "claim"
CLAIM_NUMBER = re.compile("[0-9]+")
CLAIM_MENTION = re.compile(r"(?<!\w)[Cc][Ll][Aa][Ii][Mm]\s+([0-9]+)")
LINK_TYPE = T.ArrayType(T.StructType([
    T.StructField(name, T.IntegerType()) for name in ("claim_number", "depends_on", "root_claim", "depth")]))


class ExternalEntityError(ValueError):
    """Raised for a document that declares an external entity."""


def _reject_external(name, is_parameter, value, base, system_id, public_id, notation):
    if system_id is not None or public_id is not None:
        raise ExternalEntityError(f"external entity {name!r} declared")


def parse_document(xml: str) -> ET.Element:
    """Parse one document; raises on malformed XML or external entities.

    Documents that contain an entity declaration get a first pass through
    expat that rejects external ones; ElementTree never resolves them, and it
    reports the use of an undeclared entity as a parse error.  The text is
    decoded already, so an encoding that its declaration names does not matter.
    """
    if "<!ENTITY" in xml:
        checker = expat.ParserCreate()
        checker.EntityDeclHandler = _reject_external
        try:
            checker.Parse(xml, True)
        except expat.ExpatError as exc:
            raise ET.ParseError(str(exc)) from None
    parser = ET.XMLParser()
    parser.feed(xml)
    return parser.close()


def _first_text(root: ET.Element, tag: str) -> str | None:
    for element in root.iter(tag):
        return element.text or ""
    return None


def extract_one(xml: str | None, separator: str = "") -> tuple:
    """Extraction result of one document as a tuple in ``EXTRACTION_TYPE`` order."""
    if xml is None or xml.strip(WHITESPACE) == "":
        return ("empty", None, "empty document", None, None, "empty document")
    try:
        root = parse_document(xml)
    except (ET.ParseError, ExternalEntityError) as exc:
        return ("not_xml", None, "not xml", None, None, str(exc))
    country = _first_text(root, NAME_TAGS[0])
    number = _first_text(root, NAME_TAGS[1])
    name, name_error = None, None
    if country is None or number is None:
        missing = [t for t, v in zip(NAME_TAGS, (country, number)) if v is None]
        name_error = "missing " + " and ".join(missing)
    elif country == "" or number == "":
        empty = [t for t, v in zip(NAME_TAGS, (country, number)) if v == ""]
        name_error = "empty " + " and ".join(empty)
    else:
        name = country + number
    claims = ["".join(element.itertext()) for element in root.iter(CLAIM_TAG)]
    if name_error is not None:
        outcome = "no_name"
    elif not claims:
        outcome = "no_claims"
    else:
        outcome = "ok"
    return (outcome, name, name_error, separator.join(claims), len(claims), None)


def claim_links(xml: str | None) -> list[tuple[int, int | None, int, int]] | None:
    """``(number, depends_on, root, depth)`` of each numbered claim, lowest number first.

    A claim depends on the first lower-numbered claim of the document that its
    text mentions.  Of claims with the same number the first counts.  Null for
    a document that does not parse.
    """
    if xml is None or xml.strip(WHITESPACE) == "":
        return None
    try:
        root = parse_document(xml)
    except (ET.ParseError, ExternalEntityError):
        return None
    texts: dict[int, str] = {}
    for element in root.iter(CLAIM_TAG):
        number = element.get("num", "")
        if CLAIM_NUMBER.fullmatch(number):
            texts.setdefault(int(number), "".join(element.itertext()))
    links: dict[int, tuple[int, int | None, int, int]] = {}
    for number in sorted(texts):
        mentioned = (int(m) for m in CLAIM_MENTION.findall(texts[number]))
        # Lower numbers are settled already, so a chain takes one step however long it is.
        earlier = next((m for m in mentioned if m in links), None)
        links[number] = (number, None, number, 0) if earlier is None else (
            number, earlier, links[earlier][2], links[earlier][3] + 1)
    return list(links.values())


# :func:`claim_links` of a column of documents.
linked_claims = F.udf(claim_links, LINK_TYPE, useArrow=False)


def _extract_array(xml: pa.Array, separator: str) -> pa.Array:
    """:func:`extract_one` of a batch, a few documents at a time: only their texts leave Arrow's buffers."""
    pieces = [pa.array([extract_one(x, separator) for x in xml.slice(at, DOCUMENTS_AT_ONCE).to_pylist()], EXTRACTION_ARROW)
              for at in range(0, len(xml), DOCUMENTS_AT_ONCE)]
    return pa.concat_arrays(pieces) if pieces else pa.array([], EXTRACTION_ARROW)


def _make_udf(separator: str):
    # Not an Arrow function: a batch would hold thousands of whole documents and their claims at once.
    def extract(xml: str | None) -> tuple:
        return extract_one(xml, separator)

    # Non-deterministic so that Catalyst never duplicates the parse when several
    # fields of the struct are used, or a filter refers to it.
    return F.udf(extract, EXTRACTION_TYPE, useArrow=False).asNondeterministic()


_UDFS: dict[str, object] = {}


def extract_patent(xml: Column | str, separator: str = "") -> Column:
    """Struct column of ``EXTRACTION_TYPE`` for an XML string column."""
    if separator not in _UDFS:
        _UDFS[separator] = _make_udf(separator)
    return _UDFS[separator](F.col(xml) if isinstance(xml, str) else xml)


def tolerant_error(parsed: Column) -> Column:
    """Error text of a tolerant extraction: null when name and claims succeed."""
    return F.coalesce(parsed["parse_error"], parsed["name_error"])
