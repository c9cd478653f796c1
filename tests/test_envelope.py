import codecs

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.functions.envelope import read_page
from tests.support import pages, plain

XML_TEXT = st.text(
    st.characters(min_codepoint=32, exclude_categories=["Cs", "Cn"]), max_size=12
)
WITH_AND_WITHOUT_CONTENT = pytest.mark.parametrize("with_content", [True, False])


@settings(deadline=None, database=None)
@given(
    headers=st.lists(
        st.tuples(XML_TEXT, XML_TEXT, st.lists(XML_TEXT, min_size=1), st.booleans())
    ),
    token=XML_TEXT,
    encoding=st.sampled_from(
        ["UTF-8", "ISO-8859-1", "UTF-16", "windows-1252", "GB18030"]
    ),
)
def test_page_round_trips(headers, token, encoding):
    records = [
        pages.record(*header, payload=pages.dc(title=header[0])) for header in headers
    ]
    page = read_page(
        pages.page("ListRecords", records, token, encoding=encoding),
        "ListRecords",
        True,
    )
    assert page.token == (token or None)
    assert [entry[:4] for entry in page.entries] == headers
    assert [plain.text(plain.parse_xml_root(e[4])) for e in page.entries] == [
        h[0] for h in headers
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    position=st.integers(0, 400), noise=st.binary(max_size=3), length=st.integers(0, 5)
)
def test_full_and_header_parsers_agree_on_corrupt_pages_without_raising(
    position, noise, length
):
    body = pages.page(
        "ListRecords", [pages.record("a", "b", payload=pages.dc(title="é"))], "t"
    )
    corrupted = body[:position] + noise + body[position + length :]
    full, headers_only = (
        read_page(corrupted, "ListRecords", content) for content in (True, False)
    )
    assert (
        full and full._replace(entries=[(*e[:4], None) for e in full.entries])
    ) == headers_only


def test_payload_preserves_prefixes_and_inherits_in_scope_namespaces():
    payload = '<m:a xmlns:own="urn:own" m:type="ext:ISBN"><!-- </m:a> --><b/></m:a>'
    record = f'<record xmlns:m="urn:inner"><metadata>{payload}</metadata></record>'
    outer_namespaces = (
        'xmlns:m="urn:outer" xmlns:ext="urn:a&amp;b" xmlns:own="urn:unused"'
    )
    body = pages.page(
        "GetRecord",
        [record, pages.record("x", "y", payload="<m:c/>")],
        attributes=outer_namespaces,
    )
    first, second = (
        plain.parse_xml_root(e[4]) for e in read_page(body, "GetRecord", True).entries
    )
    assert (first.tagName, first.namespaceURI, second.namespaceURI) == (
        "m:a",
        "urn:inner",
        "urn:outer",
    )
    assert (first.getAttribute("xmlns:ext"), first.getAttribute("xmlns:own")) == (
        "urn:a&b",
        "urn:own",
    )
    assert plain.last(first, "b").namespaceURI == pages.OAI_NAMESPACE


@WITH_AND_WITHOUT_CONTENT
def test_parses_page_with_bom_and_deeply_nested_payload(with_content):
    nested_record = pages.record(
        "a", "2024-01-01", payload="<a>" * 5000 + "</a>" * 5000
    )
    body = codecs.BOM_UTF8 + pages.page("ListRecords", [nested_record])
    assert len(read_page(body, "ListRecords", with_content).entries) == 1


@WITH_AND_WITHOUT_CONTENT
@pytest.mark.parametrize(
    "body",
    [
        b"<!DOCTYPE OAI-PMH><OAI-PMH/>",
        b'<?xml version="1.0" encoding="hex"?><OAI-PMH/>',
        b'<?xml version="1.0" encoding="UTF-16"?><OAI-PMH/>',
        b'<?xml version="1.0" encoding="utf-7"?><a>+2AA-</a>',
        pages.page("ListRecords", [pages.record("a", "b", payload="<undeclared:a/>")]),
    ],
)
def test_returns_none_for_invalid_pages(body, with_content):
    assert read_page(body, "ListRecords", with_content) is None


def test_identify_entries_preserve_text_of_nested_record_elements():
    entry = "<description><record><metadata><a>sample</a></metadata> record</record></description>"
    page = read_page(pages.page("Identify", [entry]), "Identify")
    assert page.entries == [("description", "sample record", None)]
