"""Parse an OAI-PMH response page into its errors, entries and resumption token.

This module only extracts page contents. Page classification and pagination are done on
DataFrames, in `gleanery.operators.pages` and `gleanery.operators.chains`.
"""

import codecs
import re
from typing import NamedTuple
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat
from xml.sax.saxutils import quoteattr

from pyspark.sql import Column
from pyspark.sql.types import ArrayType, StructType

from gleanery.functions.arrow import nondeterministic_batch_udf
from gleanery.functions.text import XML_WHITESPACE
from gleanery.functions.xml import (
    STRING_ARRAY_TYPE,
    has_doctype,
    local_name,
    try_parse_xml,
    element_text,
)
from gleanery.schema import IDENTIFY, LIST_FORMATS, LIST_IDENTIFIERS, LIST_SETS

_ERROR = StructType().add("code", "string").add("message", "string")
_RECORD_ENTRY = (
    StructType()
    .add("identifier", "string")
    .add("raw_datestamp", "string")
    .add("setspec", STRING_ARRAY_TYPE)
    .add("status", "boolean")
    .add("content", "string")
)
_DISCOVERY_ENTRY = (
    StructType()
    .add("name", "string")
    .add("detail", "string")
    .add("namespace", "string")
)

_DECLARED_ENCODING = re.compile(rb"<\?xml\s[^>]*?encoding\s*=\s*[\"']([\w.-]+)")
_UTF16_STARTS = {
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
    b"<\x00": "utf-16-le",
    b"\x00<": "utf-16-be",
}
# Tag of the synthetic node holding a payload's raw XML. Not a legal XML name, so it cannot collide.
_PAYLOAD = "#payload"
_START_TAG = re.compile(rb"""(<[^\s/>]+)(?:[^>"']++|"[^"]*"|'[^']*')*>""")


class Page(NamedTuple):
    """A parsed response page. `list_size` is the token's raw `completeListSize` attribute."""

    errors: list[tuple[str | None, str]]
    token: str | None
    list_size: str | None
    entries: list[tuple]


def parse_record_page(body: Column, verb: Column, with_content: bool = True) -> Column:
    """Parse records or headers into a `Page` struct, or null if `body` is invalid XML."""

    def read_record_page(body: bytes | None, verb: str) -> Page | None:
        return read_page(body, verb, with_content)

    return nondeterministic_batch_udf(read_record_page, _page_schema(_RECORD_ENTRY))(
        body, verb
    )


def parse_discovery_page(body: Column, verb: Column) -> Column:
    """Parse Identify fields, sets or formats into a `Page` struct, or null for invalid XML."""
    return nondeterministic_batch_udf(read_page, _page_schema(_DISCOVERY_ENTRY))(
        body, verb
    )


def _page_schema(entry_schema: StructType) -> StructType:
    return (
        StructType()
        .add("errors", ArrayType(_ERROR))
        .add("token", "string")
        .add("list_size", "string")
        .add("entries", ArrayType(entry_schema))
    )


def read_page(body: bytes | None, verb: str, with_content: bool = False) -> Page | None:
    """Parse the response to a `verb` request, returning None if it is invalid XML."""
    if body is None:
        return None
    try:
        text = _decode_body(body)
        root = (
            _parse_with_payloads(text)
            if with_content
            else _parse_without_payloads(text)
        )
    except (UnicodeError, LookupError):
        return None
    if root is None:
        return None
    errors = [
        (error.get("code"), element_text(error)) for error in root.findall("error")
    ]
    verb_element = _last(root, verb)
    token = _last(verb_element, "resumptionToken")
    entries = _entries(verb_element, verb)
    return Page(
        errors, element_text(token) or None, token.get("completeListSize"), entries
    )


def _decode_body(body: bytes) -> str:
    if body[:2] in _UTF16_STARTS:
        return body.decode(_UTF16_STARTS[body[:2]])
    body = body.removeprefix(codecs.BOM_UTF8)
    encoding_match = _DECLARED_ENCODING.match(body)
    return body.decode(encoding_match[1].decode() if encoding_match else "utf-8")


def _parse_without_payloads(text: str) -> Element | None:
    """Parse a page and strip tag namespaces. Payloads are syntax-checked but not traversed."""
    root = try_parse_xml(text)
    queue = [] if root is None else [(root, None)]
    for element, parent_name in queue:
        element.tag = local_name(element)
        if (parent_name, element.tag) != ("record", "metadata"):
            queue += [(child, element.tag) for child in element]
    return root


def _parse_with_payloads(text: str) -> Element | None:
    try:
        return None if has_doctype(text) else _EnvelopeBuilder(text.encode()).build()
    except expat.ExpatError:
        return None


def _last(parent: Element, name: str) -> Element:
    """Return the last child with tag `name`, or an empty element if there is none."""
    children = parent.findall(name)
    return children[-1] if children else Element(name)


def _last_child_text(parent: Element, name: str) -> str | None:
    children = parent.findall(name)
    return element_text(children[-1]) if children else None


def _entries(verb_element: Element, verb: str) -> list[tuple]:
    if verb == IDENTIFY:
        return [
            (field.tag, _text_without_indentation(field), None)
            for field in verb_element
        ]
    if verb == LIST_SETS:
        return [
            (_last_child_text(s, "setSpec"), _last_child_text(s, "setName"), None)
            for s in verb_element.findall("set")
        ]
    if verb == LIST_FORMATS:
        names = ("metadataPrefix", "schema", "metadataNamespace")
        return [
            tuple(_last_child_text(f, name) for name in names)
            for f in verb_element.findall("metadataFormat")
        ]
    if verb == LIST_IDENTIFIERS:
        return [
            _parse_record(header, None) for header in verb_element.findall("header")
        ]
    return [
        _parse_record(
            _last(record, "header"), _last(record, "metadata").findtext(_PAYLOAD)
        )
        for record in verb_element.findall("record")
    ]


def _parse_record(header: Element, content: str | None) -> tuple:
    sets = [element_text(element) for element in header.findall("setSpec")]
    is_deleted = header.get("status") == "deleted"
    return (
        _last_child_text(header, "identifier"),
        _last_child_text(header, "datestamp"),
        sets or None,
        is_deleted,
        content,
    )


def _text_without_indentation(field: Element) -> str:
    """Strip the indentation around nested elements of `field` in place and return its text."""
    for element in field.iter():
        if len(element) and not (element.text or "").strip(XML_WHITESPACE):
            element.text = None
        if not (element.tail or "").strip(XML_WHITESPACE):
            element.tail = None
    return element_text(field)


class _EnvelopeBuilder:
    """Builds a page's element tree using local names, keeping each payload as raw XML.

    Slicing a payload from the source is faster than building and serialising its subtree. It also
    preserves namespace prefixes, which attribute values such as `xsi:type="ext:ISBN"` depend on.
    """

    def __init__(self, source: bytes):
        self.source = source
        self.tree = TreeBuilder()
        self.path: list[str] = []
        self.scopes: list[dict] = [{}]
        self.declared: dict[str | None, str | None] = {}
        self.payload_start = self.payload_depth = 0
        self.parser = expat.ParserCreate("utf-8", "}")
        self.parser.buffer_text = True

    def build(self) -> Element:
        self._listen(self._start, self._end, self.tree.data, self.declared.__setitem__)
        try:
            self.parser.Parse(self.source, True)
        finally:
            # The handlers form a parser/builder reference cycle that would keep the page in memory.
            del self.parser
        return self.tree.close()

    def _listen(self, start, end, text=None, namespace=None) -> None:
        self.parser.StartElementHandler = start
        self.parser.EndElementHandler = end
        self.parser.CharacterDataHandler = text
        self.parser.StartNamespaceDeclHandler = namespace

    def _start(self, name: str, attributes: dict[str, str]) -> None:
        if self.path[2:] == ["record", "metadata"]:
            self.payload_start, self.payload_depth = self.parser.CurrentByteIndex, 1
            self._listen(self._start_in_payload, self._end_in_payload)
            return
        self.scopes.append(
            self.scopes[-1] | self.declared if self.declared else self.scopes[-1]
        )
        self.declared.clear()
        self.path.append(name.rpartition("}")[2])
        self.tree.start(self.path[-1], attributes)

    def _end(self, _name: str) -> None:
        self.scopes.pop()
        self.tree.end(self.path.pop())

    def _start_in_payload(self, _name: str, _attributes: dict[str, str]) -> None:
        self.payload_depth += 1

    def _end_in_payload(self, _name: str) -> None:
        self.payload_depth -= 1
        if self.payload_depth:
            return
        self.tree.start(_PAYLOAD, {}).text = self._payload()
        self.tree.end(_PAYLOAD)
        self.declared.clear()
        self._listen(self._start, self._end, self.tree.data, self.declared.__setitem__)

    def _payload(self) -> str:
        """Return the XML of the payload just parsed, declaring inherited namespaces on its root."""
        tag = _START_TAG.match(self.source, self.payload_start)
        is_self_closing = tag[0].endswith(b"/>")
        end = (
            tag.end()
            if is_self_closing
            else self.source.index(b">", self.parser.CurrentByteIndex) + 1
        )
        inherited_xmlns = "".join(
            (
                f" xmlns:{prefix}={quoteattr(uri)}"
                if prefix
                else f" xmlns={quoteattr(uri)}"
            )
            for prefix, uri in self.scopes[-1].items()
            if uri and prefix not in self.declared
        )
        return (
            tag[1].decode() + inherited_xmlns + self.source[tag.end(1) : end].decode()
        )
