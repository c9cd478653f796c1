"""Validate XML payloads and query them with a subset of XPath.

Spark's built-in XML functions are unsuitable for harvested data: `xpath` ignores namespaces and
fails the job on one malformed value, and `from_xml` accepts text with two roots. These functions
use expat on Arrow batches instead. Payloads are untrusted, so external entities are never fetched.

In this package, *valid* XML is well-formed, declares its namespace prefixes and has no DOCTYPE.
It is not validated against a schema.
"""

import re
from collections.abc import Iterator, Mapping
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat

from pyspark.sql import Column
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from gleanery.errors import DefinitionError
from gleanery.functions.arrow import nondeterministic_batch_udf

STRING_ARRAY_TYPE = ArrayType(StringType())

_DOCUMENT_CHECK_SCHEMA = (
    StructType().add("is_document", "boolean").add("has_doctype", "boolean")
)
_PROLOG_WITH_DOCTYPE = re.compile(
    r"\N{BYTE ORDER MARK}?(?:\s|<\?(?:(?!\?>).)*\?>|<!--(?:(?!-->).)*-->)*<!DOCTYPE",
    re.DOTALL,
)
_NAME = r"(?:[^\W\d][\w.-]*:)?[^\W\d][\w.-]*"
_PREDICATE = rf"""\[(?:{_NAME}|@{_NAME}(?:!?=(?:'[^']*'|"[^"]*"))?)\]"""
# ElementTree counts positions among same-name siblings, so positional predicates must follow a name.
_STEP = rf"//?(?:\*|{_NAME}(?:\[(?:[1-9][0-9]*|last\(\))\])?)(?:{_PREDICATE})*"
_PATH_SUFFIX = rf"(?P<text>//?)text\(\)|/@(?P<attribute>{_NAME})"
_PATH = re.compile(rf"(?P<elements>(?:{_STEP})+)(?:{_PATH_SUFFIX})?")
_XML_NAMESPACE = "http://www.w3.org/XML/1998/namespace"


def has_doctype(text: str) -> bool:
    """Check whether a DOCTYPE precedes the root element, without parsing the document."""
    return _PROLOG_WITH_DOCTYPE.match(text) is not None


def try_parse_xml(
    text: str | None, builder: ElementTree.TreeBuilder | None = None
) -> Element | None:
    """Return the root element, or None if `text` is null, is malformed or has a DOCTYPE."""
    if text is None or has_doctype(text):
        return None
    try:
        return ElementTree.fromstring(text, ElementTree.XMLParser(target=builder))
    except ElementTree.ParseError:
        return None


def local_name(element: Element) -> str:
    """Return an element's tag without its namespace."""
    return element.tag.rpartition("}")[2]


def element_text(element: Element | None) -> str | None:
    """Return the text of an element and its descendants, or None if `element` is None."""
    if element is None:
        return None
    return "".join(element.itertext()) if len(element) else element.text or ""


def check_document(content: Column) -> Column:
    """Return a struct of `is_document` and `has_doctype`, or null if `content` is null.

    `is_document` is true for well-formed XML with a single root and all namespace prefixes
    declared. Unlike `try_parse_xml`, this check allows a DOCTYPE.
    """
    return nondeterministic_batch_udf(check_xml, _DOCUMENT_CHECK_SCHEMA)(content)


def check_xml(text: str | None) -> tuple[bool, bool | None] | None:
    """Scalar version of `check_document`. Does not build an element tree."""
    if text is None:
        return None
    try:
        expat.ParserCreate(namespace_separator="}").Parse(text, True)
    except expat.ExpatError:
        return False, None
    return True, has_doctype(text)


def select_paths(
    content: Column,
    paths: Mapping[str, str],
    namespaces: Mapping[str, str] | None = None,
) -> Column:
    """Return a struct with an array of matches per named path, or null for invalid XML.

    A path is a sequence of `/name` or `//name` steps, where `*` matches any name. Named steps
    accept a positional predicate, `[2]` or `[last()]`, and all steps accept `[child]`, `[@a]`,
    `[@a='x']` or `[@a!='x']`. A path may end in `/text()`, `//text()` or `/@attribute`; otherwise
    matching elements are serialised as XML. Any other XPath syntax raises `DefinitionError`.

    Matches are returned in document order. `namespaces` maps the prefixes used in the paths to
    URIs, independently of the payload's own prefixes. Each payload is parsed once for all paths.
    """
    selectors = [XmlPath(path, namespaces or {}) for path in paths.values()]

    def select_xml(text: str | None) -> tuple[list[str], ...] | None:
        document = parse_for_paths(text)
        return (
            None
            if document is None
            else tuple(path.matches(document) for path in selectors)
        )

    return_type = StructType([StructField(name, STRING_ARRAY_TYPE) for name in paths])
    return nondeterministic_batch_udf(select_xml, return_type)(content)


def parse_for_paths(text: str | None) -> Element | None:
    """Parse XML and wrap its root in a document node, returning None if it is invalid.

    Comments are preserved because they separate text nodes.
    """
    root = try_parse_xml(
        text, ElementTree.TreeBuilder(insert_comments=True, insert_pis=True)
    )
    if root is None:
        return None
    document = Element("document")
    document.append(root)
    return document


class XmlPath:
    """An ElementTree path extended with trailing XPath `text()` and `@attribute` steps."""

    def __init__(self, path: str, namespaces: Mapping[str, str]):
        match = _PATH.fullmatch(path)
        if match is None:
            raise DefinitionError(
                f"path {path!r} is not in the supported subset of XPath"
            )
        self.namespaces = {"xml": _XML_NAMESPACE, **namespaces}
        self.elements = "." + match["elements"]
        self.text_step = match["text"]
        # ElementTree returns results out of order if a non-final `//` step matches nested elements.
        self.may_nest = any(
            s.startswith("//") for s in re.findall(_STEP, match["elements"])[:-1]
        )
        prefix, _, self.attribute = (match["attribute"] or "").rpartition(":")
        try:
            if prefix:
                self.attribute = f"{{{self.namespaces[prefix]}}}{self.attribute}"
            self.matches(Element("document"))
        except (SyntaxError, KeyError, TypeError) as error:
            raise DefinitionError(f"cannot use path {path!r}: {error}") from None

    def matches(self, document: Element) -> list[str]:
        """Evaluate the path against a document returned by `parse_for_paths`."""
        matched_nodes = dict.fromkeys(document.iterfind(self.elements, self.namespaces))
        if self.may_nest:
            matched_nodes = [
                element for element in document.iter() if element in matched_nodes
            ]
        if self.attribute:
            return [
                e.get(self.attribute)
                for e in matched_nodes
                if self.attribute in e.attrib
            ]
        elements = [
            element for element in matched_nodes if isinstance(element.tag, str)
        ]
        if not self.text_step:
            return [_serialise_element(element) for element in elements]
        if self.text_step == "//":
            subtree_nodes = (node for element in elements for node in element.iter())
            elements = [node for node in subtree_nodes if isinstance(node.tag, str)]
        if any(len(element) for element in elements):
            return list(filter(None, _text_nodes(document, set(elements))))
        return [element.text for element in elements if element.text]


def _serialise_element(element: Element) -> str:
    copy_without_tail = Element(element.tag, element.attrib)
    copy_without_tail.text = element.text
    copy_without_tail.extend(element)
    return ElementTree.tostring(copy_without_tail, encoding="unicode")


def _text_nodes(document: Element, parents: set[Element]) -> Iterator[str | None]:
    """Yield the direct text nodes of `parents` in document order, even if parents are nested."""
    stack: list[Element | str | None] = [document]
    while stack:
        node = stack.pop()
        if not isinstance(node, Element):
            yield node
            continue
        if node in parents:
            yield node.text
        for child in reversed(node):
            stack += [child.tail, child] if node in parents else [child]
