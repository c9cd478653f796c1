"""Parse Dublin Core and MARC payloads into nested columns.

Elements are matched by local name because repositories use namespaces inconsistently. Each
function returns null for invalid XML and extracts only the requested fields, to minimise data
transfer from Python workers to the JVM.
"""

import unicodedata
from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql.types import ArrayType, StructField, StructType

from gleanery.functions.arrow import nondeterministic_batch_udf
from gleanery.functions.text import XML_WHITESPACE
from gleanery.functions.xml import (
    STRING_ARRAY_TYPE,
    local_name,
    try_parse_xml,
    element_text,
)

# The Dublin Core Metadata Element Set, version 1.1.
DUBLIN_CORE_ELEMENTS = (
    "title",
    "creator",
    "subject",
    "description",
    "publisher",
    "contributor",
    "date",
    "type",
    "format",
    "identifier",
    "source",
    "language",
    "relation",
    "coverage",
    "rights",
)

_MARC_SUBFIELD = StructType().add("code", "string").add("value", "string")
_MARC_FIELD = (
    StructType()
    .add("is_control", "boolean")
    .add("tag", "string")
    .add("ind1", "string")
    .add("ind2", "string")
    .add("subfields", ArrayType(_MARC_SUBFIELD))
)


def _extract_dublin_core_values(
    text: str | None, elements: Sequence[str]
) -> dict[str, list[str]] | None:
    root = try_parse_xml(text)
    if root is None:
        return None
    values = {name: [] for name in elements}
    for child in root:
        element_values = values.get(local_name(child))
        if element_values is not None and (
            value := element_text(child).strip(XML_WHITESPACE)
        ):
            element_values.append(value)
    return values


def parse_dublin_core(
    content: Column, elements: Sequence[str] = DUBLIN_CORE_ELEMENTS
) -> Column:
    """Return a struct with an array of trimmed, non-empty values per element, in document order."""

    def read_dublin_core(text: str | None) -> dict[str, list[str]] | None:
        return _extract_dublin_core_values(text, elements)

    return_type = StructType(
        [StructField(name, STRING_ARRAY_TYPE) for name in elements]
    )
    return nondeterministic_batch_udf(read_dublin_core, return_type)(content)


def extract_subject_headings(content: Column) -> Column:
    """Return a payload's distinct subjects, lowercased and NFC-normalised to merge variants."""

    def read_subjects(text: str | None) -> list[str] | None:
        values = _extract_dublin_core_values(text, ["subject"])
        if values is None:
            return None
        return sorted(
            {unicodedata.normalize("NFC", value.lower()) for value in values["subject"]}
        )

    return nondeterministic_batch_udf(read_subjects, STRING_ARRAY_TYPE)(content)


def parse_marc_fields(content: Column, tags: Collection[str] | None = None) -> Column:
    """Return MARC control and data fields in document order, optionally filtered by `tags`.

    A control field's value is stored as a single subfield with a null code. Values are not trimmed,
    because character positions and spaces are significant in MARC.
    """

    def read_marc(text: str | None) -> list[tuple] | None:
        root = try_parse_xml(text)
        if root is None:
            return None
        fields = []
        for field in root:
            tag = field.get("tag")
            if tags is not None and tag not in tags:
                continue
            field_type = local_name(field)
            if field_type == "controlfield":
                fields.append((True, tag, None, None, [(None, element_text(field))]))
            elif field_type == "datafield":
                subfields = [
                    (s.get("code"), element_text(s))
                    for s in field
                    if local_name(s) == "subfield"
                ]
                fields.append(
                    (False, tag, field.get("ind1"), field.get("ind2"), subfields)
                )
        return fields

    return nondeterministic_batch_udf(read_marc, ArrayType(_MARC_FIELD))(content)
