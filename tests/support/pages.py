"""Builders for small synthetic metadata payloads and OAI-PMH response pages."""

from xml.sax.saxutils import escape, quoteattr

OAI_NAMESPACE = "http://ns.example/OAI/2.0/"
DC_NAMESPACE = "http://ns.example/dc/elements/1.1/"


def element(name: str, text: str | None) -> str:
    return "" if text is None else f"<{name}>{escape(text)}</{name}>"


def dc(markup: str = "", **elements: str | list[str]) -> str:
    children = "".join(
        element(f"dc:{name}", value)
        for name, values in elements.items()
        for value in ([values] if isinstance(values, str) else values)
    )
    return f'<o:dc xmlns:o="{OAI_NAMESPACE}oai_dc/" xmlns:dc="{DC_NAMESPACE}">{markup}{children}</o:dc>'


def datafield(tag: str, *subfields: tuple[str, str]) -> str:
    children = "".join(
        f'<subfield code="{code}">{escape(text)}</subfield>' for code, text in subfields
    )
    return f'<datafield tag="{tag}" ind1=" " ind2="0">{children}</datafield>'


def marc(*fields: str) -> str:
    leader = "<leader>00000nam  22</leader>"
    return f'<record xmlns="http://ns.example/MARC21/slim">{leader}{"".join(fields)}</record>'


def header(identifier, datestamp, sets=(), deleted=False) -> str:
    status = ' status="deleted"' if deleted else ""
    values = element("identifier", identifier) + element("datestamp", datestamp)
    return f"<header{status}>{values}{''.join(element('setSpec', name) for name in sets)}</header>"


def record(identifier, datestamp, sets=(), deleted=False, payload=None) -> str:
    metadata = "" if payload is None else f"<metadata>{payload}</metadata>"
    return f"<record>{header(identifier, datestamp, sets, deleted)}{metadata}</record>"


def envelope(markup: str, attributes: str = "", encoding: str = "UTF-8") -> bytes:
    declaration = f'<?xml version="1.0" encoding="{encoding}"?>\n'
    text = (
        f'{declaration}<OAI-PMH xmlns="{OAI_NAMESPACE}" {attributes}>{markup}</OAI-PMH>'
    )
    return text.encode(encoding, "xmlcharrefreplace")


def page(verb: str, entries=(), token=None, size=None, **envelope_options) -> bytes:
    size = "" if size is None else f" completeListSize={quoteattr(size)}"
    token = (
        ""
        if token is None
        else f"<resumptionToken{size}>{escape(token)}</resumptionToken>"
    )
    return envelope(f"<{verb}>{''.join(entries)}{token}</{verb}>", **envelope_options)


def error_page(code: str | None, message: str = "") -> bytes:
    attribute = "" if code is None else f' code="{code}"'
    return envelope(f"<error{attribute}>{escape(message)}</error>")
