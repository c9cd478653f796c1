"""Naive DOM-based reference implementation of the OAI-PMH rules, independent of the library."""

import calendar
import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cache
from urllib.parse import quote
from xml.dom import minidom
from xml.parsers.expat import ExpatError

WHITESPACE = " \t\r\n"
NODES = ("metadataprefix", "identifier", "datestamp", "setspec", "status", "content")
EMPTY_RESULT_CODES = ("noRecordsMatch", "idDoesNotExist")


def group_by(rows, *columns) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[pick(row, *columns)].append(row)
    return groups


def pick(row: dict, *columns) -> tuple:
    return tuple(row[name] for name in columns)


def deduplicate(rows, name: str) -> list[dict]:
    return list({row[name]: row for row in rows}.values())


@cache
def document(source):
    try:
        return None if source is None else minidom.parseString(source)
    except (ExpatError, LookupError):
        return None


def parse_xml_root(source):
    parsed = document(source)
    return parsed.documentElement if parsed and not parsed.doctype else None


def children(node, name: str | None = None) -> list:
    elements = (
        [c for c in node.childNodes if c.nodeType == c.ELEMENT_NODE] if node else []
    )
    return [child for child in elements if name in (None, child.localName)]


def last(node, name: str):
    return next(reversed(children(node, name)), None)


def attribute(node, name: str) -> str | None:
    return node.getAttribute(name) if node and node.hasAttribute(name) else None


def is_text(node) -> bool:
    return node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)


def text(node) -> str | None:
    if node is None:
        return None
    return (
        node.data
        if is_text(node)
        else "".join(text(child) for child in node.childNodes)
    )


def shape(node):
    """Return a canonical form of the element that is independent of its serialization."""
    if node is None:
        return None
    attributes = [
        (attr.namespaceURI or "", attr.localName, attr.value)
        for attr in node.attributes.values()
        if not attr.name.startswith("xmlns")
    ]
    parts = [""]
    for child in node.childNodes:
        if is_text(child):
            parts[-1] += child.data
        elif child.nodeType == child.ELEMENT_NODE:
            parts += [shape(child), ""]
    return node.namespaceURI, node.localName, sorted(attributes), parts


def values(root, name: str) -> list[str]:
    return [
        value
        for child in children(root, name)
        if (value := text(child).strip(WHITESPACE))
    ]


def datestamp(raw: str | None) -> datetime | None:
    time_pattern = r"[T ](\d\d):(\d\d):(\d\d)(?:\.(\d{1,6}))?(?:Z|[-+]\d\d:\d\d)?"
    pattern = rf"(\d\d\d\d)-(\d\d)-(\d\d)(?:{time_pattern})?"
    match = re.fullmatch(pattern, (raw or "").strip(WHITESPACE), re.ASCII)
    if match is None:
        return None
    *components, fraction = match.groups("0")
    try:
        return datetime(*map(int, components), int(fraction.ljust(6, "0")))
    except ValueError:
        return None


def in_set_hierarchy(sets, name: str) -> bool:
    return any(
        s is not None and (s == name or s.startswith(name + ":")) for s in sets or []
    )


def call_bounds(call: dict) -> list[datetime]:
    step_count, unit, bound = pick(call, "step_count", "step_unit", "start_date")
    if bound is None or (step_count or 0) < 1 or unit not in ("hour", "day", "month"):
        return []
    bounds = []
    while bound <= (call["end_date"] or call["called_at"]):
        bounds.append(bound)
        if unit == "month":
            years, month = divmod(bound.month - 1 + step_count, 12)
            days = calendar.monthrange(bound.year + years, month + 1)[1]
            bound = bound.replace(bound.year + years, month + 1, min(bound.day, days))
        else:
            bound += timedelta(**{unit + "s": step_count})
    return bounds


def bound_nodes(source: dict) -> set[str]:
    return {binding["node"] for binding in source["bindings"] or [] if binding} & set(
        NODES
    )


def coalesce(*values):
    return next((value for value in values if value is not None), None)


def first_request(query: dict, source: dict) -> str | None:
    prefix = coalesce(query["metadataprefix"], source["metadataprefix"])
    sets = query["set_list"]
    if not bound_nodes(source):
        return None
    if query["identifier"] is not None:
        return f"verb=GetRecord&identifier={quote(query['identifier'], '')}&metadataPrefix={prefix}"
    start, end = (
        ts and f"{ts:%Y-%m-%dT%H:%M:%SZ}"
        for ts in pick(query, "lower_bound", "upper_bound")
    )
    params = {
        "verb": (
            "ListRecords" if "content" in bound_nodes(source) else "ListIdentifiers"
        ),
        "set": source["setspec"] if not sets else sets[0] if len(sets) == 1 else None,
        "from": coalesce(start, source["from_date"]),
        "until": coalesce(end, source["until_date"]),
        "metadataPrefix": prefix,
    }
    return "&".join(f"{k}={quote(v, '')}" for k, v in params.items() if v is not None)


def read_response(response: dict) -> dict:
    """Return the response with its classification, data element, resumption token and entries."""
    status = response["http_status"]
    root = parse_xml_root(response["body"])
    errors = [
        (attribute(error, "code"), text(error)) for error in children(root, "error")
    ]
    failures = [error for error in errors if error[0] not in EMPTY_RESULT_CODES]
    if status is None:
        verdict = "transport_error", None, None
    elif status >= 400:
        verdict = "http_error", None, None
    elif root is None:
        verdict = "bad_xml", None, None
    elif failures:
        verdict = "protocol_error", *failures[0]
    else:
        verdict = ("empty", *errors[0]) if errors else ("ok", None, None)
    usable = verdict[0] in ("ok", "empty")
    data = last(root, response["verb"]) if usable else None
    if response["verb"] == "ListIdentifiers":
        records = [(header, None) for header in children(data, "header")]
    else:
        records = [
            (last(r, "header"), last(r, "metadata")) for r in children(data, "record")
        ]
    entries = [
        response
        | {
            "entry_no": entry_no,
            "identifier": text(last(header, "identifier")),
            "raw": text(last(header, "datestamp")),
            "datestamp": datestamp(text(last(header, "datestamp"))),
            "setspec": [text(spec) for spec in children(header, "setSpec")] or None,
            "status": attribute(header, "status") == "deleted",
            "root": next(iter(children(metadata)), None),
            "content": shape(next(iter(children(metadata)), None)),
        }
        for entry_no, (header, metadata) in enumerate(records, 1)
    ]
    token = text(last(data, "resumptionToken")) or None
    parsed = {
        "verdict": verdict,
        "usable": usable,
        "data": data,
        "token": token,
        "entries": entries,
    }
    return {"call_id": None} | response | parsed


@dataclass
class Chain:
    first: dict
    pages: list[dict]
    end_state: str

    @property
    def entries(self) -> list[dict]:
        return [entry for page in self.pages for entry in page["entries"]]


@cache
def read_pages(tables, name: str = "responses") -> list[dict]:
    return [
        read_response(response) for response in deduplicate(tables[name], "response_id")
    ]


@cache
def answers(tables, name: str = "responses") -> dict[tuple, dict]:
    attempts = group_by(read_pages(tables, name), "repo", "call_id", "request")
    return {
        key: max(rows, key=lambda row: row["response_id"])
        for key, rows in attempts.items()
    }


@cache
def chains(tables, *verbs: str) -> list[Chain]:
    responses = answers(
        tables, "discovery_responses" if "ListSets" in verbs else "responses"
    )

    def follow_tokens(first_page: dict) -> Chain:
        visited, page = [], first_page
        while page["usable"]:
            visited.append(page)
            if page["token"] is None:
                return Chain(first_page, visited, "complete")
            request = (
                f"verb={page['verb']}&resumptionToken={quote(page['token'], safe='')}"
            )
            page = responses.get((page["repo"], page["call_id"], request))
            if page is None:
                return Chain(first_page, visited, "missing_page")
            if any(page is seen for seen in visited):
                return Chain(first_page, visited, "token_loop")
        return Chain(first_page, visited, "failed_page")

    first_pages = [
        page for page in responses.values() if "resumptionToken" not in page["request"]
    ]
    return [follow_tokens(page) for page in first_pages if page["verb"] in verbs]


def record_versions(tables, metadataprefix: str) -> list[list[dict]]:
    """Return each record's versions, deduplicated by datestamp and sorted oldest first."""
    rows = [
        row
        for row in tables["record_feed"]
        if row["metadataprefix"] == metadataprefix
        and None not in pick(row, "identifier", "datestamp")
    ]
    rows.sort(key=lambda row: pick(row, "datestamp", "feed_id"))
    return [
        deduplicate(versions, "datestamp")
        for versions in group_by(rows, "repo", "identifier").values()
    ]


def sound_and_live(rows) -> list[dict]:
    parsed = [
        row | {"root": parse_xml_root(row["content"])}
        for row in rows
        if not row["status"]
    ]
    return [row for row in parsed if row["root"]]


@cache
def current(tables, metadataprefix: str = "oai_dc") -> list[dict]:
    return sound_and_live(
        versions[-1] for versions in record_versions(tables, metadataprefix)
    )
