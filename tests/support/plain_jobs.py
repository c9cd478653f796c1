"""Brute-force reference implementations giving expected rows for jobs SQL cannot express."""

import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from functools import cache
from itertools import groupby, product
from urllib.parse import quote, unquote, urljoin

from tests.support import plain
from tests.support.pages import DC_NAMESPACE
from tests.support.plain import (
    WHITESPACE,
    attribute,
    children,
    group_by,
    last,
    deduplicate,
    pick,
    text,
    values,
)

HEADER = ("repo", "metadataprefix", "identifier", "datestamp", "setspec", "status")
PLACE = ("response_id", "entry_no")
RECORD = (*PLACE, *HEADER, "content")
ITEM = ("repo", "identifier")
SIX = ("identifier", "content", "setspec", "datestamp", "metadataprefix", "status")
ELEMENTS = """title creator subject description publisher contributor date type format identifier
    source language relation coverage rights""".split()
LISTINGS = ("ListRecords", "ListIdentifiers")


def _entries(tables, **filters):
    pages = [
        page for page in plain.read_pages(tables) if filters.items() <= page.items()
    ]
    return [entry for page in pages for entry in page["entries"]]


def parse_responses(tables):
    return [pick(entry, *RECORD) for entry in _entries(tables)]


stream_responses = parse_responses


def classify_responses(tables):
    return [
        (p["response_id"], p["repo"], *p["verdict"]) for p in plain.read_pages(tables)
    ]


def normalize_datestamps(tables):
    for entry in _entries(tables):
        raw, datestamp = pick(entry, "raw", "datestamp")
        normalized = [None] * 4
        if datestamp:
            granularity = "second" if ":" in raw else "day"
            date_str = f"{datestamp:%Y-%m-%d}"
            time_str = f"{datestamp:%H:%M:%S}"
            normalized = (
                granularity,
                datestamp,
                f"{date_str}T{time_str}Z",
                f"{date_str} {time_str}",
            )
        yield *pick(entry, *PLACE), raw, *normalized


def set_week_titles(tables):
    for entry in _entries(tables, verb="ListRecords", metadataprefix="oai_dc"):
        datestamp = entry["datestamp"] or datetime.min
        in_week = datetime(2024, 1, 3) <= datestamp <= datetime(2024, 1, 10)
        if in_week and not entry["status"] and "lang:en" in (entry["setspec"] or []):
            yield *pick(entry, *PLACE, *ITEM, "datestamp"), _first_or_none(
                values(entry["root"], "title")
            )


def _complete_entries(tables, verb, **first_page_filters):
    complete_chains = [
        chain
        for chain in plain.chains(tables, verb)
        if chain.end_state == "complete"
        and first_page_filters.items() <= chain.first.items()
    ]
    return {
        pick(e, *PLACE): e for chain in complete_chains for e in chain.entries
    }.values()


def scan_records(tables):
    for entry in _complete_entries(tables, "ListRecords", metadataprefix="oai_dc"):
        datestamp = entry["datestamp"] or datetime.min
        in_period = datetime(2024, 1, 1) <= datestamp < datetime(2024, 5, 1)
        if in_period and plain.in_set_hierarchy(entry["setspec"], "type:book"):
            yield pick(entry, *RECORD)


def scan_headers(tables):
    return [
        pick(entry, *PLACE, *HEADER)
        for entry in _complete_entries(tables, "ListIdentifiers")
    ]


def scan_paged(tables):
    for chain in plain.chains(tables, *LISTINGS):
        first_response_id = chain.first["response_id"]
        offset = 0
        for page_no, page in enumerate(chain.pages, 1):
            page_size = len(page["entries"])
            yield first_response_id, page_no, page[
                "response_id"
            ], page_size, offset, page["token"]
            offset += page_size


def audit_chains(tables):
    for chain in plain.chains(tables, *LISTINGS):
        raw_size = attribute(
            last(chain.first["data"], "resumptionToken"), "completeListSize"
        )
        declared_size = (
            int(raw_size) if re.fullmatch("[0-9]{1,18}", raw_size or "") else None
        )
        yield (
            *pick(chain.first, "response_id", "repo", "call_id"),
            chain.end_state,
            len(chain.pages),
            len(chain.entries),
            declared_size,
            None if declared_size is None else declared_size - len(chain.entries),
            None if chain.end_state == "complete" else chain.first["request"],
        )


def limit_records(tables):
    for chain in plain.chains(tables, *LISTINGS):
        for position, e in enumerate(chain.entries[:15], 1):
            header = pick(e, "response_id", "identifier", "datestamp")
            yield chain.first["response_id"], position, *header


def _get_record_response(tables, repo, identifier, prefix):
    if None in (repo, identifier, prefix):
        return None
    request = f"verb=GetRecord&identifier={quote(identifier, safe='')}&metadataPrefix={prefix}"
    return plain.answers(tables).get((repo, None, request))


def get_record(tables):
    identifier = "oai:central.example:rec/0"
    for prefix in ("oai_dc", "MARC21-xml"):
        page = _get_record_response(tables, "central", identifier, prefix) or {
            "entries": []
        }
        yield from (
            pick(e, *RECORD) for e in page["entries"] if e["identifier"] == identifier
        )


def lookup_records(tables):
    for lookup in tables["lookups"]:
        page = _get_record_response(tables, *pick(lookup, *ITEM, "metadataprefix"))
        nulls = [None] * 4
        if page is None:
            yield lookup["lookup_id"], "not_fetched", None, *nulls
        elif page["entries"]:
            record = pick(
                page["entries"][0], "datestamp", "setspec", "status", "content"
            )
            yield lookup["lookup_id"], "found", page["response_id"], *record
        else:
            outcome = "not_found" if page["usable"] else "failed"
            yield lookup["lookup_id"], outcome, page["response_id"], *nulls


def plan_header_sync(tables):
    stored = {pick(row, *HEADER[:3]): row for row in tables["local_records"]}
    headers = _entries(tables, verb="ListIdentifiers")
    headers = [
        entry for entry in headers if None not in pick(entry, "identifier", "datestamp")
    ]
    for key, candidates in group_by(headers, *HEADER[:3]).items():
        remote = max(candidates, key=lambda e: pick(e, "datestamp", *PLACE))
        local = stored.get(key)
        if local and local["datestamp"] > remote["datestamp"]:
            action = "none"
        elif remote["status"]:
            action = "mark_deleted" if local and not local["status"] else "none"
        elif not local:
            action = "fetch_new"
        else:
            is_stale = local["status"] or local["datestamp"] < remote["datestamp"]
            action = "fetch_changed" if is_stale else "none"
        yield *key, remote["datestamp"], local and local["datestamp"], action


@cache
def _run_harvest_calls(tables):
    """Run each harvest call's windows sequentially and return the target tables and call log."""
    nodes_by_source = {
        source["source_name"]: {
            binding["node"] for binding in source["bindings"] or [] if binding
        }
        for source in tables["source_tables"]
    }
    chains_by_window = {}
    for chain in sorted(
        plain.chains(tables, *LISTINGS), key=lambda c: c.first["response_id"]
    ):
        params = dict(pair.split("=") for pair in chain.first["request"].split("&"))
        chains_by_window[
            chain.first["call_id"], params.get("from"), params.get("until")
        ] = chain
    targets, log = defaultdict(dict), []
    for call in sorted(tables["harvest_calls"], key=lambda row: row["call_id"]):
        call_id, source = pick(call, "call_id", "source_name")
        nodes, target = nodes_by_source.get(source, set()), targets[source]
        bounds = plain.call_bounds(call) if "datestamp" in nodes else []
        windows = list(zip(bounds, bounds[1:]))
        loaded = 0
        resume_from = None
        counts = Counter()
        for start, end in windows:
            chain = chains_by_window.get(
                (call_id, *(quote(f"{b:%Y-%m-%dT%H:%M:%SZ}") for b in (start, end)))
            )
            if chain is None or chain.end_state != "complete":
                resume_from = start
                break
            in_window = [
                entry
                for entry in chain.entries
                if start <= (entry["datestamp"] or end) < end
            ]
            batch = {
                (
                    entry["identifier"]
                    if "identifier" in nodes
                    else pick(entry, *PLACE)
                ): entry
                for entry in sorted(in_window, key=lambda entry: entry["datestamp"])
            }
            batch.pop(None, None)
            for key, entry in batch.items():
                counts[key in target] += 1
                projected = [
                    entry[node] if node in nodes else None for node in RECORD[3:]
                ]
                target[key] = source, call_id, *pick(entry, *PLACE), *projected
            loaded += 1
        log.append(
            (
                call_id,
                source,
                len(windows),
                loaded,
                resume_from,
                counts[False],
                counts[True],
            )
        )
    return targets, log


def harvest_table(tables):
    return [
        row
        for target in _run_harvest_calls(tables)[0].values()
        for row in target.values()
    ]


def harvest_call_log(tables):
    return _run_harvest_calls(tables)[1]


def harvest_gaps(tables):
    calls = {call["call_id"]: call for call in tables["harvest_calls"]}
    coverage = defaultdict(list)
    for call_id, source, _, loaded, *_ in harvest_call_log(tables):
        if loaded:
            bounds = plain.call_bounds(calls[call_id])
            coverage[source].append((bounds[0], bounds[loaded]))
    for source, intervals in coverage.items():
        covered_until = min(intervals)[0]
        for start, end in sorted(intervals):
            if start > covered_until:
                yield source, covered_until, start
            covered_until = max(covered_until, end)


def publish_source_tables(tables):
    harvested = {
        source for _, source, planned, *_ in harvest_call_log(tables) if planned
    }
    for source in tables["source_tables"]:
        name, bindings = source["source_name"], source["bindings"] or []
        columns = [
            (binding and binding["column_name"] or "").lower() for binding in bindings
        ]
        if name not in harvested or "" in columns or len(set(columns)) < len(columns):
            continue
        rows = [
            dict(zip(plain.NODES, row[4:]))
            for row in harvest_table(tables)
            if row[0] == name
        ]
        for position, binding in enumerate(bindings, 1):
            node = binding["node"]
            non_null = [repr(row[node]) for row in rows if row.get(node) is not None]
            distinct_count = None if node == "content" else len(set(non_null))
            yield name, position, binding["column_name"], len(rows), len(
                non_null
            ), distinct_count


def find_vanished_records(tables):
    listings = defaultdict(list)
    for chain in plain.chains(tables, *LISTINGS):
        params = dict(pair.split("=", 1) for pair in chain.first["request"].split("&"))
        bounds = [
            plain.datestamp(unquote(params.get(name, ""))) for name in ("from", "until")
        ]
        if chain.end_state == "complete" and "set" not in params and all(bounds):
            listings[pick(chain.first, *HEADER[:2])].append((*bounds, chain))
    entries = group_by(_entries(tables), *HEADER[:3])
    for row in (row for row in tables["local_records"] if not row["status"]):
        key, datestamp = pick(row, *HEADER[:3]), row["datestamp"]
        covering = {
            c.first["response_id"]: c
            for a, b, c in listings[key[:2]]
            if a <= datestamp < b
        }
        latest_id = max(covering, default=None)
        if latest_id is None:
            verdict = "unchecked"
        elif any(
            entry["identifier"] == key[2] for entry in covering[latest_id].entries
        ):
            verdict = "listed"
        else:
            has_newer = any(
                (entry["datestamp"] or datestamp) > datestamp for entry in entries[key]
            )
            verdict = "changed" if has_newer else "vanished"
        yield *key, datestamp, verdict, latest_id


def _parse_positive_int(option: str | None) -> int | None:
    return int(option) or None if re.fullmatch("[0-9]+", option or "") else None


def _is_http_url(url: str | None) -> bool:
    return (url or "").lower().startswith(("http://", "https://"))


def _get_successful_response(recorded: list[dict], endpoint: dict) -> dict | None:
    queues = group_by(
        sorted(deduplicate(recorded, "reply_id"), key=lambda row: row["reply_id"]),
        "url",
    )
    follow_redirects = (endpoint["request_redirect"] or "").lower() in ("true", "on")

    def replay_request(url: str, redirects: int) -> dict | None:
        reply = queues[url,].pop(0) if queues[url,] else {"http_status": None}
        if reply["http_status"] is None or reply["http_status"] >= 400:
            return None
        if not (follow_redirects and reply["http_status"] >= 300 and reply["location"]):
            return reply
        target = reply["location"]
        if "://" not in target:
            target = (
                url.partition(":")[0] + ":" + urljoin(url, target).partition(":")[2]
            )
        can_redirect = _is_http_url(target) and redirects != _parse_positive_int(
            endpoint["request_max_redirect"]
        )
        return replay_request(target, redirects + 1) if can_redirect else None

    max_attempts = min(
        len(recorded), 1 + (_parse_positive_int(endpoint["connect_retry"]) or 3)
    )
    return next(
        filter(None, (replay_request(endpoint["url"], 0) for _ in range(max_attempts))),
        None,
    )


def answer_sql_queries(tables):
    sources = {source["source_name"]: source for source in tables["source_tables"]}
    endpoints = {
        row["repo"]: row for row in tables["endpoints"] if _is_http_url(row["url"])
    }
    recorded = group_by(tables["recorded_replies"], "repo", "request")

    def fetch_pages(repo: str, request: str) -> list[dict]:
        verb = request.removeprefix("verb=").partition("&")[0]
        pages = []
        while reply := _get_successful_response(
            recorded[repo, request], endpoints[repo]
        ):
            page = plain.read_response(reply | {"verb": verb})
            if not page["usable"] or page["token"] in [seen["token"] for seen in pages]:
                break
            pages.append(page)
            if page["token"] is None:
                return pages
            request = f"verb={verb}&resumptionToken={quote(page['token'], safe='')}"
        return []

    for query in tables["scan_queries"]:
        source = sources.get(query["source_name"])
        request = (
            source
            and source["repo"] in endpoints
            and plain.first_request(query, source)
        )
        identifier, sets, start, end = pick(
            query, "identifier", "set_list", "lower_bound", "upper_bound"
        )
        for page_no, page in enumerate(
            fetch_pages(source["repo"], request) if request else [], 1
        ):
            prefix = plain.coalesce(query["metadataprefix"], source["metadataprefix"])
            for entry in page["entries"]:
                entry, datestamp = (
                    entry | {"metadataprefix": prefix},
                    entry["datestamp"],
                )
                if (
                    (identifier is None or identifier == entry["identifier"])
                    and (start is None or (datestamp and start <= datestamp))
                    and (end is None or (datestamp and datestamp <= end))
                    and (sets is None or set(sets) & set(entry["setspec"] or []))
                ):
                    nodes = plain.bound_nodes(source)
                    projected = (
                        entry[node] if node in nodes else None for node in plain.NODES
                    )
                    yield query["query_id"], page_no, entry["entry_no"], *projected


def _get_discovery_data(tables, verb) -> dict:
    pages = plain.answers(tables, "discovery_responses").values()
    return {
        p["repo"]: p["data"]
        for p in pages
        if p["request"] == f"verb={verb}" and p["usable"]
    }


def _get_sets_by_repo(tables) -> dict:
    return {
        chain.first["repo"]: [
            s for page in chain.pages for s in children(page["data"], "set")
        ]
        for chain in plain.chains(tables, "ListSets")
        if chain.end_state == "complete"
    }


def identify(tables):
    def extract_text(node) -> str:
        if plain.is_text(node):
            return (
                ""
                if children(node.parentNode) and not node.data.strip(WHITESPACE)
                else node.data
            )
        return "".join(map(extract_text, node.childNodes))

    for repo, data in _get_discovery_data(tables, "Identify").items():
        for position, element in enumerate(children(data), 1):
            yield repo, position, element.localName, extract_text(element)


def list_sets(tables):
    for repo, sets in _get_sets_by_repo(tables).items():
        for position, entry in enumerate(sets, 1):
            yield repo, position, text(last(entry, "setSpec")), text(
                last(entry, "setName")
            )


def list_metadata_formats(tables):
    names = ("metadataPrefix", "schema", "metadataNamespace")
    for repo, data in _get_discovery_data(tables, "ListMetadataFormats").items():
        for position, entry in enumerate(children(data, "metadataFormat"), 1):
            yield repo, position, *(text(last(entry, name)) for name in names)


def discovery_udtf(tables):
    known_repos = {row["repo"] for row in tables["endpoints"]}
    jobs_by_kind = {
        "identity": identify,
        "set": list_sets,
        "format": list_metadata_formats,
    }
    for kind, job in jobs_by_kind.items():
        yield from (
            (row[0], kind, *row[2:4]) for row in job(tables) if row[0] in known_repos
        )


def audit_repository_claims(tables):
    feed = group_by(deduplicate(tables["record_feed"], "feed_id"), "repo")
    for repo, data in _get_discovery_data(tables, "Identify").items():
        earliest = plain.datestamp(text(last(data, "earliestDatestamp")))
        granularity, deletion_policy = (
            (declared := text(last(data, name))) and declared.strip(WHITESPACE)
            for name in ("granularity", "deletedRecord")
        )
        datestamps = [row["datestamp"] for row in feed[(repo,)] if row["datestamp"]]
        yield (
            *(repo, earliest, granularity, deletion_policy, len(feed[(repo,)])),
            sum(ts < (earliest or ts) for ts in datestamps),
            sum(
                granularity == "YYYY-MM-DD" and ts.time() != time.min
                for ts in datestamps
            ),
            sum(deletion_policy == "no" and row["status"] for row in feed[(repo,)]),
        )


def _get_repos_with_format(tables, prefix) -> set:
    return {row[0] for row in list_metadata_formats(tables) if row[2] == prefix}


def import_repository(tables):
    repos = _get_repos_with_format(tables, "oai_dc")
    for entry in _entries(tables, verb="ListRecords", metadataprefix="oai_dc"):
        if entry["repo"] in repos:
            yield entry["repo"] + "_repository", *pick(entry, *PLACE, *SIX)


def _build_set_tables(tables, prefix, only=None) -> dict:
    repos = _get_repos_with_format(tables, prefix)
    declared = {(row[0], row[2]) for row in list_sets(tables) if row[2] is not None}
    feed = group_by(
        deduplicate(tables["record_feed"], "feed_id"), "repo", "metadataprefix"
    )
    return {
        (repo, name): [
            row
            for row in feed[repo, prefix]
            if plain.in_set_hierarchy(row["setspec"], name)
        ]
        for repo, name in (product(repos, only) if only else declared)
        if repo in repos
    }


def _count_records_per_set(set_tables: dict) -> list[tuple]:
    return [
        (*key, len(rows), sum(r["status"] for r in rows))
        for key, rows in set_tables.items()
    ]


def import_sets(tables):
    for key, rows in _build_set_tables(tables, "oai_dc").items():
        yield from ((*key, *pick(row, "feed_id", *SIX)) for row in rows)


def import_sets_limit_to(tables):
    return _count_records_per_set(
        _build_set_tables(tables, "oai_dc", ["type:book", "open_access", "no_such_set"])
    )


def import_sets_except(tables):
    counts = _count_records_per_set(_build_set_tables(tables, "MARC21-xml"))
    return [row for row in counts if row[1] not in ("type", "type:book", "open_access")]


def scan_scoped(tables):
    feed = group_by(
        deduplicate(tables["record_feed"], "feed_id"), "repo", "metadataprefix"
    )
    for source, kind in product(tables["source_tables"], ("default", "override")):
        setspec, from_date, until_date = pick(
            source, "setspec", "from_date", "until_date"
        )
        from_date = "2024-02-01" if kind == "override" else from_date
        start = plain.datestamp(from_date)
        end = plain.datestamp(until_date)
        if end and ":" not in until_date:
            end = datetime.combine(end, time.max)
        for row in feed[pick(source, "repo", "metadataprefix")]:
            datestamp = row["datestamp"]
            if (
                (setspec is None or plain.in_set_hierarchy(row["setspec"], setspec))
                and (from_date is None or (start and datestamp and start <= datestamp))
                and (until_date is None or (end and datestamp and datestamp <= end))
            ):
                yield source["source_name"], kind, *pick(
                    row, "feed_id", "identifier", "datestamp"
                )


def validate_xml(tables):
    for row in tables["record_feed"]:
        parsed = plain.document(row["content"])
        is_well_formed = None if row["content"] is None else parsed is not None
        yield row["feed_id"], is_well_formed, parsed and parsed.doctype is not None


def count_records(tables):
    feed = tables["record_feed"]
    yield (
        len(feed),
        sum(not row["status"] for row in feed),
        sum(row["status"] for row in feed),
        sum(not row["setspec"] for row in feed),
        sum(row["identifier"] is None for row in feed),
        sum(row["datestamp"] is None for row in feed),
        sum(plain.document(row["content"]) is not None for row in feed),
    )


def extract_xpath(tables):
    def find_texts(node, name) -> list[str]:
        matches = []
        for is_text, siblings in groupby(node.childNodes, plain.is_text):
            if not is_text:
                matches += [
                    match for child in siblings for match in find_texts(child, name)
                ]
            elif (node.namespaceURI, node.localName) == (DC_NAMESPACE, name):
                matches.append("".join(text_node.data for text_node in siblings))
        return matches

    for row in group_by(tables["record_feed"], "metadataprefix")[("oai_dc",)]:
        if root := plain.parse_xml_root(row["content"]):
            first_values = _first_or_none(find_texts(root, "title")), _first_or_none(
                find_texts(root, "date")
            )
            yield row["feed_id"], *first_values, find_texts(root, "subject")
        else:
            yield row["feed_id"], None, None, None


def _parse_payloads(tables, prefix):
    rows = group_by(deduplicate(tables["record_feed"], "feed_id"), "metadataprefix")[
        (prefix,)
    ]
    return [
        (row, root) for row in rows if (root := plain.parse_xml_root(row["content"]))
    ]


def flatten_dublin_core(tables):
    for row, root in _parse_payloads(tables, "oai_dc"):
        yield *pick(row, "feed_id", *ITEM), *(values(root, name) for name in ELEMENTS)


def flatten_marc(tables):
    for row, root in _parse_payloads(tables, "MARC21-xml"):
        fields = [
            f for f in children(root) if f.localName in ("controlfield", "datafield")
        ]
        for field_no, field in enumerate(fields, 1):
            attrs = [attribute(field, name) for name in ("tag", "ind1", "ind2")]
            if field.localName == "controlfield":
                yield row["feed_id"], field_no, 0, attrs[0], None, None, None, text(
                    field
                )
                continue
            for position, subfield in enumerate(children(field, "subfield"), 1):
                yield row["feed_id"], field_no, position, *attrs, attribute(
                    subfield, "code"
                ), text(subfield)


def _first_or_none(items):
    return items[0] if items else None


def _extract_year(value):
    match = re.search("[0-9]{4}", value or "")
    return match and int(match[0])


def _ascii_lower(value):
    return value and value.encode().lower().decode()


def _extract_subfields(root):
    return [
        (
            attribute(field, "tag") or "",
            attribute(subfield, "code") or "",
            text(subfield).strip(WHITESPACE),
        )
        for field in children(root, "datafield")
        for subfield in children(field, "subfield")
    ]


def build_union_catalog(tables):
    dc_elements = ("title", "creator", "subject", "publisher", "language", "date")
    marc_specs = ("245a", "100a 700a", "650a", "260b 264b", "041a", "260c 264c")
    items = {}
    for row in plain.current(tables):
        items[pick(row, *ITEM)] = row, [
            values(row["root"], name) for name in dc_elements
        ]
    for row in plain.current(tables, "MARC21-xml"):
        subfields = _extract_subfields(row["root"])
        fields = [
            [v for tag, code, v in subfields if v and tag + code in s.split()]
            for s in marc_specs
        ]
        items[pick(row, *ITEM)] = row, fields
    for row, (title, creators, subjects, publisher, language, date) in items.values():
        metadata = (
            _first_or_none(title),
            creators,
            subjects,
            _first_or_none(publisher),
            _first_or_none(language),
        )
        yield *pick(
            row, *ITEM, "metadataprefix", "datestamp"
        ), *metadata, _extract_year(_first_or_none(date))


def dublin_core_completeness(tables):
    for ((repo,), rows), name in product(
        group_by(plain.current(tables), "repo").items(), ELEMENTS
    ):
        value_counts = [len(values(row["root"], name)) for row in rows]
        populated = sum(count > 0 for count in value_counts)
        yield repo, name, len(rows), populated, sum(value_counts), populated / len(rows)


def marc_field_usage(tables):
    usage = defaultdict(list)
    for row in plain.current(tables, "MARC21-xml"):
        for key, counts in Counter(
            subfield[:2] for subfield in _extract_subfields(row["root"])
        ).items():
            usage[key].append((row["repo"], counts))
    for key, records in usage.items():
        repos, counts = zip(*records)
        yield *key, sum(counts), len(counts), len(set(repos)), max(counts)


def catalog_facets(tables):
    counts = Counter()
    for row in plain.current(tables):
        dc_type, language, date = (
            _first_or_none(values(row["root"], n)) for n in ("type", "language", "date")
        )
        facets = (
            _ascii_lower(dc_type),
            _ascii_lower(language),
            _extract_year(date) and _extract_year(date) // 10 * 10,
        )
        for grouping_id in range(8):
            counts[
                grouping_id,
                *(
                    None if grouping_id & bit else f
                    for bit, f in zip((4, 2, 1), facets)
                ),
            ] += 1
    return [(*key, count) for key, count in counts.items()]


def search_catalog(tables):
    def has_all_terms(root, *names):
        joined = _ascii_lower(
            "\n".join(value for name in names for value in values(root, name))
        )
        return "atlas" in joined and "river" in joined

    for row in plain.current(tables):
        if has_all_terms(root := row["root"], "title", "subject", "description"):
            title = _first_or_none(values(root, "title"))
            yield *pick(row, *ITEM, "datestamp"), title, has_all_terms(root, "title")


def _get_normalized_subjects(row) -> set:
    return {
        unicodedata.normalize("NFC", value.lower())
        for value in values(row["root"], "subject")
    }


def top_subjects_per_set(tables):
    counts = defaultdict(Counter)
    for row in plain.current(tables):
        for name in set(row["setspec"] or []) - {None}:
            counts[row["repo"], name].update(_get_normalized_subjects(row))
    for key, subjects in counts.items():
        ranked = sorted(subjects.items(), key=lambda item: (-item[1], item[0].encode()))
        yield from ((*key, rank, *item) for rank, item in enumerate(ranked[:5], 1))


def frequent_subjects(tables):
    rows = plain.current(tables)
    counts = Counter(
        subject for row in rows for subject in _get_normalized_subjects(row)
    )
    return [
        (subject, n, len(rows)) for subject, n in counts.items() if 200 * n >= len(rows)
    ]


def set_hierarchy_counts(tables):
    direct, total = Counter(), Counter()
    for *_, row in plain.record_versions(tables, "oai_dc"):
        sets = set() if row["status"] else set(row["setspec"] or []) - {None}
        ancestors = {
            name[:i] for name in sets for i, char in enumerate(name) if char == ":"
        }
        direct.update((row["repo"], name) for name in sets)
        total.update((row["repo"], name) for name in sets | ancestors)
    declared = {(row[0], row[2]) for row in list_sets(tables) if row[2] is not None}
    sets_by_repo = _get_sets_by_repo(tables)
    for key in declared | set(total):
        yield *key, direct[key], total[key], (
            key in declared if key[0] in sets_by_repo else None
        )


def dublin_core_changes(tables):
    for versions in map(plain.sound_and_live, plain.record_versions(tables, "oai_dc")):
        for (previous, current), name in product(zip(versions, versions[1:]), ELEMENTS):
            old = values(previous["root"], name)
            new = values(current["root"], name)
            if old != new:
                yield *pick(current, *ITEM, "datestamp"), name, old, new


def link_same_works(tables):
    keys_by_item, items_by_key = {}, defaultdict(set)
    for row in plain.current(tables):
        normalized = {
            _ascii_lower(value).replace("-", "")
            for value in values(row["root"], "identifier")
        }
        match_keys = {k for k in normalized if k.startswith(("urn:isbn:", "doi:"))} - {
            "urn:isbn:",
            "doi:",
        }
        keys_by_item[pick(row, *ITEM)] = match_keys
        for key in match_keys:
            items_by_key[key].add(pick(row, *ITEM))
    while keys_by_item:
        component, frontier = set(), {next(iter(keys_by_item))}
        while frontier:
            component.add(item := frontier.pop())
            for key in keys_by_item.pop(item):
                frontier |= items_by_key.pop(key, set()) - component
        representative = min(component)
        yield from ((*item, *representative, len(component)) for item in component)


def resolve_part_of(tables):
    for (repo,), rows in group_by(plain.current(tables), "repo").items():
        relations = {row["identifier"]: values(row["root"], "relation") for row in rows}
        parents = {
            item: _first_or_none(
                [ref for ref in refs if ref in relations and ref != item]
            )
            for item, refs in relations.items()
        }
        for item in parents:
            root, path = item, set()
            while parents[root] is not None and root not in path:
                path.add(root)
                root = parents[root]
            yield repo, item, parents[item], *(
                (None, None) if root in path else (root, len(path))
            )


def split_heavy_windows(tables):
    def split_window(start, end, datestamps):
        in_window = [ts for ts in datestamps if ts and start <= ts < end]
        seconds = (end - start).total_seconds()
        if len(in_window) <= 25 or seconds <= 1:
            return [(start, end, len(in_window), len(in_window) > 25)]
        midpoint = start + timedelta(seconds=seconds // 2)
        return split_window(start, midpoint, in_window) + split_window(
            midpoint, end, in_window
        )

    for key, rows in group_by(
        deduplicate(tables["record_feed"], "feed_id"), "repo"
    ).items():
        windows = split_window(
            datetime(2024, 1, 1), datetime(2024, 5, 1), [r["datestamp"] for r in rows]
        )
        yield from ((*key, *window) for window in windows)
