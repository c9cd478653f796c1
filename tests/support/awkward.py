"""Generate small working tables with a high proportion of edge cases.

All data is synthetic, and much of it is deliberately malformed. Values are drawn from small pools
so that keys, datestamps and tokens collide frequently.
"""

import random
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import pages
from tests.support.plain import call_bounds, first_request

REPOS = ["central", "central", "central", "north", "North", "o'dd repo"]
FORMATS = ["oai_dc", "oai_dc", "oai_dc", "MARC21-xml", "MARC21-xml", "mods", "OAI_DC"]
HOT_IDENTIFIER = "oai:central.example:rec/0"
BASE_URL = "https://a.example/x/oai"
IDENTIFIERS = [HOT_IDENTIFIER] * 6 + [f"rec/{n}" for n in range(24)]
IDENTIFIERS += [None, "", " rec/1", "REC/1", "a&v=2", "a&v=x", "ｘ", "𝔵", "a b+~*é"]
SETS = [
    "type:book",
    "type:book",
    "open_access",
    "lang:en",
    "lang:en",
    "lang:de",
    "type:book:rare",
]
SETS += [
    "type:bookish",
    "Type:Book",
    "type",
    "type:map",
    "topic:sea",
    "topic:land",
    "",
    ":a",
    "a::b/'",
]
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 1, 3),
    datetime(2024, 1, 31, 12),
    datetime(2024, 2, 1),
    *[datetime(2024, 2, 15, 3)] * 4,
    datetime(2024, 2, 15, 3, 0, 0, 1),
    datetime(2024, 2, 29, 23, 59, 59, 700000),
    datetime(2024, 3, 1),
    datetime(2024, 3, 31, 1, 30),
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 4, 1),
    datetime(2024, 4, 30, 23, 59, 59, 999999),
    datetime(2024, 5, 1),
    datetime(2099, 1, 1),
]
DATESTAMP_TEXTS = [
    None,
    "",
    "unknown",
    "2024-02-30",
    "2024-01-03",
    "2024-1-3",
    "2024-01-03Z",
]
DATESTAMP_TEXTS += [
    "2024-01-10T00:00:00Z",
    "2024-01-10T00:00:00.001Z",
    "\n 2024-01-05 10:00:00 ",
]
DATESTAMP_TEXTS += [
    "2024-03-31T02:30:00.999999+05:00",
    "2024-01-04T24:00:00Z",
    "2024-01-04T10:00Z",
]
DATESTAMP_TEXTS += [
    "2024-04-30T23:59:59.5",
    "2024-01-04T10:00:00.1234567Z",
    "0000-01-01",
    "٢٠٢٤-01-01",
]
TOKENS = ["t1", "t2", "a=1&b 2", "+~*é", " "]
RETRY_AFTERS = [
    None,
    "7",
    "007",
    "1" * 10,
    "-1",
    "7\n",
    "soon",
    "Mon, 01 Apr 2024 00:00:01 GMT",
]
RETRY_AFTERS += ["Sun, 31 Mar 2024 02:30:00 GMT", "Fri, 30 Feb 2024 00:00:00 GMT"]
NODES = {
    "identifier": "text",
    "content": "xml",
    "setspec": "text[]",
    "datestamp": "timestamp",
    "metadataprefix": "varchar",
    "status": "boolean",
}
EDGE_CASE_MARKUP = [
    "<dc:title/><dc:title> </dc:title>",
    "<dc:title>At<i>las</i> of a<!-- x --> <![CDATA[<River>]]>&#233;</dc:title>",
    '<x:title xmlns:x="urn:other">Atlas elsewhere</x:title>',
    "<wrap><dc:subject>deep<dc:subject>deeper</dc:subject>end</dc:subject></wrap>",
    '<dc:description a="river">\tat&#108;as<?skip this?></dc:description>',
    "<dc:rights><![CDATA[<!DOCTYPE a>]]></dc:rights>",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "no markup",
    "<a>",
    "<a/><a/>",
    "<a/>x",
    "<a>&</a>",
    "<a>&nbsp;</a>",
]
MALFORMED_PAYLOADS += [
    "<p:a/>",
    ' <?xml version="1.0"?><a/>',
    '<!-- c --><!DOCTYPE a SYSTEM "a.dtd"><a/>',
]
MALFORMED_BODIES = [
    None,
    b"",
    b"<html><p>moved</html>",
    pages.page("ListRecords")[:-5],
    b"<OAI-PMH>\xe9</OAI-PMH>",
    b'<?xml version="1.0" encoding="no-such"?><OAI-PMH/>',
    b'<!DOCTYPE a [<!ENTITY e SYSTEM "file:///absent">]><OAI-PMH>&e;</OAI-PMH>',
    pages.error_page(None),
    pages.error_page("badResumptionToken", " gone & lost "),
    pages.envelope(
        '<error code="noRecordsMatch">a</error><error code="badArgument">b</error>'
    ),
]

_TIMESTAMP_TYPE = pa.timestamp("us")
_STRING_LIST_TYPE = pa.list_(pa.string())
_TYPES = {
    **dict.fromkeys(["step_count", "elapsed_ms", "http_status", "copies"], pa.int32()),
    **dict.fromkeys(["setspec", "set_list"], _STRING_LIST_TYPE),
    **dict.fromkeys(
        ["datestamp", "fetched_at", "start_date", "end_date", "called_at"],
        _TIMESTAMP_TYPE,
    ),
}


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    for name, rows in _TableGenerator(seed).tables().items():
        types = _TYPES | {"setspec": pa.string()} if name == "source_tables" else _TYPES
        columns = {
            key: pa.array([row[key] for row in rows], types.get(key)) for key in rows[0]
        }
        pq.write_table(
            pa.table(columns), output_dir / f"{name}.parquet", row_group_size=100
        )


class _TableGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        self.response_ids = count(1)
        sources = [self.source(i) for i in range(14)]
        calls = [self.call(i) for i in range(1, 41)] + self.extreme_calls()
        lookups = [self.lookup(i) for i in range(60)]
        responses = [row for call in calls[:40] for row in self.call_pages(call)]
        responses += self.tangled_pages("ListRecords") + self.tangled_pages(
            "ListIdentifiers"
        )
        responses += [
            row for lookup in lookups[:40] for row in self.single_page(lookup)
        ]
        records_by_key = {
            tuple(row.values())[:3]: row for row in (self.stored() for _ in range(70))
        }
        tables = {
            "record_feed": self.with_copies([self.delivery(i) for i in range(700)]),
            "local_records": list(records_by_key.values()),
            "responses": self.with_copies(responses),
            "discovery_responses": list(self.discovery()),
            "endpoints": list(self.endpoints()),
            "source_tables": sources,
            "harvest_calls": calls,
            "scan_queries": [self.query(i) for i in range(80)],
            "lookups": lookups,
            "holdings": [self.holding(i) for i in range(80)],
            "subscriptions": self.with_copies(
                [self.subscription(i) for i in range(50)]
            ),
        }
        return self.with_recorded_replies(tables)

    def with_recorded_replies(self, tables: dict) -> dict:
        """Add reachable repositories, queries against them, and their recorded HTTP responses."""
        options = [("On", "2", "1"), ("true", None, "9" * 30), (None, "1", None)]
        for i, (follow_redirects, max_redirects, retries) in enumerate(options):
            overrides = {"repo": f"web{i}", "url": BASE_URL, "connect_retry": retries}
            redirect_options = {
                "request_redirect": follow_redirects,
                "request_max_redirect": max_redirects,
            }
            tables["endpoints"].append(
                tables["endpoints"][0] | overrides | redirect_options
            )
        for i in range(20, 26):
            tables["source_tables"].append(self.source(i) | {"repo": f"web{i % 3}"})
        for i in range(100, 220):
            sets = self.maybe(self.choices(SETS[:5], k=self.randint(1, 2)), 0.3)
            overrides = {"source_name": f"s{20 + i % 6}", "set_list": sets}
            tables["scan_queries"].append(self.query(i) | overrides)
        sources = {source["source_name"]: source for source in tables["source_tables"]}
        identifiers_by_request = {
            (source["repo"], request): query["identifier"]
            for query in tables["scan_queries"]
            if (source := sources.get(query["source_name"]))
            if (request := first_request(query, source))
        }
        replies = [
            row
            for key, identifier in identifiers_by_request.items()
            for row in self.replies(*key, identifier)
        ]
        for repo, status in (("web0", 308), ("web1", 302), ("web2", 301)):
            redirect = {
                "repo": repo,
                "url": BASE_URL,
                "http_status": status,
                "location": "/new",
            }
            replies.append(
                replies[-1] | redirect | {"reply_id": next(self.response_ids)}
            )
        return tables | {"recorded_replies": self.with_copies(replies)}

    def replies(self, repo: str, initial_request: str, identifier: str | None):
        verb = initial_request.removeprefix("verb=").partition("&")[0]

        def make_entry() -> str:
            if identifier and self.random() < 0.7:
                return pages.record(
                    identifier, "2024-02-15", ["type:book"], payload=pages.dc()
                )
            return self.entry(verb, "oai_dc", TIMESTAMPS)

        redirect_chains = [
            [("../b", "https://a.example/b")],
            [("HTTP://c.example", "HTTP://c.example"), ("d?e", "HTTP://c.example/d?e")],
            [("oai", BASE_URL)] * 3,
            [("ftp://a.example/", "ftp://a.example/")],
            [("", BASE_URL)],
        ]
        page_sizes = self.choice([[0], [3], [9], [4, 0, 5]])
        for row in self.chain(
            {"repo": repo, "verb": verb},
            initial_request,
            make_entry,
            page_sizes,
            odds=0.85,
        ):
            del row["response_id"], row["verb"]
            reply = row | {"url": BASE_URL, "location": self.maybe("/no", 0.02)}
            reply["retry_after"] = self.choice(RETRY_AFTERS)
            for location, url in self.maybe(self.choice(redirect_chains), 0.25) or []:
                redirect = {"http_status": 301, "location": location, "body": b"moved"}
                yield {"reply_id": next(self.response_ids)} | reply | redirect
                reply["url"] = url
            yield {"reply_id": next(self.response_ids)} | reply

    def maybe(self, value, odds: float = 0.8):
        return value if self.random() < odds else None

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 6
        self.shuffle(rows)
        return rows

    def set_list(self, max_length: int = 3) -> list | None:
        return self.maybe(
            self.choices([*SETS, None], k=self.randint(0, max_length)), 0.9
        )

    def payload(self, metadataprefix: str) -> str:
        words = [
            "Atlas",
            "river",
            "RIVERS",
            "ſea",
            "É",
            "é",
            "é",
            " ΟΔΟΣ ",
            "",
            "a & b",
        ]
        dates = ["ca. 1899", "20uu", "0007", "123456", "١٩٠٠ 2001"]
        if metadataprefix == "MARC21-xml":
            tags = ["041", "100", "245", "260", "264", "650", "700", "999"]
            fields = [
                pages.datafield(
                    tag,
                    *zip(self.choices("aabc", k=3), self.choices(words + dates, k=3)),
                )
                for tag in self.choices(tags, k=self.randint(0, 6))
            ]
            fields += self.sample(
                [
                    '<controlfield tag="245" ind1="x">  12 </controlfield>',
                    '<datafield tag="500"/>',
                    "<datafield><subfield/><other/><subfield>x<b>y</b></subfield></datafield>",
                ],
                self.randint(0, 2),
            )
            return pages.marc(*self.sample(fields, len(fields)))
        dc_identifiers = [f"urn:isbn:{n}" for n in range(12)]
        dc_identifiers += ["URN:ISBN:1-0", "doi:", "doi:-", "DOI:A", "x"]
        return pages.dc(
            self.maybe(self.choice(EDGE_CASE_MARKUP), 0.4) or "",
            title=self.choices(words, k=self.randint(0, 2)),
            subject=self.choices(words, k=self.randint(0, 4)),
            date=self.choices(dates, k=self.randint(0, 2)),
            type=self.choices(["Book", "book", "É"], k=self.randint(0, 1)),
            identifier=self.choices(dc_identifiers, k=self.randint(0, 2)),
            relation=self.choices(
                [identifier for identifier in IDENTIFIERS if identifier],
                k=self.randint(0, 3),
            ),
        )

    def stored(self) -> dict:
        metadataprefix = self.choice(FORMATS)
        payloads = [
            self.payload(metadataprefix),
            pages.dc(),
            self.choice(MALFORMED_PAYLOADS),
        ]
        return {
            "repo": self.choice(REPOS),
            "metadataprefix": metadataprefix,
            "identifier": self.choice(IDENTIFIERS) or "only stored",
            "datestamp": self.choice(TIMESTAMPS[:-4]),
            "setspec": self.choice([self.set_list(), self.set_list(), ["lang:en"]]),
            "status": self.random() < 0.15,
            "content": self.choices(payloads, [6, 3, 1])[0],
        }

    def delivery(self, feed_id: int) -> dict:
        timestamp = self.choice(TIMESTAMPS)
        delay = timedelta(
            days=self.choice([0, 0, 1, 7, 30]), microseconds=self.randint(-1, 1)
        )
        overrides = {
            "identifier": self.choice(IDENTIFIERS),
            "datestamp": self.maybe(timestamp, 0.95),
        }
        if feed_id % 4 == 0:
            overrides["repo"] = f"far{feed_id % 5}"
        if feed_id % 100 == 7:
            overrides |= {"repo": "quiet", "datestamp": None}
        return {
            "feed_id": feed_id,
            **self.stored(),
            **overrides,
            "fetched_at": timestamp + delay,
        }

    def source(self, source_index: int) -> dict:
        bindings = [
            {
                "column_name": f"c_{node}",
                "column_type": self.maybe(column_type, 0.95),
                "node": node,
            }
            for node, column_type in NODES.items()
            if self.random() < (0.95 if node == "datestamp" else 0.7)
        ]
        edge_case_bindings = [
            None,
            {
                "column_name": "x",
                "column_type": "text",
                "node": self.maybe("Status", 0.5),
            },
        ]
        dates = [
            "2024-02-15",
            "2024-03-31T02:30:00Z",
            " 2024-02-29 ",
            "2024-02-30",
            "2024-01-03",
        ]
        return {
            "source_name": f"s{source_index}",
            "repo": self.choice([*REPOS, "unlisted"]),
            "metadataprefix": self.choice(FORMATS),
            "setspec": self.maybe(self.choice(SETS), 0.5),
            "from_date": self.maybe(self.choice(dates), 0.4),
            "until_date": self.maybe(self.choice(dates), 0.4),
            "bindings": {12: None, 13: []}.get(
                source_index, bindings + edge_case_bindings[: self.randint(0, 2)]
            ),
        }

    def call(self, call_id: int) -> dict:
        unit = self.choices(["hour", "day", "month", "Day", None], [5, 8, 4, 1, 1])[0]
        start = self.choice(TIMESTAMPS[2:5] + TIMESTAMPS[10:14:3])
        end = start + self.choice([-1, 0, 1, 2.5, 4, 4, 5]) * timedelta(
            hours={"hour": 1, "month": 750}.get(unit, 24)
        )
        return {
            "call_id": call_id,
            "source_name": self.maybe(
                f"s{self.choice([*range(6)] * 3 + [12, 13, 99])}", 0.97
            ),
            "step_count": self.choices([1, 2, 0, -1, None], [20, 4, 1, 1, 1])[0],
            "step_unit": unit,
            "start_date": self.maybe(start, 0.97),
            "end_date": self.maybe(end),
            "called_at": end,
        }

    def extreme_calls(self) -> list[dict]:
        periods = [
            (1, "hour", datetime(2021, 1, 1, 0, 0, 0, 5), datetime(2024, 1, 1)),
            (2, "month", datetime(2023, 1, 31, 2, 30), datetime(2027, 1, 30, 2, 29)),
            (48, "month", datetime(2088, 2, 29), datetime(2112, 2, 29)),
            (1, "month", datetime(2023, 12, 30), datetime(2025, 5, 28)),
            (1_000_000, "day", datetime(2024, 1, 1), datetime(2024, 1, 2)),
        ]
        columns = ("step_count", "step_unit", "start_date", "end_date")
        return [
            {
                "call_id": call_id,
                "source_name": "s0",
                **dict(zip(columns, row)),
                "called_at": row[2],
            }
            for call_id, row in enumerate(periods, 100)
        ]

    def attempts(
        self, base_row: dict, request: str, body: bytes, odds: float = 0.93
    ) -> list[dict]:
        failures = [
            (503, b"x" * 900),
            (None, None),
            (200, self.choice(MALFORMED_BODIES)),
            (400, body),
        ]
        responses = self.choices(
            [*failures, (200, body)], k=self.choice([0, 0, 0, 1, 2, 6])
        )
        responses.append(
            (self.choice([200, 302]), body)
            if self.random() < odds
            else self.choice(failures)
        )
        return [
            {
                "response_id": next(self.response_ids),
                **base_row,
                "request": request,
                "fetched_at": self.choice(TIMESTAMPS),
                "elapsed_ms": self.maybe(self.randint(1, 40), 0.9),
                "http_status": status,
                "content_type": self.choice(
                    ["Text/XML;x", "application/xml", "text/html", None]
                ),
                "body": content,
            }
            for status, content in responses
        ]

    def entry(self, verb: str, metadataprefix: str, timestamps: list[datetime]) -> str:
        datestamp = f"{self.choice(timestamps):%Y-%m-%dT%H:%M:%SZ}"
        header_fields = (
            self.choice(IDENTIFIERS),
            datestamp if self.random() < 0.75 else self.choice(DATESTAMP_TEXTS),
            self.choices(SETS, k=self.randint(0, 3)),
            self.random() < 0.15,
        )
        if verb == "ListIdentifiers":
            return pages.header(*header_fields)
        if self.random() < 0.85:
            return pages.record(
                *header_fields, payload=self.maybe(self.payload(metadataprefix), 0.9)
            )
        inner_xml = self.choice(
            [
                '<metadata> <metadata a=">"/><second/></metadata>',
                "<metadata><a/></metadata>"
                '<metadata><m:a m:b="m:c"><title>t/></title></m:a ></metadata>',
                f"<metadata>text only</metadata><about>{pages.header('other', datestamp)}</about>",
                pages.header("the last header counts", datestamp),
            ]
        )
        return f'<record xmlns:m="urn:m">{self.maybe(pages.header(*header_fields)) or ""}{inner_xml}</record>'

    def chain(
        self, base_row: dict, request: str, make_entry, page_sizes: list[int], odds=0.95
    ) -> list[dict]:
        verb, rows = base_row["verb"], []
        tokens = [f"{self.choice(TOKENS)}{self.random()}" for _ in page_sizes[1:]]
        # Shared resumption tokens make chains within a call merge or point to a missing page.
        tokens.append(
            self.choice(
                [None, ""] if self.random() < odds else [*tokens, "shared", "lost"]
            )
        )
        for page_size, token in zip(page_sizes, tokens):
            body = pages.page(
                verb,
                [make_entry() for _ in range(page_size)],
                token,
                self.choice([None, "12", "007", "-1", "1" * 19, "3\n"]),
                encoding=self.choices(["UTF-8", "ISO-8859-1", "UTF-16"], [8, 1, 1])[0],
            )
            rows += self.attempts(
                base_row, request, body, odds ** (1 / len(page_sizes))
            )
            request = f"verb={verb}&resumptionToken={quote(token or '', safe='')}"
        return rows

    def call_pages(self, call: dict) -> list[dict]:
        verb = self.choice(["ListRecords", "ListRecords", "ListIdentifiers"])
        prefix = self.choice(FORMATS)
        bounds = call_bounds(call)
        base_row = dict(
            call_id=call["call_id"],
            repo=self.choice(REPOS),
            verb=verb,
            metadataprefix=prefix,
        )
        shared_page = pages.page(verb, [self.entry(verb, prefix, bounds or TIMESTAMPS)])
        rows = self.attempts(
            base_row, f"verb={verb}&resumptionToken=shared", shared_page
        )
        for start, end in zip(bounds, bounds[1:]):
            timestamps = [
                start,
                end,
                start + (end - start) / 2,
                start + (end - start) / 2,
            ]
            date_params = f"from={start:%Y-%m-%dT%H%%3A%M%%3A%SZ}&until={end:%Y-%m-%dT%H%%3A%M%%3A%SZ}"
            for set_param in self.choices([[], [""], ["", "set=a&"]], [1, 20, 3])[0]:
                rows += self.chain(
                    base_row | ({"call_id": None} if self.random() < 0.03 else {}),
                    f"verb={verb}&{set_param}{date_params}&metadataPrefix={prefix}",
                    lambda: self.entry(verb, prefix, timestamps),
                    self.choice(
                        [
                            [0],
                            [2],
                            [4],
                            [3, 0, 2],
                            [7, 8, 1],
                            [16],
                            [1, 0, 0] * 4 + [14],
                        ]
                    ),
                    odds=0.88,
                )
        return rows

    def tangled_pages(self, verb: str) -> list[dict]:
        """Generate page chains with single and repeated merges, a two-entry cycle and a self-loop."""
        initial_tokens = {"A": "a", "B": "b", "C": "x", "D": "z", "E": "self"}
        next_tokens = {
            "a": "b",
            "b": "c",
            "c": None,
            "x": "y",
            "y": "z",
            "z": "x",
            "self": "self",
        }
        initial_tokens |= {f"L{n}": f"l{n}" for n in range(5)}
        next_tokens |= {f"l{n}": f"l{n + 1}" for n in range(5)}
        requests = {
            f"verb={verb}&set={s}&metadataPrefix=oai_dc": t
            for s, t in initial_tokens.items()
        }
        requests |= {
            f"verb={verb}&resumptionToken={s}": t for s, t in next_tokens.items()
        }
        base_row = dict(call_id=77, repo="north", verb=verb, metadataprefix="oai_dc")
        rows = []
        for request, token in requests.items():
            entries = [
                self.entry(verb, "oai_dc", TIMESTAMPS)
                for _ in range(self.randint(0, 4))
            ]
            rows += self.attempts(
                base_row, request, pages.page(verb, entries, token), odds=1
            )
        return rows

    def lookup(self, lookup_id: int) -> dict:
        lookup_key = "central", HOT_IDENTIFIER, "MARC21-xml" if lookup_id else "oai_dc"
        if lookup_id > 1:
            repo = self.maybe(self.choice(REPOS), 0.95)
            lookup_key = (
                repo,
                self.choice(IDENTIFIERS),
                self.choice([*FORMATS, "a b", None]),
            )
        return dict(
            zip(
                ("lookup_id", "repo", "identifier", "metadataprefix"),
                (lookup_id, *lookup_key),
            )
        )

    def single_page(self, lookup: dict) -> list[dict]:
        _, repo, identifier, prefix = lookup.values()
        if None in (repo, identifier, prefix):
            return []
        requested_record = pages.record(
            identifier, "2024-01-03", ["a"], self.random() < 0.3, self.payload(prefix)
        )
        other_record = self.entry("GetRecord", prefix, TIMESTAMPS)
        bodies = [
            pages.page("GetRecord", entries)
            for entries in (
                [requested_record],
                [requested_record],
                [other_record, requested_record],
                [],
            )
        ]
        bodies += [
            pages.error_page("idDoesNotExist", "none"),
            pages.page("ListRecords", [requested_record]),
        ]
        base_row = dict(
            call_id=self.maybe(1, 0.05),
            repo=repo,
            verb="GetRecord",
            metadataprefix=prefix,
        )
        request = f"verb=GetRecord&identifier={quote(identifier, safe='')}&metadataPrefix={prefix}"
        return self.attempts(
            base_row,
            request,
            self.choice(bodies[: 3 if identifier == HOT_IDENTIFIER else None]),
        )

    def discovery(self):
        def make_set_entry() -> str:
            spec = self.maybe(self.choice(SETS), 0.9)
            name = self.choice([None, "", " Näme & "])
            return f"<set>{pages.element('setSpec', spec)}{pages.element('setName', name)}</set>"

        for repo in [*dict.fromkeys(REPOS), *(f"far{n}" for n in range(12))]:
            odds = 0.55 if repo.startswith("far") else 1
            identify_entries = [
                pages.element(
                    "earliestDatestamp", self.choice(["2024-02-01", "soon", None])
                ),
                pages.element("granularity", self.choice(["YYYY-MM-DD", "other"])),
                pages.element("granularity", self.choice([" YYYY-MM-DD\n", None])),
                pages.element("deletedRecord", self.choice(["no", " no ", "No", None])),
                "<compression/><adminEmail> </adminEmail>",
                "<description>\n <a xmlns='urn:a'>\n  <b> x </b>\n  <c>y</c></a>\n</description>",
            ]
            prefixes = (
                FORMATS if repo == "central" else self.choices([*FORMATS, None], k=3)
            )
            format_entries = [
                f"<metadataFormat>{pages.element('metadataPrefix', prefix)}<schema/></metadataFormat>"
                for prefix in prefixes
            ]
            for verb, entries in (
                ("Identify", identify_entries),
                ("ListMetadataFormats", format_entries),
            ):
                base_row = {"repo": repo, "verb": verb}
                yield from self.attempts(
                    base_row, f"verb={verb}", pages.page(verb, entries), odds
                )
            base_row = {"repo": repo, "verb": "ListSets"}
            yield from self.chain(
                base_row,
                "verb=ListSets",
                make_set_entry,
                self.choice([[9], [6, 0, 9]]),
                odds,
            )
            if repo == "North":
                yield from self.attempts(
                    base_row, "verb=ListSets", pages.error_page("noSetHierarchy"), 1
                )

    def endpoints(self):
        urls = [
            "https://a.example/oai",
            "HTTP://a.example",
            "ftp://a.example",
            "https:///a",
            "a.example",
        ]
        urls += [
            "https://a.example/ b",
            "https://a.example\n",
            "h2://a.example",
            "",
            None,
        ]
        numeric_options = [
            None,
            None,
            "0",
            "1",
            "05",
            "9" * 30,
            "-1",
            "1.5",
            "2\n",
            "٣",
            "",
        ]
        for repo in [*dict.fromkeys(REPOS[:-1]), *(f"far{n}" for n in range(4, 30))]:
            yield {
                "repo": repo,
                "url": self.choice(urls),
                "metadataprefix": self.choice(["oai_dc", "", None]),
                "http_proxy": self.maybe(self.choice(urls), 0.5),
                "connect_timeout": self.choice(numeric_options),
                "request_timeout": self.choice(numeric_options),
                "connect_retry": {"central": "1", "north": "9" * 30}.get(
                    repo, self.choice(numeric_options)
                ),
                "request_redirect": self.choice(["true", "perhaps", "", None]),
                "request_max_redirect": self.choice(numeric_options),
            }

    def query(self, query_id: int) -> dict:
        return {
            "query_id": query_id,
            "source_name": self.maybe(f"s{self.randrange(15)}", 0.95),
            "identifier": self.maybe(self.choice(IDENTIFIERS[-10:]), 0.3),
            "metadataprefix": self.maybe(self.choice(["mods", "a b/c", ""]), 0.4),
            "set_list": self.set_list(2),
            "lower_bound": self.maybe(self.choice(TIMESTAMPS), 0.5),
            "upper_bound": self.maybe(self.choice(TIMESTAMPS), 0.5),
        }

    def holding(self, holding_id: int) -> dict:
        return {
            "holding_id": holding_id,
            "repo": self.maybe(self.choice(REPOS), 0.9),
            "identifier": self.choice(IDENTIFIERS),
            "branch_name": self.maybe("Main"),
            "copies": self.maybe(2),
        }

    def subscription(self, subscription_id: int) -> dict:
        repo = self.maybe(self.choice(REPOS), 0.9)
        return {
            "subscription_id": subscription_id,
            "repo": repo,
            "set_list": self.set_list(6),
        }
