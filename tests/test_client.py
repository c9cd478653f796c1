import base64
import json
import logging
import socket
import time
from email.utils import formatdate
from itertools import count

import pytest
import requests

from gleanery.errors import DefinitionError
from gleanery.sources.client import Client
from gleanery.sources.options import Endpoint
from tests.support.network import FakeNetwork

URL = "https://repo.example/oai"
REQUEST = "verb=Identify"
# Dummy credentials for testing only.
CREDENTIALS = {
    "user": "reader",
    "password": "pä:ss",
    "proxy_user": "gate",
    "proxy_password": "k@y",
}


@pytest.fixture
def pauses(monkeypatch):
    delays = []
    monkeypatch.setattr("gleanery.sources.client.sleep", delays.append)
    return delays


@pytest.fixture
def fetch(tmp_path, pauses):
    def send_request(responses, secrets=None, **options):
        (tmp_path / "secrets.json").write_text(json.dumps({URL: secrets or {}}))
        network = FakeNetwork(tmp_path, responses)
        endpoint = Endpoint.from_options({"url": URL} | options)
        client = Client(network.session(), endpoint, str(tmp_path / "secrets.json"))
        return list(client.attempts(REQUEST)), network

    return send_request


def make_redirect(location):
    return 302, {"Location": location}, b"moved"


def test_retries_server_errors_and_respects_retry_after(fetch, pauses):
    responses = [(503, {"Retry-After": "7"}, b"x" * 900), (500, {}, b""), b"<ok/>"]
    attempts, network = fetch({REQUEST: responses})
    assert [(a.http_status, a.body) for a in attempts] == [
        (503, None),
        (500, None),
        (200, b"<ok/>"),
    ]
    assert attempts[0].failure == "HTTP 503: " + "x" * 512
    assert pauses == [7, 2]
    assert network.sent("method") == ["POST"] * 3


def test_retry_after_accepts_http_date(fetch, pauses):
    dates = [
        formatdate(time.time() + 100, usegmt=True),
        formatdate(0, usegmt=True),
        "soon",
    ]
    fetch({REQUEST: [*((503, {"Retry-After": date}, b"") for date in dates), b"<ok/>"]})
    assert pauses == [pytest.approx(100, abs=5), 4]


def test_retries_refused_connection_with_exponential_backoff(fetch, pauses):
    dns_error = requests.ConnectionError()
    dns_error.__cause__ = socket.gaierror()
    for error in (dns_error, requests.Timeout(), requests.ConnectionError()):
        fetch({REQUEST: error})
    assert pauses == [0.25, 0.5, 1]


@pytest.mark.parametrize(("option", "expected"), [(None, 4), ("0", 4), ("1", 2)])
def test_retries_are_limited(fetch, option, expected):
    attempts, _ = fetch({REQUEST: requests.ConnectionError()}, connect_retry=option)
    assert [attempt.failure for attempt in attempts] == ["ConnectionError"] * expected


def test_passes_timeouts_to_transport(fetch):
    assert fetch({REQUEST: b""})[1].sent("timeout") == [[300, None]]
    _, network = fetch({REQUEST: b""}, connect_timeout=5, request_timeout=60)
    ((connect_timeout, read_timeout),) = network.sent("timeout")
    assert connect_timeout == 5 and 50 < read_timeout <= 60


def test_request_timeout_aborts_slow_transfer(fetch, monkeypatch):
    clock = count(time.monotonic())
    monkeypatch.setattr("gleanery.sources.client.monotonic", lambda: next(clock))
    attempts, _ = fetch({REQUEST: b"x" * 2**20}, request_timeout=10, connect_retry=1)
    assert [attempt.failure for attempt in attempts] == ["Timeout"] * 2


def test_redirects_are_opt_in_and_preserve_request_body(fetch):
    responses = {URL: make_redirect("/new"), "https://repo.example/new": b"<ok/>"}
    assert fetch(responses)[0][0].http_status == 302
    attempts, network = fetch(responses, request_redirect="true")
    assert (attempts[0].body, network.sent()) == (b"<ok/>", [REQUEST, REQUEST])


@pytest.mark.parametrize(
    ("second_hop", "limit", "failure"),
    [
        ("/end", "2", None),
        ("/end", "1", "TooManyRedirects"),
        ("/oai", "0", "TooManyRedirects"),
        ("file:///etc/hostname", "0", "InvalidSchema"),
        ("http://[broken", "0", "ValueError"),
    ],
)
def test_redirect_limits(fetch, second_hop, limit, failure):
    responses = {
        URL: make_redirect("/next"),
        "https://repo.example/next": make_redirect(second_hop),
        "https://repo.example/end": b"<ok/>",
    }
    attempts, _ = fetch(responses, request_redirect="true", request_max_redirect=limit)
    assert attempts[-1].failure == failure


def test_strips_basic_auth_on_cross_host_redirect(fetch):
    responses = {
        URL: make_redirect("https://other.example/"),
        "https://other.example/": b"",
    }
    _, network = fetch(responses, CREDENTIALS, request_redirect="true")
    assert network.sent("login") == [
        "Basic " + base64.b64encode("reader:pä:ss".encode()).decode(),
        None,
    ]


def test_uses_proxy_credentials_without_leaking_them(fetch, caplog):
    proxy_url = "http://gate:k%40y@proxy.example:3128"
    with caplog.at_level(logging.DEBUG):
        responses = {REQUEST: requests.exceptions.ProxyError(proxy_url)}
        attempts, network = fetch(
            responses, CREDENTIALS, http_proxy="http://proxy.example:3128"
        )
    assert set(network.sent("proxy")) == {proxy_url}
    assert "ProxyError" in caplog.text
    assert not any(
        secret in caplog.text + repr(attempts) for secret in ("k%40y", "k@y", "pä:ss")
    )


def test_unexpected_content_type_only_warns(fetch, caplog):
    attempts, _ = fetch({REQUEST: (200, {"Content-Type": "text/html"}, b"<ok/>")})
    assert attempts[0].body == b"<ok/>" and "text/html" in caplog.text


@pytest.mark.parametrize(
    "options",
    [
        {"url": None},
        {"url": ""},
        {"url": "repo.example"},
        {"url": "ftp://repo.example"},
        {"url": "https://[broken"},
        {"http_proxy": "proxy"},
        {"connect_timeout": "-1"},
        {"request_timeout": "1.5"},
        {"request_redirect": "perhaps"},
        {"secrets": {"password": "without a user"}},
    ],
)
def test_rejects_invalid_options(fetch, options):
    with pytest.raises(DefinitionError):
        fetch({}, **options)
