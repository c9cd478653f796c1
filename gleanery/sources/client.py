"""Per-task HTTP client for a single repository.

Credentials never appear in options, plans or archives. Jobs pass only the path to a JSON file
that is available on the executors, such as a mounted secret:

    {"<repository URL>": {"user": ..., "password": ..., "proxy_user": ..., "proxy_password": ...}}
"""

import json
import logging
import math
import socket
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from email.utils import parsedate_to_datetime
from time import monotonic, sleep
from typing import NamedTuple
from urllib.parse import quote, urljoin

import requests

from gleanery import __version__
from gleanery.errors import RepositoryError
from gleanery.functions.datestamps import to_utc_datetime
from gleanery.functions.envelope import Page, read_page
from gleanery.functions.protocol import MIN_ERROR_STATUS, TOKEN_ARGUMENT, request_text
from gleanery.schema import EMPTY_RESULT_CODES
from gleanery.sources.options import Endpoint, validate_options

log = logging.getLogger(__name__)

SessionFactory = Callable[[], requests.Session]

XML_CONTENT_TYPES = ("text/xml", "application/xml")
EXCERPT_BYTES = 512

_SECRET_NAMES = ("user", "password", "proxy_user", "proxy_password")
_HEADERS = {
    "Accept": "application/xml",
    "Content-Type": "application/x-www-form-urlencoded",
    "User-Agent": f"gleanery/{__version__}",
}
_RETRYABLE_STATUSES = (429, 500, 502, 503, 504)
_RECONNECT_DELAY_SECONDS = 0.25
_MAX_RETRY_DELAY_SECONDS = 300
_CHUNK_BYTES = 16 * 1024


class Attempt(NamedTuple):
    """A single request attempt. Failed attempts have a short `failure` message and no body."""

    request: str
    fetched_at: datetime
    elapsed_ms: int | None = None
    http_status: int | None = None
    content_type: str | None = None
    body: bytes | None = None
    failure: str | None = None

    @classmethod
    def begin(cls, request: str, failure: str | None = None) -> "Attempt":
        """Create an attempt with the current timestamp and no response."""
        return cls(request, _now(), failure=failure)


class Client:
    """Sends POST requests to an endpoint, handling timeouts, retries, redirects, proxy and auth."""

    def __init__(
        self,
        session: requests.Session,
        endpoint: Endpoint,
        credentials_path: str | None,
    ):
        secrets = _read_secrets(credentials_path, endpoint.url)
        self._session = session
        self._endpoint = endpoint
        self._host = endpoint.host
        self._login = None
        if "user" in secrets:
            self._login = (
                secrets["user"].encode(),
                secrets.get("password", "").encode(),
            )
        proxy = _proxy_url(endpoint.proxy, secrets)
        self._proxies = {"http": proxy, "https": proxy} if proxy else {}

    def attempts(self, request: str) -> Iterator[Attempt]:
        """Send `request` until it succeeds or retries are exhausted, yielding every attempt."""
        for retry_no in range(self._endpoint.retries + 1):
            attempt, delay = self._attempt(request, backoff=2 ** min(retry_no, 16))
            yield attempt
            if attempt.failure is None:
                return
            log.warning(
                "attempt %d at %s failed: %s", retry_no + 1, self._host, attempt.failure
            )
            if retry_no < self._endpoint.retries and delay:
                sleep(min(delay, _MAX_RETRY_DELAY_SECONDS))

    def pages(
        self, verb: str, request: str, with_content: bool = True
    ) -> Iterator[Page]:
        """Lazily paginate through a listing, raising `RepositoryError` on failure."""
        seen_requests = set()
        while request not in seen_requests:
            seen_requests.add(request)
            *_, last_attempt = self.attempts(request)
            page = read_page(last_attempt.body, verb, with_content)
            if page is None:
                raise RepositoryError(
                    f"{request}: {last_attempt.failure or 'the XML is not sound'}"
                )
            for code, message in page.errors:
                if code not in EMPTY_RESULT_CODES:
                    raise RepositoryError(
                        f"{request}: {code or 'error without code'}: {message}"
                    )
                log.warning("%s: %s: %s", request, code, message)
            yield page
            if page.token is None:
                return
            request = request_text(verb, {TOKEN_ARGUMENT: page.token})
        raise RepositoryError(f"{request}: the repository repeats this token")

    def _attempt(self, request: str, backoff: int) -> tuple[Attempt, float]:
        """Send the request once and return the attempt and the retry delay in seconds."""
        attempt = Attempt.begin(request)
        delay = 0
        start_time = monotonic()
        timeout = self._endpoint.request_timeout
        try:
            response, body = self._post(
                request, start_time + timeout if timeout else None
            )
        except (requests.RequestException, ValueError) as error:
            # Record only the exception type: the message may contain a proxy URL with a password.
            attempt = attempt._replace(failure=type(error).__name__)
            delay = (
                0
                if _is_timeout_or_dns_error(error)
                else backoff * _RECONNECT_DELAY_SECONDS
            )
        else:
            status = response.status_code
            content_type = response.headers.get("Content-Type")
            attempt = attempt._replace(http_status=status, content_type=content_type)
            if status >= MIN_ERROR_STATUS:
                excerpt = body[:EXCERPT_BYTES].decode(errors="ignore")
                attempt = attempt._replace(failure=f"HTTP {status}: {excerpt}")
                if status in _RETRYABLE_STATUSES:
                    retry_after = _parse_retry_after(
                        response.headers.get("Retry-After", "")
                    )
                    delay = backoff if retry_after is None else retry_after
            else:
                attempt = attempt._replace(body=body)
                if content_type and not content_type.lower().startswith(
                    XML_CONTENT_TYPES
                ):
                    log.warning(
                        "%s answered with content type %s", self._host, content_type
                    )
        return (
            attempt._replace(elapsed_ms=int(1000 * (monotonic() - start_time))),
            delay,
        )

    def _post(
        self, request: str, deadline: float | None
    ) -> tuple[requests.Response, bytes]:
        """Send a POST, following redirects manually since `requests` would send an empty GET."""
        endpoint = self._endpoint
        visited = [self._endpoint.url]
        while True:
            url = visited[-1]
            remaining = _seconds_left(deadline)
            with self._session.post(
                url,
                data=request.encode(),
                headers=_HEADERS,
                auth=(
                    None
                    if self._session.should_strip_auth(endpoint.url, url)
                    else self._login
                ),
                proxies=self._proxies,
                timeout=(
                    min(
                        endpoint.connect_timeout, remaining or endpoint.connect_timeout
                    ),
                    remaining,
                ),
                allow_redirects=False,
                stream=True,
            ) as response:
                if not (endpoint.follow_redirects and response.is_redirect):
                    return response, _read_body(response, deadline)
            redirect_url = urljoin(url, response.headers["Location"])
            if redirect_url in visited or len(visited) > (
                endpoint.max_redirects or len(visited)
            ):
                raise requests.TooManyRedirects
            visited.append(redirect_url)


def _is_timeout_or_dns_error(error: BaseException | None) -> bool:
    """Check the exception chain for a timeout or DNS error; these already incur their own delay."""
    while error and not isinstance(error, (requests.Timeout, socket.gaierror)):
        error = error.__cause__ or error.__context__
    return error is not None


def _parse_retry_after(retry_after: str) -> int | None:
    """Parse a Retry-After header (number or HTTP date) into seconds, or None if it is invalid."""
    try:
        if retry_after.isdecimal():
            return int(retry_after)
        delay = to_utc_datetime(parsedate_to_datetime(retry_after)) - _now()
    except (ValueError, OverflowError):
        return None
    return max(0, math.ceil(delay.total_seconds()))


def _now() -> datetime:
    return to_utc_datetime(datetime.now(timezone.utc))


def _seconds_left(deadline: float | None) -> float | None:
    if deadline is None:
        return None
    remaining = deadline - monotonic()
    if remaining <= 0:
        raise requests.Timeout
    return remaining


def _read_body(response: requests.Response, deadline: float | None) -> bytes:
    body = bytearray()
    for chunk in response.iter_content(_CHUNK_BYTES):
        body += chunk
        _seconds_left(deadline)
    return bytes(body)


def _read_secrets(path: str | None, url: str) -> dict[str, str]:
    if path is None:
        return {}
    with open(path, encoding="utf-8") as file:
        secrets = json.load(file).get(url, {})
    return validate_options(
        secrets, _SECRET_NAMES, ["user"] if "password" in secrets else []
    )


def _proxy_url(proxy: str | None, secrets: dict[str, str]) -> str | None:
    if proxy is None or "proxy_user" not in secrets:
        return proxy
    auth = (secrets["proxy_user"], secrets.get("proxy_password", ""))
    return proxy.replace(
        "://", f"://{':'.join(quote(part, safe='') for part in auth)}@", 1
    )
