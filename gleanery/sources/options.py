"""Parse and validate repository endpoint options and table options."""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from urllib.parse import urlsplit

from gleanery.errors import DefinitionError
from gleanery.plans.selection import Scope

URL_OPTIONS = ("url", "http_proxy")
NUMBER_OPTIONS = ("connect_timeout", "request_timeout", "connect_retry")
ENDPOINT_OPTIONS = (
    *URL_OPTIONS,
    *NUMBER_OPTIONS,
    "request_redirect",
    "request_max_redirect",
)

# Maps each table option to its `Scope` field.
SCOPE_OPTIONS = {
    "metadataprefix": "metadataprefix",
    "setspec": "setspec",
    "from": "since",
    "until": "until",
    "identifier": "identifier",
}

# These patterns behave the same in the Python and JVM regex engines.
URL_PATTERN = r"[A-Za-z]+://(?![/?#])[^ \t\n\x0B\f\r]+"
HTTP_PATTERN = r"(?i)^https?://"

TRUE_WORDS = ("true", "on")
FALSE_WORDS = ("false", "off")

DEFAULT_CONNECT_TIMEOUT = 300
DEFAULT_RETRIES = 3


def validate_options(
    options: Mapping[str, object],
    allowed: Collection[str],
    required: Collection[str] = (),
) -> dict[str, str]:
    """Normalize to lowercase keys and string values, rejecting unknown, empty or missing options.

    Error messages never include values, because a mistyped option may contain a password.
    """
    normalized = {
        name.lower(): str(value) for name, value in options.items() if value is not None
    }
    for name, value in normalized.items():
        if name not in allowed:
            raise DefinitionError(
                f"unknown option {name!r}; known are {', '.join(allowed)}"
            )
        if not value:
            raise DefinitionError(f"option {name!r} is empty")
    for name in required:
        if name not in normalized:
            raise DefinitionError(f"option {name!r} is required")
    return normalized


def number_option(options: Mapping[str, str], name: str) -> int:
    """Parse a non-negative integer option, defaulting to 0."""
    if not re.fullmatch("[0-9]+", options.get(name, "0")):
        raise DefinitionError(
            f"option {name!r} must be a whole number that is not negative"
        )
    return int(options.get(name, "0"))


def flag_option(options: Mapping[str, str], name: str) -> bool:
    """Parse a boolean option, defaulting to False."""
    value = options.get(name, "false").lower()
    if value not in TRUE_WORDS + FALSE_WORDS:
        raise DefinitionError(f"option {name!r} must be 'true' or 'false'")
    return value in TRUE_WORDS


def scope_from_options(options: Mapping[str, str]) -> Scope:
    """Build the default scope from validated options."""
    return Scope(**{field: options.get(name) for name, field in SCOPE_OPTIONS.items()})


def scope_to_options(scope: Scope) -> dict[str, str]:
    """Convert `scope` to table options, omitting unset fields."""
    values = {name: getattr(scope, field) for name, field in SCOPE_OPTIONS.items()}
    return {name: value for name, value in values.items() if value is not None}


def _is_url(text: str) -> bool:
    try:
        return bool(re.fullmatch(URL_PATTERN, text) and urlsplit(text).hostname)
    except ValueError:
        return False


@dataclass(frozen=True)
class Endpoint:
    """A repository's URL and connection settings. Timeouts are in seconds; None means no limit."""

    url: str
    proxy: str | None = None
    connect_timeout: int = DEFAULT_CONNECT_TIMEOUT
    request_timeout: int | None = None
    retries: int = DEFAULT_RETRIES
    follow_redirects: bool = False
    max_redirects: int | None = None

    @property
    def host(self) -> str:
        """The hostname, which is safe to log, unlike the full URL."""
        return urlsplit(self.url).hostname

    @classmethod
    def from_options(cls, options: Mapping[str, object]) -> "Endpoint":
        """Parse the `ENDPOINT_OPTIONS` in `options`. A numeric option set to 0 uses its default."""
        endpoint_options = {name: options.get(name) for name in ENDPOINT_OPTIONS}
        validated = validate_options(
            endpoint_options, ENDPOINT_OPTIONS, required=["url"]
        )
        for name in URL_OPTIONS:
            if name in validated and not _is_url(validated[name]):
                raise DefinitionError(f"option {name!r} is not a URL")
        if not re.match(HTTP_PATTERN, validated["url"]):
            raise DefinitionError("option 'url' must start with http:// or https://")
        return cls(
            url=validated["url"],
            proxy=validated.get("http_proxy"),
            connect_timeout=number_option(validated, "connect_timeout")
            or DEFAULT_CONNECT_TIMEOUT,
            request_timeout=number_option(validated, "request_timeout") or None,
            retries=number_option(validated, "connect_retry") or DEFAULT_RETRIES,
            follow_redirects=flag_option(validated, "request_redirect"),
            max_redirects=number_option(validated, "request_max_redirect") or None,
        )
