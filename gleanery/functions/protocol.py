"""Build and inspect OAI-PMH request strings, used as both form bodies and archive keys."""

from collections.abc import Mapping
from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_ARGUMENT = "resumptionToken"
MIN_ERROR_STATUS = 400

# Replacements that convert Spark's form encoding to RFC 3986 percent-encoding.
_FORM_TO_PERCENT = {"+": "%20", "*": "%2A", "%7E": "~"}


def percent_encode(value: Column) -> Column:
    """Percent-encode every UTF-8 byte except ASCII letters, digits and `-._~`."""
    result = F.url_encode(value)
    for form_encoded, percent_encoded in _FORM_TO_PERCENT.items():
        result = F.replace(result, F.lit(form_encoded), F.lit(percent_encoded))
    return result


def _build_request(verb: Column, arguments: Mapping[str, Column]) -> Column:
    params = {"verb": verb, **arguments}
    return F.concat_ws(
        "&", *(F.concat(F.lit(f"{name}="), value) for name, value in params.items())
    )


def build_list_request(
    verb: Column, setspec: Column, since: Column, until: Column, metadataprefix: Column
) -> Column:
    """Build the request for the first page of a listing, omitting null arguments."""
    arguments = {
        "set": setspec,
        "from": since,
        "until": until,
        "metadataPrefix": metadataprefix,
    }
    return _build_request(
        verb, {name: percent_encode(value) for name, value in arguments.items()}
    )


def build_record_request(identifier: Column, metadataprefix: Column) -> Column:
    """Build a GetRecord request, or null if an input is null. `metadataprefix` is not encoded."""
    return F.concat(
        F.lit("verb=GetRecord&identifier="),
        percent_encode(identifier),
        F.lit("&metadataPrefix="),
        metadataprefix,
    )


def build_resumption_request(verb: Column, token: Column) -> Column:
    """Build the next-page request from a resumption token, or null if `token` is null."""
    return F.concat(
        F.lit("verb="), verb, F.lit(f"&{TOKEN_ARGUMENT}="), percent_encode(token)
    )


def is_resumption_request(request: Column) -> Column:
    """Check whether `request` contains a resumption token."""
    return request.contains(f"{TOKEN_ARGUMENT}=")


def get_request_argument(request: Column, name: str) -> Column:
    """Extract an argument's value without decoding it, or an empty string if it is missing."""
    return F.regexp_extract(request, f"(?:^|&){name}=([^&]*)", 1)


def is_success(http_status: Column) -> Column:
    """Check whether an attempt returned a non-error HTTP status, regardless of the body."""
    return http_status.isNotNull() & (http_status < MIN_ERROR_STATUS)


def request_text(verb: str, arguments: Mapping[str, str | None] | None = None) -> str:
    """Build a request string from Python values, matching the output of the column functions."""
    params = {"verb": verb, **(arguments or {})}
    return "&".join(
        f"{name}={quote(value, safe='')}"
        for name, value in params.items()
        if value is not None
    )
