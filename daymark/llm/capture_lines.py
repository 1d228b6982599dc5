"""Format CDXJ index lines: a URL key, a timestamp and a JSON object.

Keys and timestamps contain no characters that sort before a space, so a bytewise sort orders
lines by key and then by timestamp.
"""

import json
import re

from daymark.llm import warc_format

CAPTURE_TYPES = ("response", "revisit")
DETAILS_SCHEMA = """url string, page_id bigint, record_type string, refers_to bigint,
    payload_bytes bigint, payload_digest string, filename string, offset bigint, length bigint"""

_URL = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?(?:www\d*\.)?(?P<host>[^/?#]*?)\.?"
    r"(?P<port>:\d+)?(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}


def build_url_key(url: str) -> str:
    """Build a lowercase SURT-style key, reversing the host so that a site's pages sort together.

    The scheme, user info, ``www``, default port, trailing slash and fragment are dropped, and query
    parameters are sorted. Input that is not a URL is only lowercased.
    """
    if not (parts := _URL.fullmatch(url := url.lower())):
        return url
    host = ",".join(reversed(parts["host"].split(".")))
    port = (
        ""
        if parts["port"] in (None, _DEFAULT_PORTS.get(parts["scheme"]))
        else parts["port"]
    )
    query = "?" + "&".join(sorted(parts["query"].split("&"))) if parts["query"] else ""
    return f"{host}{port}){(parts['path'] or '').rstrip('/') or '/'}{query}"


def format_capture_line(record: warc_format.Record, filename: str) -> bytes:
    """Format a response or revisit as a CDXJ line, verifying the payload digest for responses."""
    warc_headers, (http_headers, payload) = record.fields, record.http()
    is_response = warc_headers["warc-type"] == "response"
    digest = warc_headers["warc-payload-digest"].removeprefix("sha1:")
    if is_response and warc_format.payload_digest(payload) != digest:
        raise ValueError(
            f"{filename}: the payload at byte {record.offset} fails its digest"
        )
    page_id = warc_headers.get("page-id")
    refers_to = warc_headers.get("refers-to-page-id")
    details = {
        "url": warc_headers["warc-target-uri"],
        "page_id": page_id and int(page_id),
        "record_type": warc_headers["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["content-length"])
        ),
        "payload_digest": digest,
        "filename": filename,
        "offset": record.offset,
        "length": record.length,
    }
    timestamp = re.sub(r"\D", "", warc_headers["warc-date"])
    return (
        f"{build_url_key(details['url'])} {timestamp} {json.dumps(details)}\n".encode()
    )
