"""Write crawled pages to WARC archives with payload deduplication."""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.llm import task_files, warc_format
from daymark.llm.tasks import Batches, Columns, map_stream, split_batches
from daymark.operators.joins import lookup_join
from daymark.sinks.results import stage
from daymark.sinks.workspace import unique_name

PLACEHOLDER_URL = "about:blank"

# Characters allowed in a URI in addition to letters and digits.
_URI_SAFE_CHARS = "-._~:/?#[]@!$&'()*+,;=%"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
) -> None:
    """Write one record per row of ``(page_id, url, html)`` to ``.warc.gz`` files in a new folder.

    ``captured_at`` is each page's timestamp. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id is written as a ``response``, and the others as
    ``revisit`` records that reference it. Files roll over once they reach ``archive_bytes``.

    A null ``html`` defaults to an empty payload, a null or empty ``url`` to ``about:blank``, and a
    null timestamp to the Unix epoch. Invalid URI characters are percent-encoded. Null ids sort
    last, duplicate rows produce identical records, and pages are never truncated. Other columns are
    ignored, and empty input produces a folder with no archives.
    """
    folder = task_files.create_output_folder(pages.sparkSession, folder)
    capture = F.struct(
        F.isnull("page_id").alias("is_unnamed"),
        "page_id",
        F.coalesce(F.unix_seconds(captured_at), F.lit(0)).alias("time"),
        "url",
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(capture.alias("capture"), payload.alias("payload"))
    # Deduplicate on SHA-256 because, unlike SHA-1, it is collision-resistant.
    captures = captures.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    originals = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("capture").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    with_originals = lookup_join(
        captures, stage(originals, "originals"), "digest", "left"
    )
    manifest = map_stream(
        with_originals.select("capture", "original", "payload"),
        partial(_write_files, folder=folder, archive_bytes=archive_bytes),
        "file string, n_records bigint, n_bytes bigint",
    )
    task_files.write_manifest(manifest, folder)


def _write_files(
    batches: Batches, folder: str, archive_bytes: int
) -> Iterator[Columns]:
    members = (
        _build_capture_record(**row)
        for batch in split_batches(batches)
        for row in batch.to_pylist()
    )
    for first_member in members:
        filename = f"{unique_name('pages')}.warc.gz"
        with task_files.create_file(f"{folder}/{filename}") as file:
            n_records, n_bytes = 0, file.write(_build_warcinfo_record(filename))
            for member in chain([first_member], members):
                n_records += 1
                n_bytes += file.write(member)
                if n_bytes >= archive_bytes:
                    break
        yield [filename], [n_records], [n_bytes]


def _build_warcinfo_record(filename: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, filename).urn}>",
        "WARC-Date": _format_warc_date(datetime.now(UTC)),
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return warc_format.build_gzip_member(
        fields, b"software: daymark\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_capture_record(
    capture: dict, original: dict | None, payload: bytes
) -> bytes:
    digest = warc_format.payload_digest(payload)
    http_header = warc_format.build_http_header(len(payload))
    record_id, uri, date = _get_capture_identity(capture, digest)
    is_revisit = original not in (None, capture)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": uri,
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not is_revisit:
        return warc_format.build_gzip_member(fields, http_header + payload)
    record_id, uri, date = _get_capture_identity(original, digest)
    fields |= {
        "WARC-Profile": warc_format.IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": record_id,
        "WARC-Refers-To-Target-URI": uri,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return warc_format.build_gzip_member(fields, http_header)


def _get_capture_identity(capture: dict, digest: str) -> tuple[str, str, str]:
    """Return a deterministic record id, URI and date, so any task can reference the capture."""
    uri = quote(capture["url"] or PLACEHOLDER_URL, safe=_URI_SAFE_CHARS)
    date = _format_warc_date(datetime.fromtimestamp(capture["time"], UTC))
    record_id = uuid5(NAMESPACE_URL, f"{uri} {date} {digest} {capture['page_id']}")
    return f"<{record_id.urn}>", uri, date


def _format_warc_date(timestamp: datetime) -> str:
    return timestamp.isoformat(timespec="seconds").replace("+00:00", "Z")
