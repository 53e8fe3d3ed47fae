"""Read and write web pages as WARC 1.1 archives, with one gzip member per record.

Output is byte-for-byte deterministic: records are sorted by ``page_id``, every header and digest is derived from the
page, and nothing depends on the system clock or the cluster layout.
"""

import base64
import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
    when,
)

from wardflow.llm import file_sets
from wardflow.llm.batches import iter_text_slices
from wardflow.llm.file_sets import FileFactory, open_file
from wardflow.operators.joins import join_lookup
from wardflow.session import materialize

MIN_REVISIT_BYTES = 1000
MAX_FILE_BYTES = 1_000_000_000

# Default capture timestamp for records.
EPOCH = "1970-01-01T00:00:00Z"

# Target URI for pages without a URL.
PLACEHOLDER_URL = "about:blank"

# Standard WARC profile for a revisit whose payload is stored in another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RESPONSE, REVISIT = "response", "revisit"

MANIFEST_SCHEMA = "file string, bytes bigint, sha256 string, records bigint, first_page_id bigint, last_page_id bigint"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to_record string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, file string"
)

_VERSION = b"WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    max_file_bytes: int = MAX_FILE_BYTES,
    range_bytes: int = file_sets.RANGE_BYTES,
    captured_at: str = EPOCH,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new ``output_dir`` and return the manifest.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id is stored as a response and the others as revisits of it, with null ids
    sorting lowest. Duplicate rows each get their own record. URL characters that are invalid in a header are
    percent-encoded. Files roll over before exceeding ``max_file_bytes`` but always hold at least one page, so oversized
    pages are never split. Other columns are ignored, and empty input produces a committed directory with no archives.
    """
    payload = coalesce("html", lit("")).cast("binary")
    keyed_df = pages_df.select(
        file_sets.sort_key("page_id", "url", "html"),
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        when(length(payload) >= min_revisit_bytes, unhex(sha2(payload, 256))).alias(
            "content"
        ),
    )
    metadata_df = materialize(
        keyed_df.withColumn("size", length("payload")).drop("payload")
    )
    originals_df = (
        metadata_df.filter(isnotnull("content"))
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "sort_key", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    records_df = join_lookup(
        keyed_df, originals_df.drop("copies"), "content", "left"
    ).drop("content")
    write_range = partial(_write_range, max_file_bytes=max_file_bytes, date=captured_at)
    boundaries = file_sets.compute_range_boundaries(metadata_df, range_bytes)
    return file_sets.write_file_set(
        records_df, boundaries, output_dir, write_range, MANIFEST_SCHEMA
    )


def read_warc(
    spark: SparkSession, input_dir: str, *, payloads: bool = False
) -> DataFrame:
    """Return one row per response or revisit record in ``input_dir``, optionally with each response's ``payload``.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full payload, even for revisits. Reading fails if
    a record does not match its digests or a file's record count differs from the manifest.
    """
    schema = f"{RECORD_SCHEMA}, payload binary" if payloads else RECORD_SCHEMA
    return file_sets.read_files(
        file_sets.read_manifest(spark, input_dir, MANIFEST_SCHEMA), _read_file, schema
    )


def restore_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the archived ``page_id``, ``url`` and ``html``, resolving each revisit to the HTML of its response."""
    records_df = materialize(read_warc(spark, input_dir, payloads=True))
    responses_df = records_df.filter(col("record_type") == RESPONSE).withColumn(
        "html", col("payload").cast("string")
    )
    revisits_df = records_df.filter(col("record_type") == REVISIT).selectExpr(
        "page_id", "url", "refers_to_record record_id"
    )
    referenced_df = responses_df.select("record_id", "html").join(
        revisits_df.select("record_id").distinct(), "record_id"
    )
    resolved_df = join_lookup(revisits_df, referenced_df, "record_id", "left")
    return responses_df.select("page_id", "url", "html").unionByName(
        resolved_df.drop("record_id")
    )


def _write_range(
    number: int,
    batches: Iterator[pa.RecordBatch],
    create: FileFactory,
    max_file_bytes: int,
    date: str,
) -> Iterator[dict]:
    pages = (
        page
        for batch in batches
        for row_slice in iter_text_slices(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    members = (
        (page["page_id"], _build_page_record(page, duplicate_index, date))
        for _, duplicates in groupby(pages, itemgetter("sort_key"))
        for duplicate_index, page in enumerate(duplicates)
    )
    page_id, member = next(members)
    for file_index in count():
        filename = f"pages-{number:05d}-{file_index:05d}.warc.gz"
        warcinfo = _build_warcinfo_record(filename, date)
        entry = {
            "file": filename,
            "bytes": len(warcinfo),
            "records": 0,
            "first_page_id": page_id,
        }
        digest = hashlib.sha256(warcinfo)
        with create(filename) as file:
            file.write(warcinfo)
            while member and (
                not entry["records"] or entry["bytes"] + len(member) <= max_file_bytes
            ):
                file.write(member)
                digest.update(member)
                entry.update(
                    bytes=entry["bytes"] + len(member),
                    records=entry["records"] + 1,
                    last_page_id=page_id,
                )
                page_id, member = next(members, (None, None))
        yield entry | {"sha256": digest.hexdigest()}
        if not member:
            return


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: wardflow\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, duplicate_index: int, date: str) -> bytes:
    """Build a page's response or revisit record. A revisit contains only the HTTP headers.

    ``duplicate_index`` is the number of identical rows that precede this one.
    """
    payload = page["payload"]
    original = page["original"]
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    headers = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": _make_record_id(*page["sort_key"].values(), duplicate_index),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _format_sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or (
        original["sort_key"] == page["sort_key"] and not duplicate_index
    ):
        return _build_gzip_member(headers, http_headers + _BLANK_LINE + payload)
    headers |= {
        "WARC-Type": REVISIT,
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(*original["sort_key"].values(), 0),
        "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return _build_gzip_member(headers, http_headers + _BLANK_LINE)


def _build_gzip_member(headers: dict, block: bytes) -> bytes:
    """Serialize a record as a gzip member with no timestamp, omitting headers whose value is None."""
    headers = headers | {
        "WARC-Block-Digest": _format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    record = b"".join(
        [_VERSION, header_lines.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )
    return zlib.compress(record, wbits=16 + zlib.MAX_WBITS)


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, key_parts))).urn}>"


def _format_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else PLACEHOLDER_URL


def _format_sha1_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def _read_file(entry: dict) -> Iterator[dict]:
    page_count = 0
    with open_file(entry["path"]) as file, gzip.open(file) as stream:
        while version := stream.readline():
            headers = _read_headers(stream)
            block = stream.read(int(headers["Content-Length"]))
            is_well_formed = (
                version.rstrip() == _VERSION
                and stream.read(len(_BLANK_LINE)) == _BLANK_LINE
            )
            if (
                not is_well_formed
                or _format_sha1_digest(block) != headers["WARC-Block-Digest"]
            ):
                raise OSError(
                    f"{entry['file']}: record {headers.get('WARC-Record-ID')} is damaged"
                )
            if headers["WARC-Type"] in (RESPONSE, REVISIT):
                page_count += 1
                yield _parse_record(headers, block) | {"file": entry["file"]}
    if page_count != entry["records"]:
        raise OSError(
            f"{entry['file']} holds {page_count} pages instead of {entry['records']}"
        )


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    return dict(
        line.decode().split(": ", 1)
        for line in iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    )


def _parse_record(headers: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    is_response = headers["WARC-Type"] == RESPONSE
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    if is_response and hashlib.sha1(payload).digest() != digest:
        raise OSError(
            f"The payload of record {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        headers.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "refers_to_record": headers.get("WARC-Refers-To"),
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            len(payload)
            if is_response
            else int(http_headers.rpartition(b"Content-Length: ")[2])
        ),
        "payload_digest": digest.hex(),
        "payload": payload if is_response else None,
    }
