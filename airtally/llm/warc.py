"""Read and write WARC 1.1 web archives, with a capture index for random access to records.

An archive is a directory. ``records`` holds ``.warc.gz`` files with one gzip member per record, and
``index`` holds a :mod:`.capture_index` of CDXJ lines: reversed-host URL key, timestamp and record
location. Pages are written from their input partitions and read back by byte range, so only digests
and index lines are shuffled, provided the table of duplicate payloads is small enough to broadcast.
"""

import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.folders import Folder, temporary_folder
from airtally.llm.archive_files import ArchiveFolder, MemberReader
from airtally.llm.capture_index import search_index, write_index
from airtally.llm.tables import store, sanitize_text
from airtally.llm.tasks import map_rows
from airtally.llm.urls import domain_prefixes, url_key
from airtally.llm.warc_parsing import HEADER_END, parse_record, parse_record_header

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_FIELD = "Page-ID"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_MAX_FILE_RECORDS = 100_000
_MAX_CACHED_ORIGINALS = 4
_ROLES = {"response": "original", "revisit": "revisit"}

_LOCATION_SCHEMA = "filename string, offset long, length long"
_LOCATED_RECORD_SCHEMA = f"url string, digest string, role string, {_LOCATION_SCHEMA}"
_CAPTURE_SCHEMA = f"url string, digest string, {_LOCATION_SCHEMA}, original struct<{_LOCATION_SCHEMA}>"
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Archive write options. Files roll over after the record that reaches ``file_bytes``."""

    captured_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    min_revisit_bytes: int = 100
    file_bytes: int = 1_000_000_000
    block_captures: int = 1000
    compression_level: int = 3


def write_archive(
    pages: DataFrame, path: str, settings: ArchiveSettings | None = None
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to a new, indexed archive.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the smallest id (nulls last) becomes a
    ``response``, and the rest become ``revisit`` records without a payload. Rows that tie for that
    id are all responses. A null URL is recorded as ``about:blank``. Empty input produces an empty
    archive.
    """
    settings = settings or ArchiveSettings()
    archive = Folder(pages.sparkSession, path)
    if archive.children():
        raise FileExistsError(f"{path} is not empty")
    (archive / "records").create()
    write_partition = partial(_write_records, (archive / "records").uri(), settings)
    with temporary_folder(pages.sparkSession, "warc") as temp_dir:
        annotated_pages = _with_originals(pages, settings.min_revisit_bytes, temp_dir)
        timestamp = F.lit(f"{settings.captured_at.astimezone(UTC):%Y%m%d%H%M%S}")
        records = map_rows(
            annotated_pages, write_partition, _LOCATED_RECORD_SCHEMA
        ).withColumn("time", timestamp)
        _index_records(records, archive, settings.block_captures, temp_dir)


def index_archive(
    spark: SparkSession, path: str, block_captures: int = ArchiveSettings.block_captures
) -> None:
    """Index the ``.warc.gz`` files that a crawler wrote to an archive's ``records`` directory.

    Each file is streamed by one task. Responses and revisits are indexed; other record types are
    skipped. A file that is corrupt, or not compressed per record, fails the job with an error
    naming it, so captures are never silently dropped. An empty directory produces an empty index.
    """
    archive = Folder(spark, path)
    if (archive / "index").exists():
        raise FileExistsError(f"{path} has an index already")
    records_dir = archive / "records"
    files = spark.read.load(records_dir.path, "binaryFile", pathGlobFilter="*.warc.gz")
    names = files.select(F.substring_index("path", "/", -1))
    records = map_rows(
        names,
        partial(_scan_files, records_dir.uri()),
        f"{_LOCATED_RECORD_SCHEMA}, time string",
    )
    with temporary_folder(spark, "warc") as temp_dir:
        _index_records(records, archive, block_captures, temp_dir)


def find_captures(urls: DataFrame, path: str, match: str = "exact") -> DataFrame:
    """Return the index entries of all records whose URL matches an input ``url``.

    ``exact`` matches the same :func:`.url_key`, ``prefix`` matches any key that starts with it, and
    ``domain`` matches any page on the same host or its subdomains. Each entry is returned once,
    with ``url``, ``digest``, ``filename``, ``offset``, ``length`` and, for a revisit, the location
    of the ``original``. Unmatched URLs produce no rows.
    """
    lookup_keys = {
        "exact": url_key(),
        "prefix": url_key(),
        "domain": F.explode(domain_prefixes()),
    }
    if match not in lookup_keys:
        raise ValueError(f"match must be one of {', '.join(lookup_keys)}")
    index_dir = Folder(urls.sparkSession, path) / "index"
    lines = search_index(
        urls.select(lookup_keys[match]), index_dir, as_prefixes=match != "exact"
    )
    capture = F.from_json(F.split("line", " ", 3)[2], _CAPTURE_SCHEMA)
    return lines.select(capture.alias("capture")).select("capture.*")


def read_records(
    urls: DataFrame, path: str, match: str = "exact", range_bytes: int = 64 * 1024
) -> DataFrame:
    """Fetch the records matched by :func:`find_captures`, using a range read for each.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``. For a revisit, the
    last two are the id and payload of the original response, or null if it is not in the archive.
    Crawler-written records have no ids, and their payloads keep any content encoding such as gzip.
    Records in the same ``range_bytes`` range of a file are read by one task, in offset order.
    """
    matches = find_captures(urls, path, match)
    captures = matches.select("filename", "offset", "length", "url", "original")
    partitioned = captures.repartition(
        "filename", F.floor(F.col("offset") / range_bytes)
    )
    read_partition = partial(
        _read_records, (Folder(urls.sparkSession, path) / "records").uri()
    )
    return map_rows(
        partitioned.sortWithinPartitions("filename", "offset"),
        read_partition,
        _RECORD_SCHEMA,
    )


def _index_records(
    records: DataFrame, archive: Folder, block_lines: int, temp_dir: Folder
) -> None:
    """Index records by URL key and time, linking each revisit to a response with its digest."""
    captures = store(records, temp_dir).rows
    originals_by_digest = captures.filter("role = 'original'").groupBy("digest")
    first_location = F.min(F.struct("filename", "offset", "length")).alias("original")
    joined = captures.join(
        store(originals_by_digest.agg(first_location), temp_dir).for_join(),
        "digest",
        "left",
    )
    original = F.when(F.col("role") == "revisit", F.col("original")).alias("original")
    capture_json = F.to_json(
        F.struct("url", "digest", "filename", "offset", "length", original)
    )
    lines = joined.select(
        F.concat_ws(" ", url_key(), "time", capture_json).alias("line")
    )
    write_index(store(lines, temp_dir).rows, archive / "index", block_lines)


def _with_originals(pages: DataFrame, min_bytes: int, temp_dir: Folder) -> DataFrame:
    """Return each page's payload and digest, plus the original's id and URL for duplicates."""
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    sort_key = F.struct(F.isnull("page_id"), "page_id", F.isnull("url"), "url")
    originals = (
        payloads.groupBy("digest", F.octet_length("payload").alias("n_bytes"))
        .agg(F.count("*").alias("copies"), F.min(sort_key).alias("first"))
        .filter((F.col("copies") > 1) & (F.col("n_bytes") >= min_bytes))
        .selectExpr(
            "digest", "copies", "first.page_id as first_id", "first.url as first_url"
        )
    )
    return payloads.join(
        store(originals, temp_dir).for_join(), "digest", "left"
    ).select("page_id", "url", "payload", "digest", "copies", "first_id", "first_url")


def _write_records(
    uri: str, settings: ArchiveSettings, pages: Iterator[tuple]
) -> Iterator[tuple]:
    date = f"{settings.captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    for first_page in pages:
        captures = []
        with ArchiveFolder(uri).create(".warc.gz", settings.compression_level) as file:
            for page_id, url, payload, digest, copies, *original in chain(
                [first_page], pages
            ):
                refers_to = original if copies and page_id != original[0] else None
                role = "revisit" if refers_to else "original" if copies else "single"
                record = _build_record(page_id, url, date, payload, digest, refers_to)
                captures.append((url, digest, role, file.append(record)))
                if (
                    file.size >= settings.file_bytes
                    or len(captures) >= _MAX_FILE_RECORDS
                ):
                    break
        name = file.name
        yield from (
            (url, digest, role, name, *location)
            for url, digest, role, location in captures
        )


def _build_record(
    page_id: int | None,
    url: str | None,
    date: str,
    payload: bytes,
    digest: str,
    refers_to: list | None,
) -> bytes:
    """Build a response record, or a revisit if ``refers_to`` holds an original's id and URL."""
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": _make_record_id(page_id, url, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        _PAGE_ID_FIELD: page_id,
    }
    if refers_to:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(*refers_to, date, digest),
            "WARC-Refers-To-Target-URI": _format_target_uri(refers_to[1]),
            "WARC-Refers-To-Date": date,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _build_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if refers_to else payload
    )
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _build_header("WARC/1.1", fields) + block + HEADER_END


def _build_header(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + HEADER_END


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _format_target_uri(url: str | None) -> str:
    return quote(url, _URL_PUNCTUATION) if url else "about:blank"


def _scan_files(uri: str, names: Iterator[tuple[str]]) -> Iterator[tuple]:
    for (name,) in names:
        try:
            yield from _scan_file(ArchiveFolder(uri), name)
        except (ValueError, zlib.error) as error:
            raise ValueError(f"cannot index {name}: {error}") from error


def _scan_file(folder: ArchiveFolder, name: str) -> Iterator[tuple]:
    for member in folder.members(name):
        fields, block = parse_record_header(member.head)
        if not block.stop <= member.size <= block.stop + len(HEADER_END):
            raise ValueError("a gzip member does not hold exactly one record")
        if role := _ROLES.get(fields.get("warc-type")):
            url = fields.get("warc-target-uri", "").strip("<>") or None
            digest = (
                fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
            )
            timestamp = re.sub("[^0-9]", "", fields.get("warc-date", ""))[:14].ljust(
                14, "0"
            )
            yield url, digest, role, name, member.offset, member.length, timestamp


def _read_records(uri: str, captures: Iterator[tuple]) -> Iterator[tuple]:
    with MemberReader(ArchiveFolder(uri)) as reader:

        def read_record(*location: str | int) -> tuple[str, int | None, bytes]:
            fields, payload = parse_record(reader.read(*location))
            page_id = fields.get(_PAGE_ID_FIELD.lower())
            return fields["warc-type"], int(page_id) if page_id else None, payload

        # Cache originals so revisits of a heavily duplicated page don't refetch the same bytes.
        read_original = lru_cache(_MAX_CACHED_ORIGINALS)(read_record)
        for *location, url, original in captures:
            record_type, page_id, payload = read_record(*location)
            refers_to = None
            if original:
                _, refers_to, payload = read_original(*original.values())
            elif record_type == "revisit":
                payload = None
            yield page_id, url, record_type, refers_to, payload
