"""Parse individual WARC records written by this package or by a crawler."""

import re

HEADER_END = b"\r\n\r\n"

_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(rb"(?i)\ntransfer-encoding:[ \t]*chunked")
_CHUNK_SIZE = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]++)[ \t]*+(?:;[^\r\n]*+)?\r\n")


def parse_record_header(record: bytes) -> tuple[dict[str, str], slice]:
    """Return a record's header fields, keyed by lowercase name, and its content block's slice."""
    header_end = record.find(HEADER_END)
    lines = (
        line.partition(":")
        for line in record[:header_end].decode(errors="replace").split("\r\n")
    )
    fields = {name.lower(): value.strip() for name, _, value in lines}
    content_length = fields.get("content-length", "")
    if (
        header_end < 0
        or not record.startswith(b"WARC/")
        or not content_length.isdecimal()
    ):
        raise ValueError("not a WARC record")
    block_start = header_end + len(HEADER_END)
    return fields, slice(block_start, block_start + int(content_length))


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's header fields and payload. For HTTP, the payload is the dechunked body."""
    fields, block = parse_record_header(record)
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, record[block]
    separator = _HTTP_HEADER_END.search(record, block.start, block.stop)
    if not separator:
        return fields, b""
    body = record[separator.end() : block.stop]
    return fields, (
        _decode_chunked_body(body)
        if _CHUNKED.search(record, block.start, separator.start())
        else body
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a body sent with chunked transfer encoding.

    Some crawlers dechunk the body but keep the header, so a body without chunks is returned as is.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        position = min(size_match.end() + int(size_match[1], 16), len(body))
        chunks.append(body[size_match.end() : position])
    return b"".join(chunks) if chunks else body
