"""Read and write WARC 1.1 files with each record compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

from revlake.llm.kernels.arrays import slices_by_weight

RESPONSE, REVISIT = "response", "revisit"

INDEX_ARROW_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORDS_ARROW_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT, _GZIP_LEVEL = 16 + zlib.MAX_WBITS, 3
_BATCH_BYTES = 4 << 20


class DamagedRecord(ValueError):
    """Raised when the record at an indexed offset is corrupt or does not match its index entry."""


def write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write a task's pages to WARC files and yield their index entries. Each task attempt writes its own files."""
    filesystem, path = _resolve_filesystem(folder)
    page_batches = _iter_page_batches(batches, min(file_bytes, _BATCH_BYTES))
    for first_batch in page_batches:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/{filename}", compression=None, buffer_size=_BATCH_BYTES
        ) as file:
            for pages in chain([first_batch], page_batches):
                for page in pages:
                    length = file.write(_compress(_format_record(page, date)))
                    page.update(file=filename, offset=offset, length=length)
                    offset += length
                yield pa.RecordBatch.from_pylist(pages, INDEX_ARROW_SCHEMA)
                if offset >= file_bytes:
                    break


def read_ranges(
    batches: Iterator[pa.RecordBatch], folder: str, max_gap: int, max_read: int
) -> Iterator[pa.RecordBatch]:
    """Fetch, parse and verify the record for each index entry. Entries must be sorted by file and offset."""
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    records, n_bytes = [], 0
    for entry, gzip_member in _fetch_records(entries, folder, max_gap, max_read):
        records.append(_parse_record(gzip_member, entry))
        n_bytes += len(records[-1]["payload"] or gzip_member)
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(records, RECORDS_ARROW_SCHEMA)
            records, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORDS_ARROW_SCHEMA)


def coalesce(
    entries: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[list[dict]]:
    """Group one file's sorted index entries into range reads of at most ``max_read`` bytes.

    A group may span gaps of up to ``max_gap`` bytes. A record larger than ``max_read`` gets its own group.
    """
    group = []
    for entry in entries:
        if group and (
            entry["offset"] - _end_offset(group[-1]) > max_gap
            or _end_offset(entry) - group[0]["offset"] > max_read
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _fetch_records(
    entries: Iterable[dict], folder: str, max_gap: int, max_read: int
) -> Iterator[tuple[dict, memoryview]]:
    filesystem, path = _resolve_filesystem(folder)
    for filename, file_entries in groupby(entries, key=itemgetter("file")):
        with filesystem.open_input_file(f"{path}/{filename}") as file:
            for group in coalesce(file_entries, max_gap, max_read):
                start = group[0]["offset"]
                data = memoryview(file.read_at(_end_offset(group[-1]) - start, start))
                yield from (
                    (entry, data[entry["offset"] - start : _end_offset(entry) - start])
                    for entry in group
                )


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def _iter_page_batches(
    batches: Iterator[pa.RecordBatch], batch_bytes: int
) -> Iterator[list[dict]]:
    for batch in batches:
        for row_slice in slices_by_weight(
            batch["payload_bytes"].to_numpy(), batch_bytes
        ):
            yield batch[row_slice].to_pylist()


def _format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a WARC record. Revisits omit the payload but keep its full length in the HTTP header."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    block = (
        http_header.encode()
        + _BLANK_LINE
        + (page["payload"] if page["record_type"] == RESPONSE else b"")
    )
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], page["payload_digest"], date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['payload_digest'])).decode()}",
        "Page-ID": page["page_id"],
    }
    if page["record_type"] == REVISIT:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                page["refers_to"], page["refers_to_url"], page["payload_digest"], date
            ),
            "WARC-Refers-To-Target-URI": _target_uri(page["refers_to_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _compress(record: bytes) -> bytes:
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_FORMAT)
    return compressor.compress(record) + compressor.flush()


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters in a URL to prevent header injection."""
    return quote(url or "about:blank", safe=string.punctuation)


def _parse_record(gzip_member: memoryview, entry: dict) -> dict:
    try:
        header, http_header, body = zlib.decompress(gzip_member, _GZIP_FORMAT).split(
            _BLANK_LINE, 2
        )
        fields = _parse_header_fields(header)
        payload = body.removesuffix(_BLANK_LINE)
        header_digest = base64.b32decode(
            fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex()
        is_response = fields["WARC-Type"] == RESPONSE
        digest = hashlib.sha1(payload).hexdigest() if is_response else header_digest
        if not digest == header_digest == entry["payload_digest"]:
            raise ValueError("the digests of payload, header and index differ")
    except (zlib.error, KeyError, ValueError) as error:
        raise DamagedRecord(
            f"{entry['file']} at offset {entry['offset']}: {error}"
        ) from error
    return {
        "page_id": entry["page_id"],
        "url": entry["url"],
        "record_type": fields["WARC-Type"],
        "payload_digest": digest,
        "refers_to": (
            int(fields["Refers-To-Page-ID"]) if "Refers-To-Page-ID" in fields else None
        ),
        "payload_bytes": (
            len(payload)
            if is_response
            else int(_parse_header_fields(http_header)["Content-Length"])
        ),
        "payload": payload if is_response else None,
    }


def _parse_header_fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
