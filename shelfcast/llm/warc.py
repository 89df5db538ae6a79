"""Write web pages to WARC 1.1 archives and read them back.

Each record is a separate gzip member, so an index can address it by offset and length. Tasks
stream their archives through PyArrow file systems. An archive is visible only once it is listed in
the manifest, which Spark commits, so files from failed or duplicate task attempts are ignored.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast import files
from shelfcast.llm.arrays import iter_text_slices
from shelfcast.operators.lookup import Lookup, attach
from shelfcast.task_files import resolve_filesystem

RECORDS_SCHEMA = (
    "archive string, offset long, length long, record_type string, url string, captured_at string,"
    " page_id long, refers_to long, payload_bytes long, payload_digest string, payload binary"
)
_MANIFEST_SCHEMA = "archive string, n_records long, n_bytes long"

# WARC 1.1 profile for a revisit record whose payload is identical to an earlier one.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Placeholders for a missing URL or timestamp, since WARC requires both.
_UNKNOWN_URL = "urn:x-unknown:url"
_UNKNOWN_TIMESTAMP = "1970-01-01T00:00:00Z"

_READ_BYTES = 1 << 14
_BATCH_BYTES = 8 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or a record does not match its headers."""


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    compression_level: int = 1,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    time_col: str | None = None,
) -> DataFrame:
    """Write one WARC record per row under a new ``path`` and return the archive manifest.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the smallest integer id becomes a response
    record, and the others become revisit records without a payload. Rows tied on that id are all
    responses, and null ids sort last. URL whitespace and control characters are percent-encoded.
    """
    spark = pages.sparkSession
    payload = F.coalesce(html_col, F.lit("")).cast("binary")
    captures_df = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).alias("url"),
        _format_warc_date(time_col).alias("date"),
        payload.alias("payload"),
        # Deduplicate on SHA-256, since the SHA-1 used in WARC records has known collisions.
        F.unhex(F.sha2(payload, 256)).alias("sha256"),
    )
    capture = F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url", "date")
    originals_df = (
        captures_df.where(F.length("payload") >= min_revisit_bytes)
        .select("sha256", capture.alias("capture"))
        .groupBy("sha256")
        .agg(F.min("capture").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    output_dir = files.qualify_path(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span]
            for batch in batches
            for span in iter_text_slices(batch["payload"])
        )
        records = (
            _serialise_record(**page) for chunk in chunks for page in chunk.to_pylist()
        )
        members = (_gzip(record, compression_level) for record in records)
        for first_member in members:
            yield _write_archive(
                output_dir, chain([first_member], members), archive_bytes
            )

    joined_df = attach(captures_df, [Lookup.store(originals_df, ["sha256"])])
    joined_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{path}/manifest"
    )
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest written by ``write_archives``, with record and byte counts per archive."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_archives(archives: DataFrame, *, payloads: bool = True) -> DataFrame:
    """Read response and revisit records from the ``.warc.gz`` URIs in the ``archive`` column.

    The result follows ``RECORDS_SCHEMA``. ``payload_digest`` is the unprefixed base32 SHA-1 and is
    verified for responses. For revisits, the size and digest describe the referenced payload. If
    ``payloads`` is false, the ``payload`` column is null. Corrupt records raise
    ``CorruptArchiveError`` instead of being skipped.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for archive in chain.from_iterable(batch[0].to_pylist() for batch in batches):
            for record in _read_archive(archive):
                buffered_bytes += record["length"] + len(record["payload"])
                buffer.append(record if payloads else record | {"payload": None})
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    uris_df = archives.select("archive")
    return uris_df.repartitionByRange(max(uris_df.count(), 1), "archive").mapInArrow(
        read_partition, RECORDS_SCHEMA
    )


def _format_warc_date(time_col: str | None) -> Column:
    if time_col is None:
        return F.lit(_UNKNOWN_TIMESTAMP)
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_ts = F.timestamp_add(
        "SECOND", F.unix_seconds(F.col(time_col).cast("timestamp")), epoch
    )
    # Unlike date_format, a cast does not depend on the session time zone.
    return F.coalesce(
        F.regexp_replace(utc_ts.cast("string"), " (.*)", "T$1Z"),
        F.lit(_UNKNOWN_TIMESTAMP),
    )


def _serialise_record(
    page_id: int | None,
    url: str | None,
    date: str,
    payload: bytes,
    sha256: bytes,
    original: dict | None,
) -> bytes:
    is_revisit = original is not None and original["page_id"] != page_id
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialise_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, url, date, sha256),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], original["date"], sha256
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    return _serialise_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _serialise_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _record_id(page_id: int | None, url: str | None, date: str, sha256: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {page_id} {sha256.hex()}').urn}>"


def _target_uri(url: str | None) -> str:
    return (
        _UNKNOWN_URL
        if url is None
        else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
    )


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _gzip(data: bytes, level: int) -> bytes:
    compressor = zlib.compressobj(level, wbits=31)
    return compressor.compress(data) + compressor.flush()


def _write_archive(
    output_dir: str, members: Iterable[bytes], target_bytes: int
) -> pa.RecordBatch:
    """Write members to a new file until it reaches ``target_bytes`` and return its manifest row."""
    archive = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
    file_system, path = resolve_filesystem(archive)
    n_records = n_bytes = 0
    with file_system.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    ) as stream:
        for member in members:
            n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
            if n_bytes >= target_bytes:
                break
    return pa.record_batch(
        {"archive": [archive], "n_records": [n_records], "n_bytes": [n_bytes]}
    )


def _read_archive(archive: str) -> Iterator[dict]:
    file_system, path = resolve_filesystem(archive)
    offset = 0
    with file_system.open_input_stream(
        path, compression=None, buffer_size=1 << 20
    ) as stream:
        try:
            for length, member in _iter_gzip_members(stream):
                for record in _parse_member(member):
                    yield {
                        "archive": archive,
                        "offset": offset,
                        "length": length,
                        **record,
                    }
                offset += length
        except (ValueError, KeyError, zlib.error) as error:
            raise CorruptArchiveError(
                f"{archive} is damaged at byte {offset}: {error}"
            ) from error


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the compressed length and decompressed content of each gzip member."""
    buffer = b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(wbits=31)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise ValueError("the file ends inside a record")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield length, b"".join(chunks)


def _parse_member(member: bytes) -> Iterator[dict]:
    """Yield the response and revisit records in a gzip member."""
    start = 0
    while start < len(member):
        fields, block_start = _parse_header(member, start)
        block_end = block_start + int(fields["content-length"])
        if not member.startswith(b"WARC/", start) or not member.startswith(
            b"\r\n\r\n", block_end
        ):
            raise ValueError("a record is not framed as WARC requires")
        if fields["warc-type"] in ("response", "revisit"):
            yield _parse_capture(fields, member[block_start:block_end])
        start = block_end + 4


def _parse_header(data: bytes, start: int = 0) -> tuple[dict[str, str], int]:
    """Return the fields after the first line, keyed by lowercase name, and the body offset."""
    end = data.index(b"\r\n\r\n", start)
    lines = data[start:end].decode(errors="replace").split("\r\n")[1:]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, end + 4


def _parse_capture(fields: dict[str, str], block: bytes) -> dict:
    http_headers, payload_start = (
        _parse_header(block) if block.startswith(b"HTTP/") else ({}, 0)
    )
    payload = block[payload_start:]
    digest_match = re.fullmatch(
        r"sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "")
    )
    if fields["warc-type"] == "revisit":
        size = _parse_optional_int(http_headers.get("content-length"))
        digest = digest_match and digest_match[1]
    else:
        size = len(payload)
        digest = _payload_digest(payload)
        if digest_match and digest_match[1] != digest:
            raise ValueError("a payload does not match its digest")
    url = fields["warc-target-uri"]
    return {
        "record_type": fields["warc-type"],
        "url": None if url == _UNKNOWN_URL else url,
        "captured_at": fields["warc-date"],
        "page_id": _parse_optional_int(fields.get("page-id")),
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
