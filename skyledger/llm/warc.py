"""Read and write web pages as WARC 1.1 archives with deduplicated payloads.

Each record is a separate gzip member, so it can be fetched by offset. Among pages with identical
payloads, the first is a ``response`` and the rest are ``revisit`` records that reference it.
"""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    isnull,
    lit,
    sha2,
    struct,
)

from skyledger.functions import clock
from skyledger.llm import task_files
from skyledger.llm.batches import (
    BATCH_BYTES,
    Batches,
    as_columns,
    batch_by_size,
    map_partitions,
)
from skyledger.operators.skew import salted_join
from skyledger.session import shuffle_partitions
from skyledger.sources.scratch import materialize

NO_URL = "about:blank"

_MANIFEST_SCHEMA = "file string, n_records long, n_bytes long"
_RECORDS_SCHEMA = (
    "page_id long, url string, captured_at string, record_type string, refers_to long, "
    "payload_digest string, payload_bytes long, payload binary, "
    "file string, offset long, length long"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 << 10


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or a record's payload does not match its digest."""


def write_archives(
    pages_df: DataFrame,
    path: str,
    now: datetime,
    file_bytes: int = 1 << 30,
    level: int = 3,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new directory.

    The capture time is ``fetched_at``, falling back to ``now`` if it is null or absent. The payload
    is the full HTML in UTF-8, with null treated as empty. Among duplicate payloads, every row with
    the lowest ``page_id`` (nulls last) is written as a response. Invalid URL characters are
    percent-encoded, and a missing URL defaults to ``NO_URL``. Empty input produces no archives.
    Other columns are ignored.
    """
    directory = task_files.qualify_path(pages_df.sparkSession, path)

    def write_partition(batches: Batches):
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for file_index, first_row in enumerate(rows):
            file_name = task_files.new_file_name(file_index, ".warc.gz")
            n_records = 0
            n_bytes = 0
            with task_files.create(directory, file_name) as file:
                for row in chain([first_row], rows):
                    n_bytes += file.write(
                        zlib.compress(_serialize_record(**row), level, _GZIP_WBITS)
                    )
                    n_records += 1
                    if n_bytes >= file_bytes:
                        break
            yield {"file": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}

    task_files.commit_manifest(
        map_partitions(
            _with_originals(pages_df, now), write_partition, _MANIFEST_SCHEMA
        ),
        directory,
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per WARC record in a directory, with its ``file``, ``offset`` and ``length``.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in base32) describe the full payload. For
    revisits, ``payload`` is null and ``refers_to`` is the response's page id. Digests are verified.
    """
    directory = task_files.qualify_path(spark, path)

    def read_partition(batches: Batches):
        file_names = chain.from_iterable(batch["file"].to_pylist() for batch in batches)
        return _batch_records(
            chain.from_iterable(_read_file(directory, name) for name in file_names)
        )

    manifest_df = task_files.read_manifest(spark, directory, _MANIFEST_SCHEMA)
    return map_partitions(
        manifest_df.repartition(shuffle_partitions(spark)),
        read_partition,
        _RECORDS_SCHEMA,
    )


def fetch_records(path: str, locations_df: DataFrame) -> DataFrame:
    """Fetch records by ``file``, ``offset`` and ``length``, in the format of ``read_archives``."""
    directory = task_files.qualify_path(locations_df.sparkSession, path)

    def fetch_record(file: str, offset: int, length: int) -> dict:
        with task_files.open_existing(directory, file) as input_file:
            record = zlib.decompress(input_file.read_at(length, offset), _GZIP_WBITS)
        return {
            **_parse_record(record),
            "file": file,
            "offset": offset,
            "length": length,
        }

    def fetch_partition(batches: Batches):
        return _batch_records(
            fetch_record(**row) for batch in batches for row in batch.to_pylist()
        )

    return map_partitions(
        locations_df.select("file", "offset", "length"),
        fetch_partition,
        _RECORDS_SCHEMA,
    )


def _batch_records(records: Iterator[dict]):
    batches = batch_by_size(
        records, lambda record: len(record["payload"] or b"") + 512, BATCH_BYTES
    )
    return map(as_columns, batches)


def _with_originals(pages_df: DataFrame, now: datetime) -> DataFrame:
    """Return each page's ``capture`` and ``payload``, plus the ``original`` capture for duplicates."""
    fetched_at = col("fetched_at") if "fetched_at" in pages_df.columns else lit(None)
    captured_at = clock.to_timestamp_ntz(
        coalesce(fetched_at.try_cast("timestamp"), clock.timestamp_lit(now))
    )
    capture = struct(
        isnull("page_id").alias("is_unnumbered"),
        col("page_id").cast("long").alias("page_id"),
        date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        col("url").cast("string").alias("url"),
    )
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    captures_df = pages_df.select(
        capture.alias("capture"),
        payload.alias("payload"),
        sha2(payload, 256).alias("key"),
    )
    by_hash = captures_df.select("key", "capture").groupBy("key")
    originals_df = by_hash.agg(
        F.min("capture").alias("original"), count("*").alias("copies")
    )
    duplicated_df = materialize(originals_df.filter("copies > 1").drop("copies"))
    return salted_join(captures_df, duplicated_df, ["key"], ["capture"], "left").drop(
        "key"
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(capture: dict) -> str:
    return quote(capture["url"] or NO_URL, safe=string.punctuation)


def _record_id(capture: dict, digest: str) -> str:
    name = f"{capture['page_id']} {capture['date']} {capture['url']} {digest}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _serialize_record(capture: dict, payload: bytes, original: dict | None) -> bytes:
    digest = _digest(payload)
    is_revisit = original is not None and original["page_id"] != capture["page_id"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _target_uri(capture),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    return _serialize_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_BLANK_LINE)
    fields = (line.partition(":") for line in raw_headers.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _parse_record(record: bytes) -> dict:
    warc_headers, body = _split_headers(record)
    http_headers, payload = _split_headers(body[: int(warc_headers["content-length"])])
    digest = warc_headers["warc-payload-digest"].removeprefix("sha1:")
    is_response = warc_headers["warc-type"] == "response"
    if is_response and _digest(payload) != digest:
        raise CorruptArchiveError(
            f"The payload of {warc_headers['warc-record-id']} fails its digest."
        )
    page_id = warc_headers.get("page-id")
    refers_to = warc_headers.get("refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        "url": warc_headers["warc-target-uri"],
        "captured_at": warc_headers["warc-date"],
        "record_type": warc_headers["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload_digest": digest,
        "payload_bytes": int(http_headers["content-length"]),
        "payload": payload if is_response else None,
    }


def _read_file(directory: str, name: str) -> Iterator[dict]:
    with task_files.open_existing(directory, name) as input_file:
        stream, offset, buffer = pa.BufferedInputStream(input_file, BATCH_BYTES), 0, b""
        while buffer := buffer or stream.read(_READ_BYTES):
            decompressor, chunks, length = zlib.decompressobj(_GZIP_WBITS), [], 0
            while not decompressor.eof:
                if not buffer:
                    raise CorruptArchiveError(
                        f"{name} ends inside the record at byte {offset}."
                    )
                chunks.append(decompressor.decompress(buffer))
                length += len(buffer) - len(decompressor.unused_data)
                buffer = (
                    decompressor.unused_data
                    if decompressor.eof
                    else stream.read(_READ_BYTES)
                )
            yield {
                **_parse_record(b"".join(chunks)),
                "file": name,
                "offset": offset,
                "length": length,
            }
            offset += length
