"""Read and write web pages as WARC 1.1 archives, with one gzip member per record and a capture index."""

import base64
import gzip
import hashlib
import itertools
import string
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, length, nullif, sha2, unhex

from flightlake.llm.batches import Batches, arrow_schema, iter_rows, rows_to_batches
from flightlake.llm.capture_index import (
    CAPTURE_SCHEMA,
    CAPTURES_PER_BLOCK,
    CaptureIndex,
    url_key,
)
from flightlake.llm.tables import get_shuffle_partitions, stored, text_or_empty
from flightlake.llm.task_files import RangeReader, AtomicTaskFile
from flightlake.operators.joins import broadcast_if_small

FILE_BYTES = 1 << 30

_RECORDS_PER_FILE = 200_000

# Records that start in the same file extent of this size are read by the same task.
_EXTENT_BYTES = 256 << 10

_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary"
)

_MISSING_URL_PLACEHOLDER = "about:invalid"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


class WarcArchive:
    """A WARC archive in `folder`, an absolute path or URI accessible to both Spark and PyArrow on all executors."""

    def __init__(self, spark: SparkSession, folder: str):
        self.index = CaptureIndex(spark, f"{folder}/index")
        self._files = f"{folder}/warc"

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        file_bytes: int = FILE_BYTES,
        captures_per_block: int = CAPTURES_PER_BLOCK,
    ) -> None:
        """Write one record for each row (page_id, url, html) into this new archive, and index them.

        Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is a
        response, and the others are revisits that refer to it and hold no payload. Rows that tie for that id are
        all responses, and null ids sort last. Null html becomes an empty payload, and payloads are never truncated.
        A null URL is read back as null, and characters that are invalid in URLs come back percent-encoded. Empty
        input gives an empty archive.
        """
        warc_dir = self._files
        schema = arrow_schema(CAPTURE_SCHEMA)
        date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

        def write_files(batches: Batches) -> Batches:
            rows = iter_rows(batches)
            for first_row in rows:
                file, index_entries = AtomicTaskFile(warc_dir), []
                for key, *page in itertools.chain([first_row], rows):
                    gzip_member = gzip.compress(
                        _serialize_record(date, *page), compresslevel=3, mtime=0
                    )
                    index_entries.append((key, *file.append(gzip_member)))
                    if (
                        file.size >= file_bytes
                        or len(index_entries) >= _RECORDS_PER_FILE
                    ):
                        break
                file_name = file.finish(".warc.gz")
                yield from rows_to_batches(
                    (
                        (key, file_name, *byte_range)
                        for key, *byte_range in index_entries
                    ),
                    schema,
                )

        records = _with_revisits(pages, min_revisit_bytes)
        self.index.write(
            stored(records.mapInArrow(write_files, CAPTURE_SCHEMA), "captures"),
            captures_per_block,
        )

    def read(self, captures: DataFrame) -> DataFrame:
        """Read records by byte range for `captures` looked up in the `index`.

        Each record has `page_id`, `url`, `record_type`, the page that it `refers_to`, the `payload_bytes` and
        base-32 SHA-1 `payload_digest` of its full payload, and the `payload` if it is a response. A response whose
        payload doesn't match its digest raises an error.
        """
        warc_dir = self._files
        schema = arrow_schema(_RECORD_SCHEMA)

        def read_records(batches: Batches) -> Iterator[tuple]:
            with RangeReader(warc_dir) as reader:
                for file_range in iter_rows(batches):
                    yield _parse_record(gzip.decompress(reader.read(*file_range)))

        num_partitions = get_shuffle_partitions(captures.sparkSession)
        extent = floor(col("offset") / _EXTENT_BYTES)
        ranges = captures.select("file", "offset", "length").repartition(
            num_partitions, "file", extent
        )
        sorted_ranges = ranges.sortWithinPartitions("file", "offset")
        return sorted_ranges.mapInArrow(
            lambda batches: rows_to_batches(
                read_records(batches), schema, batch_rows=256
            ),
            _RECORD_SCHEMA,
        )


def _with_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's URL key, followed by the per-page arguments of `_serialize_record`."""
    payload = text_or_empty("html").cast("binary")
    df = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    # Deduplicate on SHA-256, because SHA-1, which the format uses, has known collisions.
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    eligible = df.filter(length("payload") >= min_revisit_bytes)
    groups = eligible.groupBy("content").agg(
        F.min("page_id").alias("original"), count("*").alias("pages")
    )
    duplicates = stored(groups.filter("pages > 1").drop("pages"), "repeated-payloads")
    return df.join(broadcast_if_small(duplicates), "content", "left").select(
        url_key("url").alias("url_key"),
        "page_id",
        "url",
        "payload",
        nullif("original", "page_id").alias("original"),
    )


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    digest = _sha1_base32(payload)
    is_revisit = refers_to is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": (
            _MISSING_URL_PLACEHOLDER
            if url is None
            else quote(url, safe=string.punctuation)
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        **(
            {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _format_record_id(refers_to, digest),
            }
            if is_revisit
            else {}
        ),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(record: bytes) -> tuple:
    fields, body = _split_headers_and_body(record)
    http_headers, payload = _split_headers_and_body(
        body[: int(fields["Content-Length"])]
    )
    page_id = _parse_page_id(fields["WARC-Record-ID"])
    record_type = fields["WARC-Type"]
    url = fields["WARC-Target-URI"]
    url = None if url == _MISSING_URL_PLACEHOLDER else url
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if record_type == "revisit":
        return (
            page_id,
            url,
            record_type,
            _parse_page_id(fields["WARC-Refers-To"]),
            int(http_headers["Content-Length"]),
            digest,
            None,
        )
    if _sha1_base32(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} doesn't match its digest"
        )
    return page_id, url, record_type, None, len(payload), digest, payload


def _serialize_headers(first_line: str, fields: dict[str, object]) -> bytes:
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _BLANK_LINE
    )


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    headers, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in headers.decode().split("\r\n")[1:]),
        body,
    )


def _sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:x-page:{digest}:{'' if page_id is None else page_id}>"


def _parse_page_id(record_id: str) -> int | None:
    raw_id = record_id.rstrip(">").rpartition(":")[2]
    return int(raw_id) if raw_id else None
