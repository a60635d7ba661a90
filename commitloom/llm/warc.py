"""Write web pages to WARC archives and read archives into a DataFrame."""

import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from commitloom.functions.sql import exprs
from commitloom.llm.storage import create, create_directory, open_file
from commitloom.llm.warc_format import (
    BLANK_LINE,
    WarcRecord,
    gzip_record,
    read_records,
    format_sha1_digest,
)
from commitloom.operators.joins import lookup
from commitloom.sources.scratch import materialize

MIN_REVISIT_BYTES = 1000
BATCH_BYTES = 4 << 20
BATCH_RECORDS = 4096

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)

RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the highest ``page_id`` is written as a
    response and the rest as revisits of it. Null ids sort first, and rows tied for the highest id
    are all responses. A null URL becomes ``about:blank``; invalid URI characters are percent-encoded.

    Each non-empty partition is written as one archive. Returns ``archive`` and ``n_records``.
    """
    folder = create_directory(pages.sparkSession, folder)
    hashed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    ).withColumn("digest", F.expr("unhex(sha1(payload))"))
    duplicate_digests = materialize(
        hashed_pages.where(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(*exprs("max(page_id) AS response_id", "count(*) AS n_pages"))
        .where("n_pages > 1")
    )
    records = hashed_pages.join(duplicate_digests, "digest", "left").selectExpr(
        "page_id",
        "url",
        "digest",
        "length(payload) AS n_bytes",
        "nullif(response_id, page_id) AS revisited",
        "if(revisited IS NULL, payload, X'') AS payload",
    )
    write_partition = partial(
        _write_archive, folder, f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    return materialize(
        records.mapInArrow(write_partition, "archive STRING, n_records BIGINT")
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``*.warc.gz`` files in a folder into one ``RECORDS_SCHEMA`` row per record.

    Archives are distributed across tasks and streamed, so they can be of any size. Digests are
    verified. A corrupt record has only ``archive``, ``offset`` and ``error`` set. A revisit has a
    null ``payload``; use ``resolve_revisits`` to look it up.
    """
    listing = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc.gz")
    archives = listing.select("_metadata.file_path")
    return archives.mapInArrow(_read_archives, from_arrow_schema(RECORDS_SCHEMA))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given columns of the response each revisit refers to."""
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    revisits = records.where("refers_to IS NOT NULL")
    resolved = lookup(revisits, responses.dropDuplicates(["refers_to"]), ["refers_to"])
    return records.where("refers_to IS NULL").unionByName(
        resolved, allowMissingColumns=True
    )


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    archive_path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
    n_records = 0
    with create(archive_path) as file:
        for batch in chain([first_batch], batches):
            file.writelines(
                _build_page_record(date, **page) for page in batch.to_pylist()
            )
            n_records += len(batch)
    yield pa.record_batch({"archive": [archive_path], "n_records": [n_records]})


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    digest: bytes,
    n_bytes: int,
    revisited: int | None,
    payload: bytes,
) -> bytes:
    headers = {
        "WARC-Type": "response" if revisited is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": format_sha1_digest(digest),
        "Content-Type": "application/http; msgtype=response",
    }
    if revisited is not None:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(revisited, digest)
    return gzip_record(headers, HTTP_HEADER_TEMPLATE % n_bytes + BLANK_LINE + payload)


def _record_id(page_id: int | None, digest: bytes) -> str:
    """Build a deterministic id, so a revisit can reference a record written by another task."""
    id_hash = hashlib.sha1(f"{page_id} ".encode() + digest).digest()
    return f"<urn:uuid:{uuid.UUID(bytes=id_hash[:16], version=5)}>"


def _read_archives(listings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for listing in listings:
        for archive_path in map(unquote, listing["file_path"].to_pylist()):
            with open_file(archive_path) as file:
                for record in read_records(file):
                    rows.append(_record_to_row(archive_path, record))
                    n_bytes += len(record.payload or b"")
                    if n_bytes >= BATCH_BYTES or len(rows) >= BATCH_RECORDS:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)
                        rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)


def _record_to_row(archive_path: str, record: WarcRecord) -> dict:
    get_header = record.headers.get
    page_id = get_header("warc-page-id", "")
    return {
        "archive": archive_path,
        "offset": record.offset,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "refers_to": get_header("warc-refers-to"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "payload": record.payload,
        "error": record.error,
    }
