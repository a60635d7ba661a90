"""Tests for WARC round trips, gzip compatibility and recovery from corrupt records."""

import gzip
import hashlib
import io
from random import Random

import pytest

from commitloom.llm.warc import read_archives, resolve_revisits, write_archives
from commitloom.llm.warc_format import gzip_record, read_records
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import make_text, table


def resource(block: bytes, **headers) -> bytes:
    return gzip_record({"WARC-Type": "resource"} | headers, block)


def make_corrupt_record(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(resource(b"0123456789")).replace(old, new))


# Deliberately corrupted records, keyed by a substring of the expected error message.
CORRUPT_RECORDS = {
    "warc-block-digest": make_corrupt_record(b"0123456789", b"0123456780"),
    "warc-payload-digest": resource(
        b"x", **{"WARC-Payload-Digest": "sha1:" + "0" * 40}
    ),
    "does not end at its Content-Length": make_corrupt_record(
        b"Length: 10", b"Length: 9"
    ),
    "no Content-Length": make_corrupt_record(b"Length: 10", b"Length: -1"),
    "not a WARC record": gzip.compress(b"hello"),
    "headers do not end": gzip.compress(b"WARC/1.1\r\nWARC-Type: resource"),
    "incorrect data check": resource(b"x")[:-8] + bytes(8),
}


def test_pages_round_trip_losslessly(spark, tmp_path):
    duplicate_html = make_text("copy", 200)
    pages = [
        (n, f"http://example.invalid/{n}", make_text(n, 30 * n) + "é\r\n\r\n")
        for n in range(20)
    ]
    pages += [
        (n, "https://example.invalid/copy", duplicate_html) for n in range(20, 30)
    ]
    pages_df = table(spark, "page_id LONG, url STRING, html STRING", pages)
    output_dir = tmp_path / "a b"
    archives_df = write_archives(pages_df, str(output_dir))

    assert sum(row.n_records for row in archives_df.collect()) == 30
    records_df = resolve_revisits(read_archives(spark, str(output_dir)), "payload")
    restored_df = records_df.selectExpr(
        "page_id", "url", "string(nvl(payload, original.payload))"
    )
    assert collect_sorted_rows(restored_df) == sort_rows(pages)
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in output_dir.iterdir()
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n") == 30
        and decompressed.count(duplicate_html.encode()) == 1
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(output_dir))


def test_reads_payloads_and_offsets_across_record_sizes():
    rng = Random(1)
    blocks = [
        b"",
        bytes(5_000_000),
        rng.randbytes(2_500_000),
        b"\r\n\r\n",
        resource(b"nested"),
    ]
    blocks += [rng.randbytes(size) for size in range(8_000, 8_250)]
    members = [resource(block) for block in blocks]
    archive = b"".join(members)
    records = list(read_records(io.BytesIO(archive)))
    assert [record.payload for record in records] == blocks
    assert all(
        archive.startswith(member, record.offset)
        for member, record in zip(members, records)
    )


def test_reads_record_from_third_party_writer():
    digest = hashlib.sha256(b"body").hexdigest()
    raw_record = (
        "WARC/1.0\r\nwarc-type: response\r\n"
        "content-type: application/http;\r\n msgtype=response\r\n"
        f"WARC-Payload-Digest: SHA-256:{digest}\r\nContent-Length:23\r\n\r\n"
        "HTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n"
    )
    (record,) = read_records(io.BytesIO(gzip.compress(raw_record.encode())))
    assert (record.payload, record.error) == (b"body", None)


@pytest.mark.parametrize("fault", CORRUPT_RECORDS)
def test_reading_resumes_after_corrupt_record(fault):
    archive = io.BytesIO(
        resource(b"before") + CORRUPT_RECORDS[fault] + resource(b"after")
    )
    before, corrupt, after = read_records(archive)
    assert (before.payload, corrupt.payload, after.payload) == (
        b"before",
        None,
        b"after",
    )
    assert fault in corrupt.error


def test_truncated_archive_reports_error():
    complete, truncated = read_records(
        io.BytesIO(resource(b"whole") + resource(b"cut")[:-3])
    )
    assert (complete.error, truncated.error) == (
        None,
        "the archive ends inside a record",
    )
