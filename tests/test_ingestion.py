"""Tests for decoding raw requests. The malformed lines and frames are synthetic."""

import json
import struct
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from commitloom.plans import (
    commit_verdicts,
    ingest_request_frames,
    ingest_request_lines,
)
from commitloom.sources.request_frames import DEFAULTS, decode_frame
from commitloom.sources.tables import read_table
from tests.building import field, length_prefixed, encode_varint, write_tables
from tests.comparing import sort_rows, collect_sorted_rows

VALID_LINES = [
    "{}",
    ' \t{"type":"READ","transactionId":"t","readPayload":{"key":["a",null,"a","\\u00e9\\n"]}}\n',
    '{"uid":"-9223372036854775808","responsePort":-2147483648,"type":"read","UID":[]}',
    '{"uid":9223372036854775807,"requestUid":null,"readPayload":{},"writePayload":null}',
    '{"readPayload":{"key":null,"extra":{"key":7}},"writePayload":{"keyValue":[]}}',
    '{"type":"COMMIT","transactionId":"t","writePayload":{"keyValue":[{"key":"a","value":1e-7},'
    '{"value":3},{"key":"b"},null,{"key":"c","value":220.89000000000001}]}}',
    '{"writePayload":{"keyValue":[{"key":"w","value":2}]},"readPayload":{"key":["r"]}}',
    '{"type":"READ","x":1,"x":2}',
    '{"type":"READ","meta":{"a":1,"a":2},"readPayload":{"y":0,"key":["a"],"y":0}}',
    '{"uid":1,"uid":2}',
]
INVALID_LINES = {
    None: "EMPTY",
    " \t": "EMPTY",
    '{"uid":1': "MALFORMED_JSON",
    "{'uid':1}": "MALFORMED_JSON",
    "{} x": "MALFORMED_JSON",
    "{}{}": "MALFORMED_JSON",
    "{},{}": "MALFORMED_JSON",
    "{},1]": "MALFORMED_JSON",
    '{"writePayload":{"keyValue":[{"value":NaN}]}}': "MALFORMED_JSON",
    "null": "NOT_AN_OBJECT",
    "[{}]": "NOT_AN_OBJECT",
    '"{}"': "NOT_AN_OBJECT",
    '{"uid":9223372036854775808}': "WRONG_TYPE: uid",
    '{"uid":"9223372036854775808"}': "WRONG_TYPE: uid",
    '{"uid":" 1"}': "WRONG_TYPE: uid",
    '{"uid":1.5}': "WRONG_TYPE: uid",
    '{"uid":true}': "WRONG_TYPE: uid",
    '{"responsePort":"80"}': "WRONG_TYPE: responsePort",
    '{"responsePort":2147483648}': "WRONG_TYPE: responsePort",
    '{"requestUid":7}': "WRONG_TYPE: requestUid",
    '{"type":1}': "WRONG_TYPE: type",
    '{"readPayload":[]}': "WRONG_TYPE: readPayload",
    '{"readPayload":{"key":"a"}}': "WRONG_TYPE: readPayload",
    '{"readPayload":{"key":["a",1]}}': "WRONG_TYPE: readPayload",
    '{"writePayload":{"keyValue":{}}}': "WRONG_TYPE: writePayload",
    '{"writePayload":{"keyValue":[1]}}': "WRONG_TYPE: writePayload",
    '{"writePayload":{"keyValue":[{"value":"1"}]}}': "WRONG_TYPE: writePayload",
}


def entry_rows(record_id, received_us, request):
    """Return the expected output rows for a decoded request. None denotes an invalid request."""
    if request is None:
        return [(record_id, 0, received_us // 1000, False, *[None] * 9)]
    keys = request.get("read_keys")
    entries = [(key, None) for key in keys or []] + request.get("writes", [])
    common_fields = (
        received_us // 1000,
        True,
        *(request[name] for name in DEFAULTS),
        keys is not None,
    )
    indexed_entries = list(enumerate(entries, 1)) or [(0, (None, None))]
    return [(record_id, pos, *common_fields, *entry) for pos, entry in indexed_entries]


def expected_rows(path, decode):
    table = pq.read_table(path)
    rows = zip(
        table[0].to_pylist(), table[1].cast("int64").to_pylist(), table[2].to_pylist()
    )
    return sort_rows(
        row
        for record_id, received_us, raw in rows
        for row in entry_rows(record_id, received_us, decode(raw))
    )


def decode_with_json_module(line):
    def validate_or_default(value, *types):
        if value is not None and type(value) not in types:
            raise TypeError
        return types[0]() if value is None else value

    if line in INVALID_LINES:
        return None
    try:
        fields = validate_or_default(json.loads(line), dict)
        request_type = validate_or_default(fields.get("type"), str)
        port = validate_or_default(fields.get("responsePort"), int)
        keys = validate_or_default(
            validate_or_default(fields.get("readPayload"), dict).get("key"), list
        )
        writes = validate_or_default(
            validate_or_default(fields.get("writePayload"), dict).get("keyValue"), list
        )
        writes = [validate_or_default(entry, dict) for entry in writes]
        struct.pack("<i", port)
        return {
            "uid": int(validate_or_default(fields.get("uid"), int, str)),
            "request_uid": validate_or_default(fields.get("requestUid"), str),
            "response_host": validate_or_default(fields.get("responseHost"), str),
            "response_port": port,
            "transaction_id": validate_or_default(fields.get("transactionId"), str),
            "request_type": (
                request_type if request_type in ("READ", "COMMIT") else "UNKNOWN"
            ),
            "read_keys": (
                None
                if fields.get("readPayload") is None
                else [validate_or_default(k, str) for k in keys]
            ),
            "writes": [
                (
                    validate_or_default(w.get("key"), str),
                    float(validate_or_default(w.get("value"), float, int)),
                )
                for w in writes
            ],
        }
    except (TypeError, ValueError, struct.error):
        return None


@pytest.fixture(scope="module")
def decode_with_protobuf():
    descriptors = pytest.importorskip("google.protobuf.descriptor_pb2")
    factory = pytest.importorskip("google.protobuf.message_factory")
    errors = pytest.importorskip("google.protobuf.message")

    def make_descriptor(name, *fields):
        return {
            "name": name,
            "field": [{"number": n, **field} for n, field in enumerate(fields, 1)],
        }

    field_types = ["INT64", "STRING", "STRING", "INT32", "STRING", "INT32"]
    message_types = [
        make_descriptor(
            "Write",
            {"name": "key", "type": "TYPE_STRING"},
            {"name": "value", "type": "TYPE_DOUBLE"},
        ),
        make_descriptor(
            "Keys", {"name": "items", "type": "TYPE_STRING", "label": "LABEL_REPEATED"}
        ),
        make_descriptor(
            "Writes",
            {"name": "items", "type_name": ".Write", "label": "LABEL_REPEATED"},
        ),
        make_descriptor(
            "Request",
            *(
                {"name": name, "type": f"TYPE_{field_type}"}
                for name, field_type in zip(DEFAULTS, field_types)
            ),
            {"name": "keys", "type_name": ".Keys"},
            {"name": "writes", "type_name": ".Writes"},
        ),
    ]
    file_proto = descriptors.FileDescriptorProto(
        name="request", syntax="proto3", message_type=message_types
    )
    request_class = factory.GetMessages([file_proto])["Request"]

    def decode(frame):
        body = next(
            (
                frame[n:]
                for n in (1, 2, 3)
                if frame and length_prefixed(frame[n:]) == frame
            ),
            None,
        )
        try:
            parsed = request_class.FromString(body)
        except (errors.DecodeError, TypeError):
            return None
        return {name: getattr(parsed, name) for name in DEFAULTS} | {
            "request_type": {1: "READ", 2: "COMMIT"}.get(
                parsed.request_type, "UNKNOWN"
            ),
            "read_keys": list(parsed.keys.items) if parsed.HasField("keys") else None,
            "writes": [(write.key, write.value) for write in parsed.writes.items],
        }

    return decode


def test_line_ingestion_routes_each_line_to_one_table_and_is_idempotent(
    spark, tmp_path
):
    lines = [
        {"line_id": index, "received_at": index * 1_200_000_000 - 1, "raw_line": line}
        for index, line in enumerate([*VALID_LINES, *INVALID_LINES])
    ]
    data_dir = write_tables(tmp_path, request_lines=lines)
    output_dir = tmp_path / "out"
    ingest_request_lines(spark, data_dir, output_dir)
    result_df = ingest_request_lines(spark, data_dir, output_dir)

    assert collect_sorted_rows(result_df) == expected_rows(
        f"{data_dir}/request_lines.parquet", decode_with_json_module
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys", None) is None
    quarantine_df = read_table(spark, output_dir / "quarantine").select(
        "raw_line", "reason"
    )
    assert collect_sorted_rows(quarantine_df) == sort_rows(INVALID_LINES.items())
    requests_df = read_table(spark, output_dir / "requests")
    assert {Path(file).parts[-3:-1] for file in requests_df.inputFiles()} == {
        ("date=1969-12-31", "hour=23"),
        ("date=1970-01-01", "hour=0"),
        ("date=1970-01-01", "hour=1"),
        ("date=1970-01-01", "hour=2"),
    }
    verdicts_df = commit_verdicts(spark, {"requests": output_dir / "requests"})
    assert collect_sorted_rows(verdicts_df.select("transaction_id", "status")) == [
        ("t", 200)
    ]


def test_sample_lines_match_the_json_module(spark, samples):
    expected = expected_rows(
        samples / "sf0.1/request_lines.parquet", decode_with_json_module
    )
    assert (
        collect_sorted_rows(ingest_request_lines(spark, samples / "sf0.1")) == expected
    )


def test_sample_frames_match_the_protobuf_library(spark, samples, decode_with_protobuf):
    expected = expected_rows(
        samples / "sf0.1/request_frames.parquet", decode_with_protobuf
    )
    assert (
        collect_sorted_rows(ingest_request_frames(spark, samples / "sf0.1")) == expected
    )


def test_corrupted_frames_match_the_protobuf_library(decode_with_protobuf):
    rng = Random(5)
    write = field(1, field(1, b"key") + field(2, 2.5))
    body = field(1, 7) + field(3, b"host") + field(6, 2)
    body += field(7, field(1, b"a")) + field(8, write)
    for _ in range(5_000):
        corrupted = bytearray(body)
        for _ in range(rng.randint(1, 2)):
            corrupted[rng.randrange(len(body))] = rng.randrange(256)
        frame = length_prefixed(bytes(corrupted))
        decoded = decode_frame(frame)
        actual = entry_rows(0, 0, None if "reason" in decoded else decoded)
        assert repr(actual) == repr(
            entry_rows(0, 0, decode_with_protobuf(frame))
        ), frame


def test_decodes_frame_with_repeated_unknown_and_negative_fields():
    unknown_group = (
        encode_varint(20 << 3 | 3) + field(1, 99) + encode_varint(20 << 3 | 4)
    )
    parts = [
        field(7, field(1, b"a")),
        field(1, 1),
        field(1, -2),
        field(4, -3),
        field(6, 9),
    ]
    parts += [
        unknown_group,
        field(15, b"\xff"),
        field(7, field(1, "é".encode())),
        field(8, field(1, b"")),
    ]
    assert decode_frame(length_prefixed(b"".join(parts))) == DEFAULTS | {
        "uid": -2,
        "response_port": -3,
        "read_keys": ["a", "é"],
        "writes": [("", 0.0)],
    }


def test_malformed_frames_are_quarantined_with_a_reason(spark, tmp_path):
    malformed_frames = {
        None: "EMPTY",
        b"": "EMPTY",
        b"\x80": "BAD_VARINT",
        length_prefixed(field(2, b"token"))[:-1]: "TRUNCATED",
        length_prefixed(field(2, b"token")) + b"\x00": "TRAILING_BYTES",
        length_prefixed(field(2, b"token")[:-1]): "FIELD_OVERRUN",
        length_prefixed(field(7, field(1, b"\xc3\x28"))): "NOT_UTF8",
        length_prefixed(field(0, 1)): "BAD_TAG",
    }
    frames = [
        {"frame_id": index, "received_at": 0, "raw_frame": frame}
        for index, frame in enumerate([length_prefixed(b""), *malformed_frames])
    ]
    result_df = ingest_request_frames(
        spark, write_tables(tmp_path, request_frames=frames), tmp_path
    )
    assert collect_sorted_rows(result_df.filter("is_valid")) == entry_rows(
        0, 0, DEFAULTS
    )
    quarantine_df = read_table(spark, tmp_path / "quarantine").select(
        "raw_frame", "reason"
    )
    assert collect_sorted_rows(quarantine_df) == sort_rows(malformed_frames.items())


@pytest.mark.parametrize("job", [ingest_request_lines, ingest_request_frames])
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()
