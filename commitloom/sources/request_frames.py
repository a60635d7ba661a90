"""Decode captured requests: a varint length prefix, then one Protocol Buffers (proto3) message.

Spark's own protobuf reader is a separate jar that neither strips the length prefix nor reports why
a message is malformed, so the few fields of a request are decoded here, one Arrow batch at a time.
"""

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from commitloom.runtime import make_portable
from commitloom.sources.schemas import SCHEMAS

# Protocol Buffers wire types.
VARINT, FIXED64, BYTES, GROUP_START, GROUP_END, FIXED32 = range(6)

# The request type enum, and the request fields keyed by (field number, wire type).
REQUEST_TYPES = {0: "UNKNOWN", 1: "READ", 2: "COMMIT"}
SCALAR_FIELDS = {
    (1, VARINT): ("uid", lambda value: _to_signed(value, 64)),
    (2, BYTES): ("request_uid", bytes.decode),
    (3, BYTES): ("response_host", bytes.decode),
    (4, VARINT): ("response_port", lambda value: _to_signed(value, 32)),
    (5, BYTES): ("transaction_id", bytes.decode),
    (6, VARINT): (
        "request_type",
        lambda value: REQUEST_TYPES.get(_to_signed(value, 32), "UNKNOWN"),
    ),
}
READ_PAYLOAD = (7, BYTES)
WRITE_PAYLOAD = (8, BYTES)
PAYLOAD_ENTRY = (1, BYTES)
ENTRY_KEY = (1, BYTES)
ENTRY_AMOUNT = (2, FIXED64)

DEFAULTS = {
    "uid": 0,
    "request_uid": "",
    "response_host": "",
    "response_port": 0,
    "transaction_id": "",
    "request_type": "UNKNOWN",
}


class MalformedFrameError(ValueError):
    """Raised when a frame is not exactly one valid request. The message is the reason code."""


def parse_frames(frames: DataFrame) -> DataFrame:
    """Decode each ``raw_frame`` into request columns, or set ``reason`` if it is malformed."""
    fields = StructType.fromDDL(f"reason STRING, {SCHEMAS['requests']}")
    schema = StructType([field for field in fields if field.name not in ("seq", "ts")])
    arrow_type = to_arrow_type(schema)

    def decode_batch(raw_frames: pa.Array) -> pa.Array:
        return pa.array(
            map(decode_frame, raw_frames.to_pylist()), arrow_type, size=len(raw_frames)
        )

    decoded = F.arrow_udf(make_portable(decode_batch), schema)("raw_frame")
    return frames.withColumn("request", decoded).select(*frames.columns, "request.*")


def decode_frame(frame: bytes | None) -> dict:
    """Return the request fields in a frame, or only a ``reason`` if decoding fails."""
    try:
        if not frame:
            raise MalformedFrameError("EMPTY")
        size, start = _decode_varint(frame, 0)
        if start + size != len(frame):
            raise MalformedFrameError(
                "TRUNCATED" if start + size > len(frame) else "TRAILING_BYTES"
            )
        return _decode_request(frame[start:])
    except MalformedFrameError as error:
        return {"reason": str(error)}
    except UnicodeDecodeError:
        return {"reason": "NOT_UTF8"}


def _decode_request(message: bytes) -> dict:
    """Decode a request. Per proto3, the last duplicate scalar wins and duplicate payloads merge."""
    request = dict(DEFAULTS)
    for tag, value in _iter_fields(message):
        if tag in SCALAR_FIELDS:
            name, convert = SCALAR_FIELDS[tag]
            request[name] = convert(value)
        elif tag == READ_PAYLOAD:
            request.setdefault("read_keys", []).extend(
                map(bytes.decode, _decode_entries(value))
            )
        elif tag == WRITE_PAYLOAD:
            request.setdefault("writes", []).extend(map(_write, _decode_entries(value)))
    return request


def _decode_entries(payload: bytes) -> list[bytes]:
    return [value for tag, value in _iter_fields(payload) if tag == PAYLOAD_ENTRY]


def _write(entry: bytes) -> tuple[str, float]:
    key, amount = "", 0.0
    for tag, value in _iter_fields(entry):
        if tag == ENTRY_KEY:
            key = value.decode()
        elif tag == ENTRY_AMOUNT:
            (amount,) = struct.unpack("<d", value)
    return key, amount


def _iter_fields(message: bytes) -> Iterator[tuple[tuple[int, int], int | bytes]]:
    """Yield the tag and raw value of each field, skipping groups, which proto3 does not support."""
    offset, open_groups = 0, []
    while offset < len(message):
        tag, offset = _decode_varint(message, offset)
        field_number, wire_type = tag >> 3, tag & 7
        if not 0 < field_number < 1 << 29 or wire_type > FIXED32:
            raise MalformedFrameError("BAD_TAG")
        if wire_type == GROUP_START:
            open_groups.append(field_number)
        elif wire_type == GROUP_END:
            if not open_groups or open_groups.pop() != field_number:
                raise MalformedFrameError("BAD_TAG")
        else:
            value, offset = _decode_value(message, offset, wire_type)
            if not open_groups:
                yield (field_number, wire_type), value
    if open_groups:
        raise MalformedFrameError("FIELD_OVERRUN")


def _decode_value(
    message: bytes, offset: int, wire_type: int
) -> tuple[int | bytes, int]:
    if wire_type == VARINT:
        return _decode_varint(message, offset)
    if wire_type == BYTES:
        size, offset = _decode_varint(message, offset)
    else:
        size = 8 if wire_type == FIXED64 else 4
    if offset + size > len(message):
        raise MalformedFrameError("FIELD_OVERRUN")
    return message[offset : offset + size], offset + size


def _decode_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(data[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, offset + index + 1
    raise MalformedFrameError("BAD_VARINT")


def _to_signed(value: int, bits: int) -> int:
    sign_bit = 1 << bits - 1
    return (value + sign_bit) % (2 * sign_bit) - sign_bit
