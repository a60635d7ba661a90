"""Explicit schemas for the input tables. Schemas are never inferred from the files.

The first column of every log is its position. Delivery is at least once, so rows that share a
position are duplicates.
"""

SCHEMAS = {
    # The service's raw log of READ and COMMIT requests.
    "requests": """
        seq BIGINT, ts TIMESTAMP, uid BIGINT, request_uid STRING, response_host STRING,
        response_port INT, transaction_id STRING, request_type STRING, read_keys ARRAY<STRING>,
        writes ARRAY<STRUCT<account_key: STRING, amount: DOUBLE>>
    """,
    # Requests whose reads are already resolved and include the version that was read.
    "resolved_requests": """
        seq BIGINT, ts TIMESTAMP, transaction_id STRING, request_uid STRING, request_type STRING,
        kvs ARRAY<STRUCT<account_key: STRING, amount: DOUBLE, stamp: BIGINT>>
    """,
    # Unparsed requests, as JSON text and as length-prefixed Protocol Buffers messages.
    "request_lines": "line_id BIGINT, received_at TIMESTAMP, raw_line STRING",
    "request_frames": "frame_id BIGINT, received_at TIMESTAMP, raw_frame BINARY",
    # Heartbeats advance event time when no requests arrive.
    "heartbeats": "heartbeat_no INT, ts TIMESTAMP",
    # The store, one row per account, and the feed of single-key writes sent to it.
    "balances": "account_key STRING, amount DOUBLE, write_time_us BIGINT",
    "store_writes": """
        write_id BIGINT, applied_at TIMESTAMP, account_key STRING, amount DOUBLE, stamp BIGINT,
        transaction_id STRING
    """,
    # Money transfer orders, and the client-side logs of their calls and responses.
    "transfers": """
        transfer_id BIGINT, requested_at TIMESTAMP, client_address STRING, source_key STRING,
        target_key STRING, amount DOUBLE
    """,
    "client_calls": """
        call_id BIGINT, sent_at TIMESTAMP, request_uid STRING, transfer_id BIGINT,
        response_host STRING, response_port INT, request_type STRING, transaction_id STRING
    """,
    "responses": """
        response_id BIGINT, received_at TIMESTAMP, request_uid STRING, status INT,
        transaction_id STRING, kvs ARRAY<STRUCT<account_key: STRING, amount: DOUBLE>>
    """,
}


def quarantine_schema(table: str) -> str:
    """Return the schema for a table's quarantined rows: its own columns plus ``reason``."""
    return f"{SCHEMAS[table]}, reason STRING"
