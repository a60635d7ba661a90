"""Status codes and SQL expressions for classifying and parsing request log rows."""

STATUS_READ_OK = 0
STATUS_ACCEPTED = 200
STATUS_REJECTED = 412

# Sentinel version returned for a key that is not in the store.
MISSING_STAMP = -(2**63)

TS_MS = "unix_millis(ts)"

IS_READ = "(request_type = 'READ')"
IS_LOOKUP = "(request_type = 'READ' AND read_keys IS NOT NULL)"
# Requests are routed by payload, so a COMMIT with a read payload never reaches the validator.
IS_COMMIT = "(request_type = 'COMMIT' AND read_keys IS NULL)"
HAS_TRANSACTION_ID = "(transaction_id <> '')"
EXPECTS_RESPONSE = "(request_uid <> '')"

NORMALIZED_TYPE = "if(request_type IN ('READ', 'COMMIT'), request_type, 'UNKNOWN')"

ROUTE = "if(read_keys IS NULL, 'DIRECT', 'LOOKUP')"

REQUEST_ERROR = f"""
    CASE
        WHEN {NORMALIZED_TYPE} = 'UNKNOWN' THEN 'UNKNOWN_TYPE'
        WHEN request_type = 'COMMIT' AND read_keys IS NOT NULL THEN 'COMMIT_WITH_READ_PAYLOAD'
        WHEN request_type = 'READ' AND read_keys IS NULL THEN 'READ_WITHOUT_PAYLOAD'
    END
"""

DESTINATION = "concat(coalesce(response_host, ''), ':', coalesce(response_port, 0))"

# Derive missing IDs from the request so that replays are deterministic.
# The sequence number ensures uniqueness; the hash avoids collisions with client-supplied IDs.
ASSIGNED_TRANSACTION_ID = f"""
    if({HAS_TRANSACTION_ID}, transaction_id, concat('auto-', seq, '-', hex(xxhash64(seq, ts))))
"""

# Account keys from the payload that matches the request type.
REFERENCED_KEYS = """
    CASE request_type WHEN 'READ' THEN read_keys WHEN 'COMMIT' THEN writes.account_key END
"""


def enumerate_entries(payload: str, *fields: str) -> str:
    """Map a payload to an array of structs with a 1-based ``pos`` followed by ``fields``.

    Each field is a SQL expression over ``entry``. One must be named ``account_key``; entries where
    it is null are dropped.
    """
    numbered = (
        f"transform({payload}, (entry, i) -> struct(i + 1 AS pos, {', '.join(fields)}))"
    )
    return (
        f"coalesce(filter({numbered}, entry -> entry.account_key IS NOT NULL), array())"
    )


def enumerate_write_entries(*extra_fields: str) -> str:
    """Enumerate the entries of a write payload, defaulting null amounts to 0."""
    fields = ("entry.account_key AS account_key", "coalesce(entry.amount, 0) AS amount")
    return enumerate_entries("writes", *fields, *extra_fields)
