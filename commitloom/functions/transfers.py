"""Validation rules for transfer orders and their ``host:port`` client addresses."""

from commitloom.functions.amounts import is_valid_amount

# Error code for an invalid order, which clients skip; null if the order is valid.
TRANSFER_ERROR = f"""
    CASE
        WHEN source_key IS NULL OR target_key IS NULL THEN 'MISSING_KEY'
        WHEN source_key = target_key THEN 'SAME_ACCOUNT'
        WHEN amount IS NULL THEN 'MISSING_AMOUNT'
        WHEN NOT {is_valid_amount("amount")} THEN 'UNUSABLE_AMOUNT'
    END
"""

_HOST = "split_part(client_address, ':', 1)"
_PORT_TEXT = "split_part(client_address, ':', 2)"
_PORT = f"if({_PORT_TEXT} RLIKE '[^0-9]', NULL, try_cast({_PORT_TEXT} AS INT))"

# Error code for an address that cannot receive a response; null if the address is valid.
ADDRESS_ERROR = f"""
    CASE
        WHEN coalesce(client_address, '') = '' THEN 'MISSING'
        WHEN size(split(client_address, ':')) <> 2 THEN 'NOT_TWO_PARTS'
        WHEN {_HOST} = '' THEN 'EMPTY_HOST'
        WHEN coalesce({_PORT}, 0) NOT BETWEEN 1 AND 65535 THEN 'BAD_PORT'
    END
"""

ADDRESS_HOST = f"if({ADDRESS_ERROR} IS NULL, {_HOST}, NULL)"
ADDRESS_PORT = f"if({ADDRESS_ERROR} IS NULL, {_PORT}, NULL)"
