"""Monetary amounts, stored as doubles but summed as decimals so totals are order-independent."""

from decimal import Decimal

MONEY = "DECIMAL(38, 6)"
MAX_AMOUNT = 1e15

# Maximum absolute difference at which two totals are considered equal.
TOLERANCE = Decimal("0.0001")


def is_valid_amount(amount: str) -> str:
    """Build a bounds check for an amount. NaN fails because Spark orders it above all numbers."""
    return f"abs({amount}) <= {MAX_AMOUNT}D"


def to_money(amount: str) -> str:
    """Cast an amount to a decimal with scale 6, replacing null and invalid amounts with 0."""
    return f"CAST(if({is_valid_amount(amount)}, {amount}, 0) AS {MONEY})"
