"""Small helpers for writing DataFrame code with SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LONG = -(2**63)
MAX_LONG = 2**63 - 1


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for methods that have no ``selectExpr`` equivalent."""
    return [F.expr(expression) for expression in expressions]
