"""Double-entry bookkeeping for transfers."""

from pyspark.sql import DataFrame

from commitloom.functions.amounts import to_money
from commitloom.functions.requests import STATUS_ACCEPTED
from commitloom.functions.sql import exprs
from commitloom.functions.transfers import TRANSFER_ERROR


def split_valid_transfers(transfers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid transfers, and the invalid ones with the ``reason`` for skipping them."""
    validated = transfers.selectExpr("*", f"{TRANSFER_ERROR} AS reason")
    return validated.filter("reason IS NULL").drop("reason"), validated.filter(
        "reason IS NOT NULL"
    )


def postings(transfers: DataFrame) -> DataFrame:
    """Return a DEBIT and a CREDIT row per transfer, each with its ``account_key`` and ``delta``."""
    stack_expr = "stack(2, 'DEBIT', source_key, -moved, 'CREDIT', target_key, moved)"
    return transfers.selectExpr("*", f"{to_money('amount')} AS moved").selectExpr(
        "* EXCEPT (source_key, target_key, amount, moved)",
        f"{stack_expr} AS (side, account_key, delta)",
    )


def net_accepted_transfers(transfers: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return each account's net change from accepted transfers, joining verdicts on ``seq``."""
    accepted = verdicts.filter(f"status = {STATUS_ACCEPTED}").select("seq", "commit_ms")
    return (
        postings(transfers.join(accepted, "seq"))
        .groupBy("account_key")
        .agg(
            *exprs(
                "sum(delta) AS amount",
                "max(commit_ms) AS stamp",
                "count(*) AS n_transfers",
            )
        )
    )
