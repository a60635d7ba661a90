"""Transfer order processing: settlement, account ledgers and request generation."""

from pyspark.sql import DataFrame, SparkSession

from commitloom.functions.amounts import TOLERANCE, to_money
from commitloom.functions.sql import exprs
from commitloom.functions.transfers import ADDRESS_HOST, ADDRESS_PORT, ADDRESS_ERROR
from commitloom.operators.joins import lookup, union_by_name
from commitloom.operators.ledger import postings, split_valid_transfers
from commitloom.operators.scan import running_sum, with_running_aggregates
from commitloom.runtime import run_concurrently
from commitloom.sources.inputs import TableLocations, load
from commitloom.sources.scratch import materialize, output_folder, scratch_scope
from commitloom.sources.tables import publish

_BOOKING_ORDER = ("requested_us", "transfer_id")


class BalanceConservationError(RuntimeError):
    """Raised when settlement would change the sum of all balances."""


def settle_transfers(
    spark: SparkSession, data: TableLocations, output: str | None = None
) -> DataFrame:
    """Apply each valid transfer exactly once and write ``closing_balances`` for all accounts.

    Invalid transfers go to ``quarantine``. Nothing is published if the total balance would change.
    """
    output = output_folder(spark, output)
    valid_transfers, invalid_transfers = split_valid_transfers(
        load(spark, data, "transfers")
    )
    opening_balances = _opening_amounts(spark, data)
    with scratch_scope():
        settled = materialize(
            union_by_name(
                opening_balances,
                postings(valid_transfers).select("account_key", "side", "delta"),
            )
            .groupBy("account_key")
            .agg(
                *exprs(
                    "coalesce(max(opening), 0) AS opening",
                    "sum(if(side = 'DEBIT', -delta, 0)) AS debits",
                    "sum(if(side = 'CREDIT', delta, 0)) AS credits",
                    "coalesce(max(opening), 0) + coalesce(sum(delta), 0) AS closing",
                    "count(side) AS n_transfers",
                )
            )
        )
        signed_balances = union_by_name(
            settled.select("closing"),
            opening_balances.selectExpr("-opening AS closing"),
        )
        drift = signed_balances.selectExpr("coalesce(sum(closing), 0)").first()[0]
        if abs(drift) > TOLERANCE:
            raise BalanceConservationError(
                f"Settling would change the sum of all balances by {drift}."
            )
        published, _ = run_concurrently(
            spark,
            lambda: publish(settled, f"{output}/closing_balances"),
            lambda: publish(invalid_transfers, f"{output}/quarantine"),
        )
    return published


def running_balances(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Build each account's ledger: its debits and credits in order, with the running balance."""
    valid_transfers, _ = split_valid_transfers(load(spark, data, "transfers"))
    ledger = with_running_aggregates(
        postings(_with_booking_order(valid_transfers)),
        ["account_key"],
        _BOOKING_ORDER,
        entry_no=running_sum("1"),
        moved=running_sum("delta"),
    )
    return lookup(ledger, _opening_amounts(spark, data), ["account_key"]).selectExpr(
        "transfer_id",
        "side",
        "account_key",
        "entry_no",
        "delta",
        "coalesce(opening, 0) + moved AS balance",
    )


def transfers_to_requests(
    spark: SparkSession, data: TableLocations, output: str | None = None
) -> DataFrame:
    """Convert each valid transfer into the READ and COMMIT requests of its first attempt.

    The COMMIT updates both accounts assuming the READ returned the opening balances. Publishes a
    replayable log to ``requests`` and invalid transfers to ``quarantine``.
    """
    output = output_folder(spark, output)
    valid_transfers, invalid_transfers = split_valid_transfers(
        load(spark, data, "transfers")
    )
    balances = load(spark, data, "balances")

    transfers = _with_booking_order(valid_transfers)
    orders = with_running_aggregates(
        transfers, ["client_address"], _BOOKING_ORDER, caller_no=running_sum("1")
    )
    orders = with_running_aggregates(
        orders, [], _BOOKING_ORDER, like=transfers, order_no=running_sum("1")
    )
    for side in ("source", "target"):
        side_balances = balances.selectExpr(
            f"account_key AS {side}_key", f"amount AS {side}_balance"
        )
        orders = lookup(orders, side_balances, [f"{side}_key"])
    exploded = orders.selectExpr(
        "*", "posexplode(array('READ', 'COMMIT')) AS (step, request_type)"
    )
    attempts = materialize(
        exploded.selectExpr(
            "transfer_id",
            "request_type",
            "client_address",
            "2 * (caller_no - 1) + step AS uid",
            "concat_ws('-', lower(request_type), transfer_id) AS request_uid",
            "concat_ws('-', 'transfer', transfer_id) AS transaction_id",
            "source_key",
            "target_key",
            "if(step = 1, coalesce(source_balance, 0) - amount, NULL) AS source_amount",
            "if(step = 1, coalesce(target_balance, 0) + amount, NULL) AS target_amount",
            "2 * (order_no - 1) + step AS seq",
            "requested_at AS ts",
        )
    )
    run_concurrently(
        spark,
        lambda: publish(_as_request_log(attempts), f"{output}/requests"),
        lambda: publish(invalid_transfers, f"{output}/quarantine"),
    )
    return attempts.drop("seq", "ts")


def parse_client_addresses(
    spark: SparkSession, data: TableLocations, output: str | None = None
) -> DataFrame:
    """Parse client addresses into host and port, reporting any validation errors.

    Transfers with an invalid client address go to ``quarantine``.
    """
    transfers = load(spark, data, "transfers")
    checked = transfers.selectExpr("*", f"{ADDRESS_ERROR} AS problem")
    publish(
        checked.filter("problem IS NOT NULL"),
        f"{output_folder(spark, output)}/quarantine",
    )
    return (
        transfers.groupBy(*exprs("coalesce(client_address, '') AS client_address"))
        .agg(*exprs("count(*) AS n_transfers"))
        .selectExpr(
            "client_address",
            f"{ADDRESS_HOST} AS host",
            f"{ADDRESS_PORT} AS port",
            f"{ADDRESS_ERROR} AS problem",
            "n_transfers",
        )
    )


def _opening_amounts(spark: SparkSession, data: TableLocations) -> DataFrame:
    return load(spark, data, "balances").selectExpr(
        "account_key", f"{to_money('amount')} AS opening"
    )


def _with_booking_order(transfers: DataFrame) -> DataFrame:
    return transfers.selectExpr("*", "unix_micros(requested_at) AS requested_us")


def _as_request_log(attempts: DataFrame) -> DataFrame:
    return attempts.selectExpr(
        "seq",
        "ts",
        "uid",
        "request_uid",
        f"{ADDRESS_HOST} AS response_host",
        f"{ADDRESS_PORT} AS response_port",
        "transaction_id",
        "request_type",
        "if(request_type = 'READ', array(source_key, target_key), NULL) AS read_keys",
        """if(request_type = 'COMMIT', array(
            struct(source_key AS account_key, source_amount AS amount),
            struct(target_key AS account_key, target_amount AS amount)
        ), NULL) AS writes""",
    )
