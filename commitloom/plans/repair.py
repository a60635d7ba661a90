"""Repair the store after a faulty run so that it is consistent with the requested transfers."""

from pyspark.sql import DataFrame, SparkSession

from commitloom.functions.amounts import to_money
from commitloom.functions.sql import exprs
from commitloom.functions.versions import HAS_VALID_STAMP, STORED_AMOUNT, STORED_STAMP
from commitloom.operators.joins import union_by_name
from commitloom.operators.ledger import postings, split_valid_transfers
from commitloom.operators.scan import deduplicate_by_key
from commitloom.operators.versions import as_balances
from commitloom.plans.reconciliation import transfer_fates
from commitloom.plans.transfers import BalanceConservationError
from commitloom.runtime import run_concurrently
from commitloom.sources.inputs import TableLocations, load
from commitloom.sources.scratch import materialize, output_folder, scratch_scope
from commitloom.sources.tables import publish


def repair_store(
    spark: SparkSession, data: TableLocations, output: str | None = None
) -> DataFrame:
    """Correct the store so that each applied or confirmed transfer is counted exactly once.

    All other changes since the opening balances, including manual edits, are reverted. Publishes
    ``corrections``, the equivalent versioned store ``writes``, the repaired ``balances``, and the
    valid pending ``transfers``. Nothing is published unless the corrections restore the opening
    total. Returns the corrections.
    """
    output = output_folder(spark, output)
    balances = load(spark, data, "balances")
    valid_transfers, _ = split_valid_transfers(load(spark, data, "transfers"))
    opening_balances = balances.selectExpr(
        "account_key", f"{to_money('amount')} AS delta"
    )
    with scratch_scope():
        outcomes = transfer_fates(spark, data)
        committed_ids = materialize(
            outcomes.filter("n_applied + n_confirmed > 0").select("transfer_id")
        )
        expected_balances = (
            union_by_name(
                opening_balances,
                postings(valid_transfers.join(committed_ids, "transfer_id")),
            )
            .groupBy("account_key")
            .agg(*exprs("sum(delta) AS due"))
        )
        accounts = materialize(
            _faulty_store(balances, load(spark, data, "store_writes"))
            .join(expected_balances, "account_key", "full")
            .selectExpr(
                *balances.columns,
                f"{to_money('amount')} AS old_amount",
                "stamp AS old_stamp",
                "nvl(due, 0) AS new_amount",
                "greatest(stamp, 0) + 1 AS new_stamp",
                "new_amount - old_amount AS correction",
            )
        )
        deltas = union_by_name(
            accounts.selectExpr("-old_amount - correction AS delta"), opening_balances
        )
        if drift := deltas.selectExpr("-sum(delta)").first()[0]:
            raise BalanceConservationError(
                f"The repaired store would be off by {drift}."
            )

        mismatched_accounts = accounts.filter("correction <> 0").drop(
            "amount", "write_time_us"
        )
        writes = mismatched_accounts.selectExpr(
            "account_key", "double(new_amount) AS amount", "new_stamp AS stamp"
        )
        unchanged_balances = accounts.filter("correction = 0").select(*balances.columns)
        writes_with_ids = writes.selectExpr(
            "xxhash64(account_key, stamp) AS write_id", "*"
        )
        corrections, *_ = run_concurrently(
            spark,
            lambda: publish(mismatched_accounts, f"{output}/corrections"),
            lambda: publish(writes_with_ids, f"{output}/writes"),
            lambda: publish(
                union_by_name(unchanged_balances, as_balances(writes)),
                f"{output}/balances",
            ),
            lambda: publish(
                valid_transfers.join(committed_ids, "transfer_id", "left_anti"),
                f"{output}/transfers",
            ),
        )
    return corrections


def _faulty_store(balances: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the latest balance and ``stamp`` for each account after applying the write feed."""
    valid_writes = writes.filter(HAS_VALID_STAMP).selectExpr(
        "account_key", f"{STORED_AMOUNT} AS amount", "stamp", "write_id"
    )
    opening_balances = balances.selectExpr("*", f"{STORED_STAMP} AS stamp")
    records = union_by_name(
        opening_balances, as_balances(valid_writes, "stamp", "write_id")
    )
    return deduplicate_by_key(records, ["account_key"], prefer=["~stamp", "write_id"])
