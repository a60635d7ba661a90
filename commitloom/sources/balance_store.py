"""The balance table maintained by the streaming jobs and the hourly replay."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from commitloom.functions.versions import (
    LAST_WRITE_WINS_AGGS,
    STORED_AMOUNT,
    STORED_STAMP,
    WRITE_TIME_US,
)
from commitloom.sources.keyed import KeyedTable

STORE_SCHEMA = "account_key STRING, amount DOUBLE, stamp BIGINT, n_writes BIGINT"


class Store(Protocol):
    """Balance store interface required by the service, independent of the storage backend."""

    def start_from(self, balances: DataFrame) -> None:
        """Initialize the store with the opening balances. No-op if it already exists."""

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current ``amount`` and ``stamp`` for each matching ``account_key``."""

    def apply(self, step: int, writes: DataFrame) -> object:
        """Upsert a step's writes, keeping the latest version per key.

        The last step may be retried.
        """


class BalanceStore(KeyedTable):
    """Keyed table holding the latest version and write count of each account."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, STORE_SCHEMA, ["account_key"], LAST_WRITE_WINS_AGGS
        )

    def start_from(self, balances: DataFrame) -> None:
        """Initialize the store with the opening balances. No-op if it already exists."""
        seed_exprs = (
            f"{STORED_AMOUNT} AS amount",
            f"{STORED_STAMP} AS stamp",
            "0 AS n_writes",
        )
        self.seed(balances.selectExpr("account_key", *seed_exprs))

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current version for each matching ``account_key``."""
        return self.read(matching=keys)

    def apply(self, step: int, writes: DataFrame) -> DataFrame:
        """Upsert a step's versioned writes and return that step's latest write per key."""
        return self.upsert(
            step, self._merged(writes.selectExpr("*", "1 AS n_writes", "0 AS step"))
        )

    def as_balances(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows in the balance table schema, optionally filtered to ``keys``."""
        current = self.read(matching=keys)
        return current.selectExpr(
            "account_key", "amount", f"{WRITE_TIME_US} AS write_time_us"
        )
