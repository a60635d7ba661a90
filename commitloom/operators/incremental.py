"""Validation and state storage for jobs that process the log in incremental batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitloom.functions.requests import REFERENCED_KEYS
from commitloom.operators.gather import gather, gather_resolved
from commitloom.operators.joins import union_by_name
from commitloom.operators.validator import decide_by_time, decide_by_version
from commitloom.runtime import run_concurrently
from commitloom.sources.balance_store import BalanceStore
from commitloom.sources.keyed import KeyedTable
from commitloom.sources.schemas import SCHEMAS
from commitloom.sources.scratch import materialize
from commitloom.sources.steps import StepTable

VERDICT_SCHEMA = (
    "seq BIGINT, transaction_id STRING, commit_ms BIGINT, status INT, reason STRING"
)

_REPLY_TO_COLUMNS = ("uid", "request_uid", "response_host", "response_port")

_GATHER_BY_TABLE = {"requests": gather, "resolved_requests": gather_resolved}
_DECIDE_BY_TABLE = {"requests": decide_by_time, "resolved_requests": decide_by_version}


def _select_keys_by_time(gathered: DataFrame) -> DataFrame:
    """Select the keys referenced at or before the batch's first commit.

    Earlier batches wrote nothing after that commit, so later requests cannot conflict with them.
    """
    first_commit_ms = gathered.selectExpr("min(commit_ms)").first()[0]
    conflict_candidates = gathered.filter(F.col("ts_ms") <= F.lit(first_commit_ms))
    return conflict_candidates.selectExpr(f"explode({REFERENCED_KEYS}) AS account_key")


def _select_keys_by_version(gathered: DataFrame) -> DataFrame:
    return gathered.selectExpr("explode(kvs.account_key) AS account_key")


# Selectors for the keys whose last write before a batch can affect that batch's verdicts.
_SELECT_KEYS_BY_TABLE = {
    "requests": _select_keys_by_time,
    "resolved_requests": _select_keys_by_version,
}


class OpenReadStore(KeyedTable):
    """State store for the READs that no COMMIT has closed yet.

    A read is stored with ``n`` = 1 when it is left open and with -1 when it is closed, so a step
    does not need to touch abandoned reads.
    """

    def __init__(self, spark: SparkSession, path: str, log_table: str = "requests"):
        key_cols = ["transaction_id", "seq"]
        merge_exprs = ["any_value(request) AS request", "sum(n) AS n"]
        schema = f"transaction_id STRING, seq BIGINT, request STRUCT<{SCHEMAS[log_table]}>, n BIGINT"
        super().__init__(spark, path, schema, key_cols, merge_exprs, keep="n <> 0")
        self._gather = _GATHER_BY_TABLE[log_table]

    def gather(
        self, step: int, requests: DataFrame, drop_cols: Sequence[str] = ()
    ) -> tuple[DataFrame, DataFrame]:
        """Gather the next batch together with the stored reads of the transactions it commits.

        Returns the requests of the committed transactions, excluding ``drop_cols``, and the
        changes to upsert for this step, which contain the full requests.
        """
        committing_ids = requests.filter("request_type = 'COMMIT'").select(
            "transaction_id"
        )
        stored_reads = self.read(step, matching=committing_ids).selectExpr(
            "request.*", "true AS was_held"
        )
        is_change = "isnull(commit_seq) = isnull(was_held)"
        request_cols = ", ".join(requests.columns)
        # Gathering scans its input three times, so materialize the stored reads to look them up once.
        gathered = materialize(
            self._gather(
                union_by_name(
                    requests, materialize(stored_reads, requests.sparkSession)
                )
            )
            .selectExpr(
                "*", f"if({is_change}, struct({request_cols}), NULL) AS request"
            )
            .drop(*drop_cols)
        )
        changes = gathered.filter(is_change).selectExpr(
            "transaction_id", "seq", "request", "if(was_held, -1, 1) AS n"
        )
        return (
            gathered.filter("commit_seq IS NOT NULL").drop("was_held", "request"),
            changes,
        )


class IncrementalValidator:
    """Validates consecutive batches of a log, producing the same verdicts as a full run.

    The open READs and the last accepted write of every key are persisted under ``state_path``
    between batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_path: str,
        verdicts_path: str,
        log_table: str = "requests",
    ):
        self._spark = spark
        self._decide = _DECIDE_BY_TABLE[log_table]
        self._keys = _SELECT_KEYS_BY_TABLE[log_table]
        self.open_reads = OpenReadStore(spark, f"{state_path}/open_reads", log_table)
        self.last_writes = BalanceStore(spark, f"{state_path}/last_writes")
        self.verdicts = StepTable(spark, verdicts_path, VERDICT_SCHEMA)

    def decide(
        self, step: int, requests: DataFrame, rejections: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Validate the next batch and return its durably stored verdicts and its accepted writes.

        ``rejections`` holds verdicts reached without validation, to be stored with the others.
        """
        gathered, read_changes = self.open_reads.gather(
            step, requests, _REPLY_TO_COLUMNS
        )
        keys = self._keys(gathered)
        decisions = self._decide(gathered, self.last_writes.read(step, matching=keys))
        verdicts, writes = decisions.verdicts(), decisions.accepted_writes()
        if rejections is not None:
            verdicts = verdicts.unionByName(rejections)
        stored_verdicts, stored_writes, *_ = run_concurrently(
            self._spark,
            lambda: self.verdicts.write(step, verdicts),
            lambda: materialize(writes),
            lambda: self.last_writes.apply(step, writes),
            lambda: self.open_reads.upsert(step, read_changes),
        )
        return stored_verdicts, stored_writes
