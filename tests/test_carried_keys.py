"""Tests that last-write state is carried across batches and slices only if it can affect a verdict."""

from commitloom.operators.incremental import IncrementalValidator
from commitloom.operators.validator import validate_requests
from commitloom.sources.scratch import IterationState
from tests.building import commit, make_dataframe, read
from tests.comparing import collect_sorted_rows


def test_batch_looks_up_only_keys_active_at_its_start(spark, tmp_path, monkeypatch):
    validator = IncrementalValidator(spark, f"{tmp_path}/state", f"{tmp_path}/verdicts")
    first_batch = [
        read(1, 1, "held", "a"),
        read(2, 2, "t", "x"),
        commit(3, 9, "t", a=1, b=1, c=1),
    ]
    validator.decide(0, make_dataframe(spark, "requests", first_batch))
    original_read = validator.last_writes.read
    fetched_keys = []

    def read_spy(*args, **kwargs):
        df = original_read(*args, **kwargs)
        fetched_keys.extend(row.account_key for row in df.collect())
        return df

    monkeypatch.setattr(validator.last_writes, "read", read_spy)
    second_batch = [
        read(4, 9, "tie", "x"),
        commit(5, 9, "tie", b=2),
        commit(6, 10, "held", y=2),
    ]
    second_batch += [read(7, 10, "fresh", "c"), commit(8, 11, "fresh", c=2)]
    verdicts_df, _ = validator.decide(
        1, make_dataframe(spark, "requests", second_batch)
    )
    expected = [(5, "WRITE_CONFLICT"), (6, "STALE_READ"), (8, "OK")]
    assert collect_sorted_rows(verdicts_df.select("seq", "reason")) == expected
    assert sorted(fetched_keys) == ["a", "b"]


def test_slices_exchange_only_keys_active_across_boundaries(sliced_spark, monkeypatch):
    original_replace = IterationState.replace
    state_row_counts = []

    def replace_spy(state, df):
        stored_df = original_replace(state, df)
        state_row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(IterationState, "replace", replace_spy)
    requests = [read(2 * n, 10 * n, f"t{n}", f"k{n}") for n in range(400)]
    requests += [
        commit(2 * n + 1, 10 * n + 1, f"t{n}", **{f"k{n}": 1}) for n in range(400)
    ]
    requests += [read(-1, 0, "long", "k7"), commit(800, 4_000, "long", other=1)]
    rejections_df = validate_requests(
        make_dataframe(sliced_spark, "requests", requests)
    ).rejections
    assert collect_sorted_rows(rejections_df) == [(800, "STALE_READ")]
    assert max(state_row_counts) < 20
