"""Tables that show a write whole or not at all, and the account store on top of them."""

import pytest
from pyspark.sql import DataFrameWriter

from paysift.operators.accounts import AccountStore
from paysift.operators.features import account_partials
from paysift.plans import accounts as plans
from paysift.schemas import INGESTION_LOG, LANDING_LINES, TRANSACTIONS
from paysift.sources.committed import CommittedTable
from paysift.sources.tables import read_if_present

HEADER = "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n int")


def stop_at_write(monkeypatch, count):
    """Make the given write of Parquet files fail, as if the job had been stopped there."""
    real, left = DataFrameWriter.parquet, [count]

    def write(self, *args, **kwargs):
        left[0] -= 1
        if left[0] == 0:
            raise KeyboardInterrupt
        return real(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write)


def test_slots_keys_and_replacement(spark, tmp_path):
    table = CommittedTable(spark, str(tmp_path / "t"), "n int")
    assert table.read().collect() == []
    assert table.write(numbers(spark, 1), "a", key="one") and not table.write(numbers(spark, 9), "a", key="one")
    table.write(numbers(spark, 2), "a")
    table.write(numbers(spark, 3), "b")
    assert sorted(r.n for r in table.read().collect()) == [1, 2, 3]
    table.write(numbers(spark), "a", replace=True)  # replacing by no rows empties the slot
    assert [r.n for r in table.read().collect()] == [3] and table.read("a").isEmpty()
    assert not table.write(numbers(spark, 9), "a", key="one")


def test_a_stopped_write_leaves_no_trace(spark, tmp_path, monkeypatch):
    table = CommittedTable(spark, str(tmp_path / "t"), "n int")
    table.write(numbers(spark, 1))
    for stop in (1, 2):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            stop_at_write(patch, stop)
            table.write(numbers(spark, 2), replace=True, key="k")
        assert [r.n for r in table.read().collect()] == [1]
    assert table.write(numbers(spark, 2), replace=True, key="k")
    assert [r.n for r in table.read().collect()] == [2]


def test_only_a_missing_path_counts_as_absent(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "none"), "n int") is None
    (tmp_path / "broken.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_if_present(spark, str(tmp_path / "broken.parquet"), "n int").collect()


def made_up_tables(spark):
    """Two stored payments, and two landing files of which one changes account A and adds B."""
    row = dict.fromkeys(TRANSACTIONS.fieldNames()) | {"type": "TRANSFER", "is_fraud": 0}
    stored = spark.createDataFrame([tuple((row | {"txn_id": i, "name_orig": n}).values()) for i, n in enumerate("AC")], TRANSACTIONS)
    bodies = [HEADER, "1,CASH_OUT,5,A,0,0,M,0,0,0,0", "1,CASH_OUT,7,B,0,0,M,0,0,0,0"]
    lines = [("good", i + 1, b) for i, b in enumerate(bodies)] + [("bad", 1, "step"), ("bad", 2, "1")]
    return stored, spark.createDataFrame(lines, LANDING_LINES), spark.createDataFrame([], INGESTION_LOG)


def counts(store):
    return {r.name_orig: r.tx_count for r in store.features().collect()}


@pytest.mark.parametrize("stop", range(1, 5))
def test_account_totals_survive_a_stop_at_any_write(spark, tmp_path, monkeypatch, stop):
    stored, lines, log = made_up_tables(spark)
    store = AccountStore(spark, str(tmp_path / "accounts"))

    def job():
        if not store.exists():
            store.initialize(stored)
        plans.merge_new_files(store, lines, log)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        stop_at_write(patch, stop)
        job()
    for _ in range(2):  # the second run finds nothing to do
        job()
        assert counts(store) == {"A": 2, "B": 1, "C": 1}
    assert [r.file_name for r in store.merged_files().collect()] == ["good"]


def test_updates_write_changed_accounts_only_until_a_rewrite(spark, tmp_path):
    stored, _, _ = made_up_tables(spark)
    store = AccountStore(spark, str(tmp_path / "accounts"), updates_per_rewrite=3)
    store.initialize(stored)
    one = account_partials(stored.where("name_orig = 'A'"))
    for n in range(1, 6):
        store.add(one)
        assert counts(store) == {"A": 1 + n, "C": 1}
        assert store.table.read().count() == (2 + n if n < 3 else 2 + n - 3)
