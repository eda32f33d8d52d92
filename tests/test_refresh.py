"""The nightly refresh of the labelled history."""

import pytest
from conftest import duck, sf_dir
from helpers import assert_same_rows, rows_of_spark

from fraudlab.plans import refresh
from fraudlab.sources import tables as T


def test_labelled_history_matches_sql(spark):
    assert_same_rows(refresh.refresh_labelled_history(spark, sf_dir("sf0.001")), duck(sf_dir("sf0.001")), refresh.REFRESH_LABELLED_HISTORY_SQL)


def test_every_payment_is_kept_or_rejected_once(spark, scratch):
    refresh.refresh_tables(spark, sf_dir("sf0.001"), f"{scratch}/out")
    con = duck(sf_dir("sf0.001"))
    total = con.execute(refresh.GOOD_PAYMENTS_SQL + " SELECT count(*) FROM repaired").fetchone()[0]
    labelled, rejected, lines = (refresh.read_refreshed(spark, f"{scratch}/out", name) for name in refresh.TABLES)
    assert labelled.count() + rejected.count() == total and lines.count() > 0
    assert rejected.where("size(reasons) = 0").isEmpty()


def test_repeats_and_stops_change_nothing(spark, scratch, monkeypatch):
    """The same payments sent again, with wrong timestamps too, and a run that stops before its tables are published."""
    data, again = sf_dir("sf0.001"), f"{scratch}/again"
    for name in ("customer_profiles", "terminal_profiles", "compromised_terminals", "compromised_customers", "payment_csv"):
        T.read_table(spark, data, name).write.parquet(f"{again}/{name}.parquet")
    payments = T.payments(spark, data)
    payments.unionByName(payments.selectExpr("TX_DATETIME + INTERVAL 1 HOUR AS TX_DATETIME", *payments.columns[1:])).write.parquet(f"{again}/payments.parquet")
    refresh.refresh_tables(spark, data, f"{scratch}/out")
    before = rows_of_spark(refresh.read_refreshed(spark, f"{scratch}/out", "labelled"))
    with monkeypatch.context() as m:
        m.setattr(refresh, "publish_parts", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            refresh.refresh_tables(spark, again, f"{scratch}/out")
    assert rows_of_spark(refresh.read_refreshed(spark, f"{scratch}/out", "labelled")) == before
    refresh.refresh_tables(spark, again, f"{scratch}/out")
    assert rows_of_spark(refresh.read_refreshed(spark, f"{scratch}/out", "labelled")) == before
