import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import duck, sf_dir
from helpers import assert_same_rows
from fraudlab import schemas
from fraudlab.plans import landing as P
from fraudlab.sources import csvtext, landed

CASES = [
    (P.ingest_landed_payments, P.INGEST_LANDED_PAYMENTS_SQL),
    (P.quarantine_landed_lines, P.QUARANTINE_LANDED_LINES_SQL),
    (P.merge_landed_payments, P.MERGE_LANDED_PAYMENTS_SQL),
    (P.landing_lateness, P.LANDING_LATENESS_SQL),
    (P.redelivered_batches, P.REDELIVERED_BATCHES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    d = sf_dir(folder)
    assert_same_rows(query(spark, d), duck(d), sql)


LANDED_AT = dt.datetime(2021, 12, 9, 2, 0, 0)

# Made-up landed lines for the test, one per validity rule.
LINES = [
    ("2021-12-08T12:00:00.000Z,1,2,57.23,43200,1", None),
    ("2021-12-08 12:00:00,1,2,5.4E-4,43200,1", None),
    (" 2021-12-08T12:00:00Z , 8589934599 , 2 , 1e2 , 43200 , 1 \r", None),
    ("2021-12-08T12:00:00.5,1,2,7,43200,1", None),
    ("", "empty"),
    ("   \r", "empty"),
    ("tx_datetime,CUSTOMER_ID,TERMINAL_ID,TX_AMOUNT,TX_TIME_SECONDS,TX_TIME_DAYS", "header"),
    ("2021-12-08T12:00:00.000Z,1,2,57.23,43200", "field_count"),
    ("2021-12-08T12:00:00.000Z,1,2,57.23,43200,1,1", "field_count"),
    ('2021-12-08T12:00:00.000Z,1,2,"12,50",43200,1', "field_count"),
    ("2021-02-30T12:00:00.000Z,1,2,57.23,43200,1", "bad_datetime"),
    ("08/12/2021,1,2,57.23,43200,1", "bad_datetime"),
    ("2021-12-08,1,2,57.23,43200,1", "bad_datetime"),
    ("2021-12-08T12:00:00.000Z,x1,2,57.23,43200,1", "bad_customer"),
    ("2021-12-08T12:00:00.000Z,1,99999999999999999999,57.23,43200,1", "bad_terminal"),
    ("2021-12-08T12:00:00.000Z,1,2,NaN,43200,1", "bad_amount"),
    ("2021-12-08T12:00:00.000Z,1,2,,43200,1", "bad_amount"),
    ("2021-12-08T12:00:00.000Z,1,2,1e999,43200,1", "bad_amount"),
    ("2021-12-08T12:00:00.000Z,1,2,abc,43200,1", "bad_amount"),
    ("2021-12-08T12:00:00.000Z,1,2,57.23,43200.5,1", "bad_seconds"),
    ("2021-12-08T12:00:00.000Z,1,2,57.23,43200,3000000000", "bad_days"),
]


def test_reasons(spark):
    df = spark.createDataFrame(
        [(7, LANDED_AT, i + 1, line) for i, (line, _) in enumerate(LINES)], schemas.LANDED_LINES
    )
    got = {r.line_no: r.reason for r in landed.parse_lines(df).collect()}
    assert got == {i + 1: reason for i, (_, reason) in enumerate(LINES)}


def test_first_delivery_only(spark):
    later = LANDED_AT + dt.timedelta(hours=5)
    rows = [(1, LANDED_AT, 1, LINES[0][0]), (1, later, 1, LINES[1][0]), (2, later, 1, LINES[0][0])]
    df = spark.createDataFrame(rows, schemas.LANDED_LINES)
    got = sorted((r.batch_id, r.landed_at) for r in landed.first_deliveries(df).collect())
    assert got == [(1, LANDED_AT), (2, later)]


def test_payment_lines_round_trip(spark, scratch):
    d = sf_dir("odd")
    from fraudlab.sources import tables as T

    tx = T.payments(spark, d)
    out = f"{scratch}/payments_csv"
    csvtext.payment_lines(tx).write.text(out)
    back = csvtext.csv_scan_positional(spark, out)
    assert back.exceptAll(tx).count() == 0 and tx.exceptAll(back).count() == 0


def test_csv_sink_matches_lines(spark, scratch):
    d = sf_dir("sf0.001")
    from fraudlab.sources import tables as T

    tx = T.payments(spark, d)
    out = f"{scratch}/sink"
    csvtext.csv_sink_reset_append(tx, out, reset=True)
    written = spark.read.text(out).select("value")
    lines = csvtext.payment_lines(tx)
    assert written.exceptAll(lines).count() == 0 and lines.exceptAll(written).count() == 0
    csvtext.csv_sink_reset_append(tx, out)
    assert spark.read.text(out).count() == 2 * tx.count()
    csvtext.csv_sink_reset_append(tx.limit(0), out, reset=True)
    assert csvtext.csv_scan_positional(spark, out).count() == 0


def test_labelled_export_round_trip(spark, scratch):
    d = sf_dir("sf0.01")
    lines = P.export_labelled_csv(spark, d)
    header = [r.line for r in lines.where("is_header").collect()]
    assert header == ["TX_DATETIME,CUSTOMER_ID,TERMINAL_ID,TX_AMOUNT,TX_TIME_SECONDS,TX_TIME_DAYS,TX_FRAUD_SCENARIO,TX_FRAUD"]
    out = f"{scratch}/labelled"
    lines.where(~F.col("is_header")).select("line").write.text(out)
    back = csvtext.csv_scan_positional(spark, out, schemas.LABELLED_PAYMENTS)
    want = P.L.label_transactions(
        P.T.payments(spark, d), P.T.terminal_schedule(spark, d), P.T.customer_schedule(spark, d)
    )
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
