"""Schemas, column lists and defaults shared by every job.

Day numbers count from START_DATE (day 0); payments fall on days 1 and later.
All entity IDs are 64-bit.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Day 0 of the payment calendar and its offset from the Unix epoch.
START_DATE = _dt.date(2021, 12, 7)
START_EPOCH_DAY = (START_DATE - _dt.date(1970, 1, 1)).days

# Labelling parameters: window lengths in days, the one-off fraud threshold
# and the amount multiplier applied to compromised-customer payments.
TERMINAL_DAYS = 28
CUSTOMER_DAYS = 14
AMOUNT_THRESHOLD = 220.0
INFLATION_FACTOR = 5.0

# Neighbourhood radius and side of the square plane for generated profiles.
RADIUS = 5.0
EXTENT = 100.0

PAYMENT_COLUMNS = [
    "TX_DATETIME",
    "CUSTOMER_ID",
    "TERMINAL_ID",
    "TX_AMOUNT",
    "TX_TIME_SECONDS",
    "TX_TIME_DAYS",
]

PAYMENTS = T.StructType(
    [
        T.StructField("TX_DATETIME", T.TimestampNTZType()),
        T.StructField("CUSTOMER_ID", T.LongType()),
        T.StructField("TERMINAL_ID", T.LongType()),
        T.StructField("TX_AMOUNT", T.DoubleType()),
        T.StructField("TX_TIME_SECONDS", T.IntegerType()),
        T.StructField("TX_TIME_DAYS", T.IntegerType()),
    ]
)

LABELLED_PAYMENTS = T.StructType(
    PAYMENTS.fields
    + [
        T.StructField("TX_FRAUD_SCENARIO", T.IntegerType()),
        T.StructField("TX_FRAUD", T.IntegerType()),
    ]
)
LABELLED_COLUMNS = [f.name for f in LABELLED_PAYMENTS.fields]

TERMINALS = T.StructType(
    [
        T.StructField("TERMINAL_ID", T.LongType()),
        T.StructField("x_terminal_id", T.DoubleType()),
        T.StructField("y_terminal_id", T.DoubleType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("CUSTOMER_ID", T.LongType()),
        T.StructField("x_customer_id", T.DoubleType()),
        T.StructField("y_customer_id", T.DoubleType()),
        T.StructField("mean_amount", T.DoubleType()),
        T.StructField("std_amount", T.DoubleType()),
        T.StructField("mean_nb_tx_per_day", T.DoubleType()),
    ]
)
CUSTOMER_COLUMNS = [f.name for f in CUSTOMERS.fields]

CUSTOMERS_WITH_TERMINALS = T.StructType(
    CUSTOMERS.fields
    + [T.StructField("available_terminals", T.ArrayType(T.LongType(), False))]
)

TERMINAL_SCHEDULE = T.StructType(
    [
        T.StructField("ter_1", T.LongType()),
        T.StructField("ter_2", T.LongType()),
        T.StructField("day", T.IntegerType()),
    ]
)

CUSTOMER_SCHEDULE = T.StructType(
    [
        T.StructField("cust_1", T.LongType()),
        T.StructField("cust_2", T.LongType()),
        T.StructField("day", T.IntegerType()),
    ]
)

LANDED_LINES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Schema of every table this library reads by name from a data folder.
TABLES = {
    "payments": PAYMENTS,
    "terminal_profiles": TERMINALS,
    "customer_profiles": CUSTOMERS,
    "compromised_terminals": TERMINAL_SCHEDULE,
    "compromised_customers": CUSTOMER_SCHEDULE,
    "payment_csv": LANDED_LINES,
}
