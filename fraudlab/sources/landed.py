"""Parsing and validation of raw landed CSV payment lines.

A landed line holds six comma-separated fields in payment column order. A
line is valid when, after dropping one trailing carriage return and
splitting on every comma, it has exactly six fields that, trimmed of spaces,
parse as: a timestamp ``yyyy-MM-dd`` then ``T`` or a space then ``HH:mm:ss``
with an optional fraction and optional ``Z`` (read as wall-clock time); two
64-bit integer IDs; a finite decimal or E-notation amount; and two 32-bit
integers. Invalid lines get the first reason that applies, so every line is
either a payment or a quarantined line, never lost.

Only the first delivery of each landing batch (earliest ``landed_at``)
counts; later deliveries of the same batch are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlab import schemas

# Field patterns of a landed line, as regular expressions over trimmed fields.
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2}(\.[0-9]+)?)Z?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
AMOUNT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Quarantine reasons in the order they are tested.
REASONS = [
    "empty",
    "header",
    "field_count",
    "bad_datetime",
    "bad_customer",
    "bad_terminal",
    "bad_amount",
    "bad_seconds",
    "bad_days",
]


def _field(fields: Column, i: int) -> Column:
    return F.btrim(F.get(fields, i), F.lit(" "))


def parse_timestamp(s: Column) -> Column:
    """Wall-clock TIMESTAMP_NTZ of a landed timestamp field, or null when it does not parse."""
    def part(i: int) -> Column:
        return F.regexp_extract(s, TIMESTAMP_PATTERN, i)

    # two digits, the point and six more: finer fractions are cut off, not rounded
    secs = F.substring(part(6), 1, 9).try_cast("decimal(16,6)")
    ts = F.try_make_timestamp_ntz(
        part(1).try_cast("int"), part(2).try_cast("int"), part(3).try_cast("int"),
        part(4).try_cast("int"), part(5).try_cast("int"), secs,
    )
    return F.when(s.rlike(TIMESTAMP_PATTERN) & (secs < F.lit(60)), ts)


def parse_integer(s: Column, kind: str) -> Column:
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast(kind))


def parse_amount(s: Column) -> Column:
    v = s.try_cast("double")
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    return F.when(s.rlike(AMOUNT_PATTERN) & finite, v)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the six typed payment columns and ``reason`` (null for a valid line) to landed lines."""
    raw = F.col("line")
    body = F.when(raw.endswith(F.lit("\r")), F.expr("substring(line, 1, length(line) - 1)")).otherwise(raw)
    fields = F.split(body, ",", -1)
    parsed = lines.withColumn("_fields", fields)
    f = [_field(F.col("_fields"), i) for i in range(6)]
    typed = {
        "TX_DATETIME": parse_timestamp(f[0]),
        "CUSTOMER_ID": parse_integer(f[1], "bigint"),
        "TERMINAL_ID": parse_integer(f[2], "bigint"),
        "TX_AMOUNT": parse_amount(f[3]),
        "TX_TIME_SECONDS": parse_integer(f[4], "int"),
        "TX_TIME_DAYS": parse_integer(f[5], "int"),
    }
    six = F.size(F.col("_fields")) == 6
    parsed = parsed.withColumns({k: F.when(six, v) for k, v in typed.items()})
    reason = (
        F.when(raw.rlike(r"^[ \r]*\z"), F.lit("empty"))
        .when(F.lower(f[0]) == F.lit("tx_datetime"), F.lit("header"))
        .when(~six, F.lit("field_count"))
        .when(F.col("TX_DATETIME").isNull(), F.lit("bad_datetime"))
        .when(F.col("CUSTOMER_ID").isNull(), F.lit("bad_customer"))
        .when(F.col("TERMINAL_ID").isNull(), F.lit("bad_terminal"))
        .when(F.col("TX_AMOUNT").isNull(), F.lit("bad_amount"))
        .when(F.col("TX_TIME_SECONDS").isNull(), F.lit("bad_seconds"))
        .when(F.col("TX_TIME_DAYS").isNull(), F.lit("bad_days"))
    )
    # A filter on a generated column stays above it, so each line is parsed only once.
    return parsed.select(*lines.columns, *typed, F.explode(F.array(reason)).alias("reason"))


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of each batch's first delivery (earliest ``landed_at``); later deliveries dropped.

    The per-batch minimum is a map-side combined aggregate (one row per
    batch) joined back as a semi-join, so a batch holding a large share of all
    lines is never gathered in one task; adaptive execution broadcasts the
    per-batch table when its measured size is small.
    """
    firsts = lines.groupBy("batch_id").agg(F.min("landed_at").alias("_first"))
    cond = (lines["batch_id"] == firsts["batch_id"]) & (lines["landed_at"] == firsts["_first"])
    return lines.join(firsts, cond, "left_semi")


def valid_payments(parsed: DataFrame) -> DataFrame:
    """Valid parsed lines as ``batch_id, line_no`` plus the six typed payment columns."""
    return parsed.where(F.col("reason").isNull()).select("batch_id", "line_no", *schemas.PAYMENT_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Invalid parsed lines, exactly as landed, with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select("batch_id", "line_no", "line", "reason")
