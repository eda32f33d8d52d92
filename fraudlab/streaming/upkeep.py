"""Label upkeep: keep a labelled payment table current as compromise schedule rows arrive.

The labelled table is stored as Parquet partitioned by payment day. It
starts as the payments labelled with empty schedules (scenario 1 or 0 by
amount). Schedule rows arrive as a stream of ``(kind, first_id, second_id,
day)`` rows. For each micro-batch the new rows are recorded, and the payments
that their windows hit are compared with the label that the earlier rows gave
them. Only the days on which a label changes are rewritten, by dynamic
partition overwrite; every other day is left untouched. A rewritten day is
labelled from the original payments against every schedule row seen so far,
so the inflation factor is applied once to the original amount however often
a row is relabelled. Which days change follows from the recorded rows alone,
so replaying a micro-batch after a restart replaces the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlab import schemas
from fraudlab.operators import labels as L
from fraudlab.operators import windows as W

SCHEDULE_EVENTS_SCHEMA = "kind string, first_id bigint, second_id bigint, day int"


def _write_days(labelled: DataFrame, table: str) -> None:
    (
        labelled.select(*schemas.LABELLED_COLUMNS)
        .hint("rebalance", F.col("TX_TIME_DAYS"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("TX_TIME_DAYS")
        .parquet(table)
    )


def _schedules(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    t = events.where(F.col("kind") == "terminal").select(
        F.col("first_id").alias("ter_1"), F.col("second_id").alias("ter_2"), "day"
    )
    c = events.where(F.col("kind") == "customer").select(
        F.col("first_id").alias("cust_1"), F.col("second_id").alias("cust_2"), "day"
    )
    return t, c


def init_label_table(payments: DataFrame, table: str) -> None:
    """Write the payments labelled with empty schedules (amount rule only)."""
    none = payments.sparkSession.range(0).selectExpr("'' AS kind", "id AS first_id", "id AS second_id", "int(id) AS day")
    t, c = _schedules(none.where(F.lit(False)))
    _write_days(L.label_transactions(payments, t, c), table)


def changed_days(payments: DataFrame, new: DataFrame, earlier: DataFrame, row_bound: int) -> DataFrame:
    """Days with a payment that ``new`` schedule rows give another label than the ``earlier`` ones did.

    ``row_bound`` is the most rows that the windows of ``new`` can have.
    """
    t, c = _schedules(new)
    hit = W.mark_terminal_windows(payments, t, schemas.TERMINAL_DAYS, row_bound=row_bound)
    hit = W.mark_customer_windows(hit, c, schemas.CUSTOMER_DAYS, row_bound=row_bound)
    found = F.when(F.col("compr_cust") == 1, 3).when(F.col("compr_term") == 1, 2)
    hit = hit.withColumn("_found", found).where("_found IS NOT NULL").drop("compr_cust", "compr_term")
    before = L.label_transactions(hit, *_schedules(earlier))
    return before.where(F.col("_found") > F.col("TX_FRAUD_SCENARIO")).select("TX_TIME_DAYS").distinct()


def start_label_upkeep(
    payments: DataFrame,
    schedule_events: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Relabel the affected days of ``table`` for every micro-batch of arriving schedule rows.

    ``table`` must have been created by :func:`init_label_table`.
    """
    spark = payments.sparkSession

    def process(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/_schedules/epoch={epoch}")
        seen = spark.read.schema(SCHEDULE_EVENTS_SCHEMA + ", epoch int").parquet(f"{table}/_schedules")
        new = seen.where(F.col("epoch") == epoch)
        span = new.agg(F.min("day").alias("lo"), F.max("day").alias("hi"), F.count(F.lit(1)).alias("n")).first()
        if span["lo"] is None:
            return
        longest = max(schemas.TERMINAL_DAYS, schemas.CUSTOMER_DAYS)
        last = span["hi"] + longest - 1
        in_span = payments.where(F.col("TX_TIME_DAYS").between(span["lo"], last))
        seen = seen.where((F.col("epoch") <= epoch) & F.col("day").between(span["lo"] - longest + 1, last))
        changed = changed_days(in_span, new, seen.where(F.col("epoch") < epoch), span["n"] * 2 * longest)
        days = [day for (day,) in changed.collect()]
        if days:
            _write_days(L.label_transactions(payments.where(F.col("TX_TIME_DAYS").isin(days)), *_schedules(seen)), table)

    writer = schedule_events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_label_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(schemas.LABELLED_PAYMENTS).parquet(table).select(*schemas.LABELLED_COLUMNS)
