"""Labelling of payments while the reports of compromises are streams as well.

A report may arrive before or after the payments that it concerns. Each batch
of arrivals is stored by kind and by four weeks of days. Payments wait there
until no report that is still in time can change their label; then all of their
days are labelled together and written once. A batch opens only the weeks that
it labels and the reports that reach into them, so it never goes back to
payments and compromises that can't match any more.

Each stream is complete up to its latest day less the allowed delay, and the
slowest of the three streams sets the pace. A report for a day far ahead thus
makes nothing late. Payments that come later than the allowed delay are not
taken in.

When streams end, their last days would wait forever. ``end_streams`` puts a mark
that lets everything go at the next start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlab import schemas
from fraudlab.operators import labels as L

#: The day of the end mark, later than any day that a table may hold.
END_DAY = 1_000_000
#: Days that are stored together.
PERIOD = schemas.TERMINAL_DAYS

_ARRIVED = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.PAYMENTS.fields) + ", first_id bigint, second_id bigint, epoch int, kind string, period int"


def prepare_marks(spark: SparkSession, work: str) -> None:
    """Make the folder of end marks and the empty labelled table of a new run in ``work``."""
    spark.createDataFrame([], schemas.LABELLED_PAYMENTS).write.mode("ignore").parquet(f"{work}/labelled/epoch=-1")
    spark.createDataFrame([], "day int").write.mode("ignore").parquet(f"{work}/marks/none")


def end_streams(spark: SparkSession, work: str) -> None:
    """Declare that no stream of the run in ``work`` gets any more rows."""
    spark.createDataFrame([(END_DAY,)], "day int").coalesce(1).write.mode("ignore").parquet(f"{work}/marks/end")


def _complete_until(latest: dict[str, int], delay_days: int) -> int | None:
    """The first day of which rows may still come, given the latest day of each kind; None before all kinds have come."""
    if "end" in latest:
        return END_DAY
    return min(latest.values()) - delay_days if len(latest) == 3 else None


def start_joined_labelling(
    payments: DataFrame,
    terminal_schedule: DataFrame,
    customer_schedule: DataFrame,
    work: str,
    delay_days: int,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each payment with its final label to ``work/labelled``; all three tables are streams.

    ``work`` must have been set up by :func:`prepare_marks`; started again on the
    same folder, the query goes on where it stopped. A batch that is repeated
    after a stop replaces what it had written.
    """
    spark = payments.sparkSession
    ends = spark.readStream.schema("day int").option("recursiveFileLookup", "true").parquet(f"{work}/marks")
    arrivals = payments.select(*schemas.PAYMENT_COLUMNS, F.lit("payment").alias("kind"))
    for kind, rows, first, second in (("terminal", terminal_schedule, "ter_1", "ter_2"), ("customer", customer_schedule, "cust_1", "cust_2"), ("end", ends, None, None)):
        ids = [(F.col(c) if c else F.lit(None)).cast("long").alias(name) for c, name in ((first, "first_id"), (second, "second_id"))]
        arrivals = arrivals.unionByName(rows.select(F.col("day").alias("TX_TIME_DAYS"), *ids, F.lit(kind).alias("kind")), allowMissingColumns=True)
    arrivals = arrivals.where(F.col("TX_TIME_DAYS").isNotNull()).withColumn("period", F.floor(F.col("TX_TIME_DAYS") / PERIOD).cast("int"))

    def process(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").partitionBy("kind", "period").parquet(f"{work}/arrived/epoch={epoch}")
        arrived = spark.read.schema(_ARRIVED).parquet(f"{work}/arrived").where(F.col("epoch") <= epoch)
        newest = arrived.where(F.col("epoch") == epoch).groupBy("kind").agg(F.max("TX_TIME_DAYS").alias("latest"))
        newest.coalesce(1).write.mode("overwrite").parquet(f"{work}/latest/epoch={epoch}")
        latest = spark.read.schema("kind string, latest int, epoch int").parquet(f"{work}/latest")
        before, now = (_complete_until(dict(latest.where(F.col("epoch") <= e).groupBy("kind").agg(F.max("latest")).collect()), delay_days) for e in (epoch - 1, epoch))
        if now is None or now == before:
            return

        def of_days(kind: str, longest: int = 0) -> DataFrame:
            rows = arrived.where((F.col("kind") == kind) & (F.col("TX_TIME_DAYS") < now) & (F.col("period") <= now // PERIOD))
            first = None if before is None else before - longest
            return rows if first is None else rows.where((F.col("TX_TIME_DAYS") >= first) & (F.col("period") >= first // PERIOD))

        terminals = of_days("terminal", schemas.TERMINAL_DAYS).select(F.col("first_id").alias("ter_1"), F.col("second_id").alias("ter_2"), F.col("TX_TIME_DAYS").alias("day"))
        customers = of_days("customer", schemas.CUSTOMER_DAYS).select(F.col("first_id").alias("cust_1"), F.col("second_id").alias("cust_2"), F.col("TX_TIME_DAYS").alias("day"))
        due = of_days("payment").select(*schemas.PAYMENT_COLUMNS)
        L.label_transactions(due, terminals, customers).write.mode("overwrite").parquet(f"{work}/labelled/epoch={epoch}")

    writer = arrivals.writeStream.foreachBatch(process).option("checkpointLocation", f"{work}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
