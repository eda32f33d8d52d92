import datetime
import os

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from conftest import sf_dir
from helpers import rows_of_spark
from fraudlab import schemas
from fraudlab.plans import labelling as PL
from fraudlab.plans import landing as PD
from fraudlab.plans import streams as PS
from fraudlab.sources import tables as T
from fraudlab.streaming import joined as SJ
from fraudlab.streaming import landed as SD
from fraudlab.streaming import labelling as SL
from fraudlab.streaming import upkeep as SU
from fraudlab.streaming.sources import stream_folder


def _same(a, b):
    assert rows_of_spark(a) == rows_of_spark(b)


def test_stream_label_equals_batch(spark):
    d = sf_dir("sf0.01")
    _same(PS.stream_label_payments(spark, d), PL.label_transactions(spark, d))


def test_stream_counts_equal_batch(spark):
    d = sf_dir("odd")
    _same(PS.stream_daily_scenario_counts(spark, d), PL.daily_scenario_counts(spark, d))


def test_stream_ingest_equals_batch(spark):
    d = sf_dir("odd")
    _same(PS.ingest_landed_payments(spark, d), PD.ingest_landed_payments(spark, d))


def test_stream_label_landed_equals_batch(spark):
    d = sf_dir("sf0.01")
    from fraudlab.operators import labels as L

    want = L.label_transactions(
        PD.ingest_landed_payments(spark, d), T.terminal_schedule(spark, d), T.customer_schedule(spark, d)
    )
    _same(PS.stream_label_landed_payments(spark, d), want)


def _split_files(df, folder, key, n):
    """Write ``df`` as ``n`` files in ``key`` order, one per arrival batch."""
    rows = df.orderBy(key).collect()
    size = (len(rows) + n - 1) // n
    for i in range(n):
        chunk = rows[i * size:(i + 1) * size]
        df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part={i:03d}")
        os.utime(folder, None)


def test_landed_stream_restart_and_late_first_delivery(spark, scratch):
    d = sf_dir("odd")
    lines = T.landed_lines(spark, d)
    src = f"{scratch}/landing"
    # Deliveries arrive newest first, so earlier deliveries of a batch arrive late.
    _split_files(lines.withColumn("_k", -F.unix_micros("landed_at")), src, "_k", 4)
    schema = StructType(schemas.LANDED_LINES.fields + [StructField("_k", LongType())])
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    q = SD.start_landed_stream(stream_folder(spark, src, schema, 1).drop("_k"), out, ck)
    q.awaitTermination()
    q = SD.start_landed_stream(stream_folder(spark, src, schema, 1).drop("_k"), out, ck)
    q.awaitTermination()
    _same(SD.read_landed_payments(spark, out), PD.ingest_landed_payments(spark, d))
    _same(SD.read_quarantine(spark, out), PD.quarantine_landed_lines(spark, d))


def test_label_upkeep(spark, scratch):
    d = sf_dir("sf0.1")
    payments = T.payments(spark, d)
    table = f"{scratch}/labelled"
    SU.init_label_table(payments, table)
    events = (
        T.terminal_schedule(spark, d).select(F.lit("terminal").alias("kind"), F.col("ter_1").alias("first_id"),
                                             F.col("ter_2").alias("second_id"), "day")
        .unionByName(T.customer_schedule(spark, d).select(F.lit("customer").alias("kind"), F.col("cust_1").alias("first_id"),
                                                          F.col("cust_2").alias("second_id"), "day"))
    )
    src = f"{scratch}/events"
    _split_files(events, src, "day", 3)
    schema = "kind string, first_id bigint, second_id bigint, day int, part int"
    q = SU.start_label_upkeep(payments, stream_folder(spark, src, schema, 1).drop("part"), table, f"{scratch}/ck")
    q.awaitTermination()
    _same(SU.read_label_table(spark, table), PL.label_transactions(spark, d))


def test_only_days_with_another_label_change(spark):
    rows = [(1, 5, 10.0, 3), (1, 5, 10.0, 4), (2, 5, 10.0, 5), (2, 6, 10.0, 6), (3, 5, 10.0, 40), (3, 7, 10.0, 7)]
    payments = spark.createDataFrame(rows, "CUSTOMER_ID long, TERMINAL_ID long, TX_AMOUNT double, TX_TIME_DAYS int")
    earlier = spark.createDataFrame([("terminal", 6, 6, 0), ("customer", 1, 1, 4)], SU.SCHEDULE_EVENTS_SCHEMA)
    new = spark.createDataFrame([("terminal", 5, 6, 3), ("customer", 3, None, 40)], SU.SCHEDULE_EVENTS_SCHEMA)
    assert sorted(day for (day,) in SU.changed_days(payments, new, earlier, 200).collect()) == [3, 5, 40]


def test_streams_read_tables_stored_as_folders(spark, scratch):
    src = sf_dir("sf0.001")
    for name in ("payments", "compromised_terminals", "compromised_customers"):
        T.read_table(spark, src, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    _same(PS.stream_label_payments(spark, scratch), PL.label_transactions(spark, src))


def test_stream_counts_resume_from_checkpoint(spark, scratch):
    d = sf_dir("odd")
    tx = T.payments(spark, d).withColumn("_k", F.xxhash64(*[F.col(c) for c in schemas.PAYMENT_COLUMNS]))
    first, second = f"{scratch}/in/a", f"{scratch}/in/b"
    tx.where(F.col("_k") % 2 == 0).drop("_k").write.parquet(first)
    src = f"{scratch}/in"
    out, ck = f"{scratch}/counts", f"{scratch}/ck"
    tsched, csched = T.terminal_schedule(spark, d), T.customer_schedule(spark, d)
    stream = spark.readStream.schema(schemas.PAYMENTS).option("recursiveFileLookup", "true").parquet(src)
    SL.start_daily_scenario_counts(stream, tsched, csched, out, ck).awaitTermination()
    tx.where(F.col("_k") % 2 != 0).drop("_k").write.parquet(second)
    stream = spark.readStream.schema(schemas.PAYMENTS).option("recursiveFileLookup", "true").parquet(src)
    SL.start_daily_scenario_counts(stream, tsched, csched, out, ck).awaitTermination()
    _same(SL.read_latest_counts(spark, out), PL.daily_scenario_counts(spark, d))


def test_payments_and_compromises_as_streams(spark, scratch):
    """Both arrive in three parts; a payment is written before the end once nothing in time can change it."""
    d, work = sf_dir("sf0.001"), f"{scratch}/run"
    folders = {}
    for name in ("payments", "compromised_terminals", "compromised_customers"):
        table, day = T.read_table(spark, d, name), "TX_TIME_DAYS" if name == "payments" else "day"
        for i, (lo, hi) in enumerate([(-1, 60), (60, 120), (120, 10**6)]):
            part = table.where((F.col(day) > lo) & (F.col(day) <= hi))
            if day == "day" and i == 0:
                part = part.unionByName(spark.createDataFrame([(9, 9, 200)], table.schema))
            part.coalesce(1).write.parquet(f"{scratch}/in/{name}/{i}")
        folders[name] = f"{scratch}/in/{name}"

    def run():
        streams = [spark.readStream.schema(schemas.TABLES[n]).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(f) for n, f in folders.items()]
        SJ.start_joined_labelling(*streams, work, 5).awaitTermination()
        return rows_of_spark(SL.read_labelled(spark, f"{work}/labelled"))

    want = rows_of_spark(PL.label_transactions(spark, d))
    SJ.prepare_marks(spark, work)
    early = run()
    assert 0.8 * sum(want.values()) < sum(early.values()) < sum(want.values()) and not early - want
    SJ.end_streams(spark, work)
    assert run() == want == run()


def test_joined_streams_in_any_order(spark):
    d = sf_dir("odd")
    _same(PS.stream_join_compromises(spark, d), PL.label_transactions(spark, d))


def test_joined_streams_hold_no_payments_in_memory(spark, scratch):
    noon = datetime.datetime(2021, 12, 8, 12)
    rows = {"payments": [(noon, 1, 7, 10.0, 43200, 1), (noon, 2, 8, 10.0, 43200, 1)], "compromised_terminals": [(7, 9, 1)], "compromised_customers": [(3, 4, 1)]}
    for name, values in rows.items():
        spark.createDataFrame(values, schemas.TABLES[name]).write.parquet(f"{scratch}/{name}")
    SJ.prepare_marks(spark, f"{scratch}/run")
    SJ.end_streams(spark, f"{scratch}/run")
    query = SJ.start_joined_labelling(*(spark.readStream.schema(schemas.TABLES[n]).parquet(f"{scratch}/{n}") for n in rows), f"{scratch}/run", 5)
    query.awaitTermination()
    assert all(not p["stateOperators"] for p in query.recentProgress)
    labelled = SL.read_labelled(spark, f"{scratch}/run/labelled").collect()
    assert sorted((r.CUSTOMER_ID, r.TX_FRAUD_SCENARIO) for r in labelled) == [(1, 2), (2, 0)]
