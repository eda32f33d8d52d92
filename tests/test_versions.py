import glob
import shutil

import pytest
from pyspark.sql import functions as F

from fraudlab import schemas
from fraudlab.functions import draws as D
from fraudlab.operators import rows as R
from fraudlab.operators import synth as S
from fraudlab.plans import jobs
from fraudlab.sources import landed
from fraudlab.sources import tables as T
from fraudlab.streaming.sources import stream_table
from tests.conftest import sf_dir


def test_a_stopped_merge_loses_nothing_and_leaves_other_days_alone(spark, scratch, monkeypatch):
    payments = T.payments(spark, sf_dir("sf0.001"))
    before = payments.distinct().count()
    jobs.merge_payments(spark, scratch, payments)
    files = set(glob.glob(f"{scratch}/v-*/day=*/*.parquet"))
    day = payments.where("TX_TIME_DAYS = 5")
    with monkeypatch.context() as m:
        m.setattr(jobs, "publish_parts", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            jobs.merge_payments(spark, scratch, day.withColumn("TX_AMOUNT", F.lit(1.0)))
    assert jobs.read_payments_table(spark, scratch).count() == before
    new = day.limit(1).withColumn("TX_AMOUNT", F.lit(-7.0))
    for _ in range(2):
        jobs.merge_payments(spark, scratch, new)
    table = jobs.read_payments_table(spark, scratch)
    assert table.count() == before + 1
    used = {f.removeprefix("file://") for f in table.inputFiles()}
    assert {f for f in used if "day=5/" not in f} <= files


@pytest.mark.parametrize("rate", [800.0, 5000.0])
def test_large_poisson_rates(spark, rate):
    custs = spark.range(300).select(F.col("id").alias("CUSTOMER_ID"), F.lit(rate).alias("mean_nb_tx_per_day"))
    draws = spark.range(3000).select(D.poisson_draw(F.lit(rate), D.uniform(1, "t", "id")).alias("n_tx"))
    for df in (S.daily_counts(custs, 10, 1), draws):
        mean, var = df.agg(F.avg("n_tx"), F.var_samp("n_tx")).first()
        assert abs(mean - rate) < 5 * (rate / 3000) ** 0.5 and abs(var / rate - 1) < 0.15


def test_landed_lines_with_hidden_line_ends(spark):
    """Lines invented for the test: a second carriage return, line ends inside fields, a long fraction."""
    good = "2021-12-08T12:00:59.9999999Z,1,2,5.5,43259,1"
    lines = [good, good + "\r\r", good.replace(",1,", ",1\n,"), good.replace("5.5", "5.5\n")]
    rows = landed.parse_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert [r.reason for r in rows] == [None, "bad_days", "bad_customer", "bad_amount"]
    assert rows[0].TX_DATETIME.isoformat() == "2021-12-08T12:00:59.999999"


def test_streams_read_the_table_alone(spark, scratch):
    source = f"{sf_dir('sf0.001')}/payments.parquet"
    for name in ("payments.parquet", "payments.parquet.bak"):
        shutil.copyfile(source, f"{scratch}/{name}")
    query = stream_table(spark, scratch, "payments").writeStream.format("memory").queryName("own_table").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("own_table").count() == spark.read.parquet(source).count()


def test_a_missing_column_is_an_error(spark):
    with pytest.raises(ValueError, match="no column"):
        R.conform_columns(spark.range(1), schemas.PAYMENTS)
