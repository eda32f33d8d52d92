import pytest
from pyspark.errors import AnalysisException

from conftest import sf_dir
from helpers import rows_of_spark
from fraudlab import schemas
from fraudlab.operators import spatial as SP
from fraudlab.operators import synth as S
from fraudlab.plans import jobs, labelling
from fraudlab.sources import csvtext
from fraudlab.sources import tables as T


def test_labelled_rerun_replaces(spark, scratch):
    d = sf_dir("sf0.001")
    out = f"{scratch}/labelled"
    jobs.write_labelled_payments(spark, d, out)
    jobs.write_labelled_payments(spark, d, out)
    back = csvtext.csv_scan_header(spark, out, schemas.LABELLED_PAYMENTS)
    assert rows_of_spark(back) == rows_of_spark(labelling.label_transactions(spark, d))


def test_customer_table_refuses_overwrite(spark, scratch):
    d = sf_dir("sf0.001")
    customers = SP.available_terminals(T.customer_profiles(spark, d), T.terminal_profiles(spark, d))
    out = f"{scratch}/customers"
    jobs.write_customers_with_terminals(customers, out)
    with pytest.raises(AnalysisException):
        jobs.write_customers_with_terminals(customers, out)
    jobs.write_customers_with_terminals(customers, out, overwrite=True)
    assert spark.read.parquet(out).count() == customers.count()


def test_history_restart_neither_loses_nor_repeats(spark, scratch):
    d = sf_dir("sf0.001")
    customers = SP.available_terminals(T.customer_profiles(spark, d), T.terminal_profiles(spark, d))
    path = f"{scratch}/history"
    jobs.reset_payment_history(spark, path)
    assert jobs.read_payment_history(spark, path).count() == 0
    jobs.append_generated_payments(customers, 30, 42, path, 1, 10)
    jobs.append_generated_payments(customers, 30, 42, path, 5, 20)
    jobs.append_generated_payments(customers, 30, 42, path, 21, 30)
    full = S.generate_transactions(customers, 30, 42)
    assert rows_of_spark(jobs.read_payment_history(spark, path)) == rows_of_spark(full)


def test_cli_lists_jobs(capsys):
    from fraudlab.__main__ import main

    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "label_transactions" in names and "generate_transactions" in names


def test_merge_payments_holds_each_payment_once(spark, scratch):
    from fraudlab.plans import landing

    d = sf_dir("odd")
    root = f"{scratch}/payments"
    jobs.merge_payments(spark, root, T.payments(spark, d))
    jobs.merge_landed_into(spark, d, root)
    jobs.merge_landed_into(spark, d, root)
    got = jobs.read_payments_table(spark, root)
    assert rows_of_spark(got) == rows_of_spark(landing.merge_landed_payments(spark, d))


def test_cli_runs_a_job(spark, scratch):
    from fraudlab.__main__ import main

    d = sf_dir("sf0.001")
    out = f"{scratch}/counts"
    assert main(["fraud_scenario_counts", d, out]) == 0
    got = spark.read.parquet(out)
    assert sorted(r.TX_FRAUD_SCENARIO for r in got.collect()) == [0, 1, 2, 3]
