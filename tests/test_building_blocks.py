import pytest
from pyspark.sql import functions as F

from conftest import duck, sf_dir
from helpers import assert_same_rows
from fraudlab.plans import building_blocks as B
from fraudlab.plans import labelling

CASES = [
    (B.customer_ids, B.CUSTOMER_IDS_SQL),
    (B.written_payment_history, B.WRITTEN_PAYMENT_HISTORY_SQL),
    (B.written_labelled_csv, labelling.LABEL_TRANSACTIONS_SQL),
    (B.terminal_unit_coordinates, B.TERMINAL_UNIT_COORDINATES_SQL),
    (B.payments_within_day, B.PAYMENTS_WITHIN_DAY_SQL),
    (B.high_amount_payments, B.HIGH_AMOUNT_PAYMENTS_SQL),
    (B.payments_per_customer, B.PAYMENTS_PER_CUSTOMER_SQL),
    (B.terminal_index, B.TERMINAL_INDEX_SQL),
    (B.compromise_starts, B.COMPROMISE_STARTS_SQL),
    (B.daily_compromise_plan, B.DAILY_COMPROMISE_PLAN_SQL),
    (B.payment_window_flags, B.PAYMENT_WINDOW_FLAGS_SQL),
    (B.payment_scenarios, B.PAYMENT_SCENARIOS_SQL),
    (B.payment_fraud_flags, B.PAYMENT_FRAUD_FLAGS_SQL),
    (B.inflated_amounts, B.INFLATED_AMOUNTS_SQL),
    (B.landed_payments_conformed, B.LANDED_PAYMENTS_CONFORMED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    d = sf_dir(folder)
    assert_same_rows(query(spark, d), duck(d), sql)


def test_written_neighbour_table_round_trips(spark):
    from fraudlab.plans import profiles
    from helpers import rows_of_spark

    d = sf_dir("sf0.01")
    assert rows_of_spark(B.written_neighbour_table(spark, d)) == rows_of_spark(profiles.attach_available_terminals(spark, d))


def test_slots_and_draws(spark):
    d = sf_dir("sf0.01")
    counts = B._given_counts(spark, d, 42)
    slots = B.payment_slots(spark, d)
    assert slots.count() == counts.agg(F.sum("n_tx")).first()[0]
    assert B.drawn_amounts(spark, d).where("TX_AMOUNT <= 0 or TX_AMOUNT is null").count() == 0
    assert B.drawn_normals(spark, d).count() == slots.count()
    times = B.drawn_times(spark, d)
    inside = times.where("TX_TIME_SECONDS > 0 and TX_TIME_SECONDS < 86400").count() / times.count()
    assert abs(inside - 0.96923) < 0.01
    draws = B.terminal_uniform_draws(spark, d).collect()
    assert all(0 < r.u_1 < 1 and 0 < r.u_2 < 1 for r in draws)


def test_drawn_terminals_are_nearby(spark):
    from fraudlab.plans import profiles

    d = sf_dir("sf0.01")
    lists = profiles.attach_available_terminals(spark, d).select("CUSTOMER_ID", "available_terminals")
    picked = B.drawn_terminals(spark, d).join(lists, "CUSTOMER_ID")
    assert picked.count() > 0
    assert picked.where(~F.array_contains("available_terminals", F.col("TERMINAL_ID"))).count() == 0


def test_schedule_positions_differ(spark):
    d = sf_dir("sf0.1")
    n = duck(d).execute("SELECT count(DISTINCT TERMINAL_ID) FROM terminal_profiles").fetchall()[0][0]
    last = duck(d).execute("SELECT max(TX_TIME_DAYS) FROM payments").fetchall()[0][0]
    rows = B.schedule_positions(spark, d).collect()
    assert sorted(r.day for r in rows) == list(range(1, last + 1))
    assert all(r.first_position != r.second_position for r in rows)
    assert all(0 <= r.first_position < n and 0 <= r.second_position < n for r in rows)
