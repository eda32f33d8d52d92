"""Plan-shape checks: jobs stay JVM-side and never plan an all-pairs join."""

import inspect
import re

import pytest

from conftest import sf_dir
from fraudlab.plans import building_blocks, generation, investigation, labelling, landing, profiles, quality

MODULES = [labelling, landing, profiles, quality, generation, building_blocks, investigation]
SKIP = {"build_fraud_dataset", "written_neighbour_table", "written_payment_history", "written_labelled_csv"}


def _jobs():
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_") or name in SKIP:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                yield f"{m.__name__.rsplit('.', 1)[-1]}.{name}", fn


JOBS = dict(_jobs())


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, name):
    plan = JOBS[name](spark, sf_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_labelling_scans_payments_once_without_shuffle(spark):
    plan = labelling.label_transactions(spark, sf_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("payments.parquet") == 1
    assert "SortMergeJoin" not in plan


def test_landed_lines_are_parsed_once(spark):
    for job in (landing.quarantine_landed_lines, landing.landing_lateness, building_blocks.landed_payments_conformed):
        plan = job(spark, sf_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
        filters = [line for line in plan.splitlines() if "Filter" in line]
        assert filters and not any("regexp" in line or "RLIKE" in line or "split(" in line for line in filters)


def test_points_are_not_shuffled_by_bare_cell(spark):
    plan = profiles.terminal_customer_pairs(spark, sf_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"BroadcastHashJoin \[_cx#\d+L?, _cy#\d+L?\]", plan)
    assert not re.search(r"SortMergeJoin \[_cx#\d+L?, _cy#\d+L?\]", plan)


def test_payment_slots_carry_profile_values(spark):
    for job in (building_blocks.drawn_amounts, building_blocks.drawn_normals):
        assert "Join" not in job(spark, sf_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
