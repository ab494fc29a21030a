"""What one task holds, and what moves between tasks, where tables are large."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import scd2
from cardwatch.plans import views, warehouse
from cardwatch.plans.warehouse import Warehouse, first_listed
from cardwatch.sources import journal

from conftest import tables


@pytest.fixture(scope="module")
def w(spark):
    return Warehouse.from_dir(spark, tables("sf0.001"))


def before_the_first_shuffle(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.rsplit("Exchange hashpartitioning", 1)[1]


@pytest.fixture
def written(monkeypatch):
    """The tables that are written between steps; they are only noted here."""
    seen = []
    monkeypatch.setattr(warehouse, "materialize", lambda df: seen.append(df) or df)
    return seen


def test_names_are_looked_up_for_events_only(w, written):
    w.event_register()
    assert len(written) == 1 and not {"passport", "fio", "phone"} & set(written[0].columns)


def test_new_events_take_one_pass_over_the_facts(w, written):
    w.new_events()
    assert len(written) == 1


def test_lines_are_dealt_out_before_resends_are_counted(w):
    assert "Aggregate" not in before_the_first_shuffle(views.resent_transactions(w))


def test_histories_are_dealt_out_before_they_are_grouped(w):
    dates = [dt.date(2026, 2, 1), dt.date(2026, 2, 2)]
    images = journal.state_changes(w.inputs.src_clients, scd2.CLIENTS, dates)
    assert "Aggregate" not in before_the_first_shuffle(images)
    rows = w.inputs.terminal_feed.withColumn("batch_dt", F.lit(dates[0]))
    assert "Aggregate" not in before_the_first_shuffle(first_listed(rows))
