"""The one-pass warehouse build against a plain-Python replay of the daily runs."""

from collections import Counter

import pytest

from cardwatch.operators import scd2
from cardwatch.plans.warehouse import Warehouse

from brute import KEYS, TRACKED, Replay
from conftest import tables

SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SETS)
def pair(request, spark):
    d = tables(request.param)
    return Warehouse.from_dir(spark, d), Replay(d)


def test_dates(pair):
    w, r = pair
    assert w.dates == r.dates


def test_transaction_fact(pair):
    w, r = pair
    got = {x.transaction_id: tuple(x)[1:] for x in w.transactions.drop("batch_dt").collect()}
    assert got == r.facts


def test_blacklist_fact(pair):
    w, r = pair
    got = {x.passport_num: x.entry_dt for x in w.blacklist.collect()}
    assert got == {p: e for p, (e, _) in r.blacklist.items()}


@pytest.mark.parametrize("dim", scd2.ALL_DIMENSIONS, ids=lambda d: d.name)
def test_history(pair, dim):
    w, r = pair
    got = Counter(tuple(x) for x in w.history(dim).collect())
    assert got == Counter(r.history_rows(dim.name))
    assert KEYS[dim.name] == dim.key and TRACKED[dim.name] == dim.tracked


def test_marks(pair):
    w, r = pair
    got = {x.table_name: x.max_update_dt for x in w.marks().collect()}
    for n in ("accounts", "cards", "clients"):
        assert got[n.upper()] == r.marks[n]


def test_last_report(pair):
    w, r = pair
    got = Counter(tuple(x) for x in w.fraud_report().collect())
    assert got == Counter(r.reports[r.dates[-1]])


def test_report_of_an_earlier_date(pair):
    w, r = pair
    d = r.dates[len(r.dates) // 2]
    got = Counter(tuple(x) for x in w.fraud_report(d).collect())
    assert got == Counter(r.reports[d])


def test_cumulative_report(pair):
    w, r = pair
    got = Counter(tuple(x) for x in w.cumulative_report().collect())
    want = Counter(row for d in r.dates for row in r.reports[d])
    assert got == want


def test_event_counts(pair):
    w, r = pair
    got = {(x.report_dt, x.event_type): x.events for x in w.event_counts().collect()}
    assert got == Counter((d, row[4]) for d in r.dates for row in r.reports[d])


def test_event_register(pair):
    w, r = pair
    seen = {}
    for d in r.dates:
        for tid, row in r.reported_facts[d]:
            seen.setdefault((tid, row[4]), []).append(row)
    want = {
        (tid, kind, *rows[-1][:4], rows[0][5], rows[-1][5], len(rows), rows[-1][5] != r.dates[-1])
        for (tid, kind), rows in seen.items()
    }
    got = [(x[0], x[1], *x[2:]) for x in w.event_register().collect()]
    assert len(got) == len(want) and set(got) == want
