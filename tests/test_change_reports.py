"""Reports of what changed from one run to the next, against the plain-Python replay."""

import datetime as dt
from collections import Counter

import pytest

from cardwatch import jobs
from cardwatch.plans import views
from cardwatch.plans.warehouse import Warehouse

from brute import Replay, city, full_name
from conftest import tables


class Counted(Replay):
    """Counts new, changed, deleted and returned keys of each run."""

    def apply(self, n, staged, run_ts):
        if not hasattr(self, "kinds"):
            self.kinds = []
        last = {k: v[-1] for k, v in self.hist[n].items()}
        new = len(staged.keys() - last.keys())
        changed = sum(last[k][3] == "N" and last[k][0] != staged[k][0] for k in staged.keys() & last.keys())
        deleted = sum(v[3] == "N" and k not in staged for k, v in last.items())
        returned = sum(last[k][3] == "Y" for k in staged.keys() & last.keys())
        self.kinds.append((n, run_ts.date() - dt.timedelta(days=1), new, changed, deleted, returned))
        super().apply(n, staged, run_ts)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def given(request):
    return tables(request.param), Counted(tables(request.param))


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_changes_by_dimension_and_date(spark, given):
    folder, plain = given
    assert bag(views.dimension_change_counts(Warehouse.from_dir(spark, folder))) == Counter(plain.kinds)


def test_new_events(spark, given):
    folder, plain = given
    last, before = plain.dates[-1], plain.dates[-2]
    new = Counter(r[:-1] for r in plain.reports[last]) - Counter(r[:-1] for r in plain.reports[before])
    assert bag(jobs.fraud_new_events(spark, folder)) == Counter({(*r, last): n for r, n in new.items()})


def test_city_change_timed_from_the_previous_fact(spark, given):
    folder, plain = given
    want = Counter()
    for seq in plain.sequences(plain.enrich()).values():
        for before, e in zip(seq, seq[1:]):
            moved = None not in (city(before), city(e)) and city(before) != city(e)
            if moved and e["otype"] not in (None, "PAYMENT") and e["t"] - before["t"] < dt.timedelta(days=1):
                want[e["t"], e["clt"]["passport_num"], full_name(e["clt"]), e["clt"]["phone"], "3", plain.dates[-1]] += 1
    assert want and bag(jobs.fraud_city_change_previous(spark, folder)) == want
