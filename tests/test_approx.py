"""Approximate aggregates against exact answers, within their stated error."""

import pytest
from pyspark.sql import functions as F

from cardwatch import jobs
from cardwatch.plans.warehouse import Warehouse

from conftest import tables


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse.from_dir(spark, tables("sf0.01"))


def test_cards_per_terminal(spark, wh):
    got = {r.terminal: r.approx_cards for r in jobs.approx_cards_per_terminal(spark, tables("sf0.01")).collect()}
    f = wh.transactions.filter(F.col("terminal").isNotNull() & F.col("card_num").isNotNull())
    exact = {r.terminal: r.n for r in f.groupBy("terminal").agg(F.countDistinct("card_num").alias("n")).collect()}
    assert set(got) == set(exact)
    within5 = 0
    for t, n in exact.items():
        err = abs(got[t] - n)
        if n < 100:
            assert err <= 1, (t, n, got[t])
        assert err <= 0.15 * n
        within5 += err <= 0.05 * n
    assert within5 >= 0.95 * len(exact)


def test_amount_quantiles(spark, wh):
    got = {r.oper_type: r for r in jobs.approx_amount_quantiles(spark, tables("sf0.01")).collect()}
    f = wh.transactions.filter(F.col("oper_type").isNotNull())
    for op in [r.oper_type for r in f.select("oper_type").distinct().collect()]:
        amounts = sorted(float(r.amount) for r in f.filter(F.col("oper_type") == op).select("amount").collect())
        n = len(amounts)
        assert got[op].n == n
        for q, v in ((0.5, got[op].p50), (0.99, got[op].p99)):
            lo = sum(a < v for a in amounts)
            hi = sum(a <= v for a in amounts)
            target = q * n
            # Some rank the value can take lies within 1% of n of the exact rank.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (op, q, v)
