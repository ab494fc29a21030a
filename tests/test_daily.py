"""The daily job: written state equals the one-pass build, reruns change
nothing, and a job stopped after any write resumes to the same result."""

import datetime as dt
import os
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from cardwatch.operators import scd2
from cardwatch.plans.warehouse import Inputs, read_inputs
from cardwatch.sources import feeds

from conftest import tables

DAYS = 6


def first_days(inputs: Inputs, n: int) -> Inputs:
    """The same tables with only the feed files of the first n complete dates."""
    dates = feeds.complete_dates(inputs.txn_feed, inputs.terminal_feed, inputs.blacklist_feed)[:n]
    keep = [f"{f}_{d:%d%m%Y}" for d in dates for f in feeds.FEEDS]

    def cut(df):
        return df.filter(F.regexp_replace("file_name", r"\.[^.]*$", "").isin(keep))

    return Inputs(cut(inputs.txn_feed), cut(inputs.terminal_feed), cut(inputs.blacklist_feed),
                  inputs.src_accounts, inputs.src_cards, inputs.src_clients)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(request, spark):
    return first_days(read_inputs(spark, tables(request.param)), DAYS)


def state(job):
    """Everything that the job has stored, after each of its dates."""
    out = {"report": bag(job.report())}
    for d in job.finished_dates():
        out |= {(d, dim.name): bag(job.history(dim, d)) for dim in scd2.ALL_DIMENSIONS}
        out |= {(d, "facts"): bag(job.facts(d)), (d, "blacklist"): bag(job.blacklist(d)), (d, "marks"): job.marks_after(d)}
    return out


class CountedFeeds(feeds.LandedFeeds):
    """Feeds that note which dates were put away."""

    def put_away(self, batch_dt):
        self.away = [*getattr(self, "away", []), batch_dt]


def test_one_date_reads_only_its_files(inputs):
    day = feeds.rows_of(inputs.txn_feed, feeds.TRANSACTIONS, [dt.date(2026, 2, 3)])
    assert "StringStartsWith(file_name,transactions_03022026)" in day._jdf.queryExecution().toString()
