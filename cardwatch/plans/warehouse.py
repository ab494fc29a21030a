"""The warehouse after a series of daily runs, computed in one pass (backfill).

For the complete batch dates D1 < D2 < ... < Dn, the daily job loads D's files
and then runs the source extracts at D+1 00:47:00. `Warehouse` derives what
those n runs leave behind - facts, blacklist, the four histories and the
watermarks - without replaying them one by one: each history is rebuilt from
the per-run state changes of its keys (`scd2.versions_from_states`), and each
fact keeps the line of the earliest batch that delivered its key. The result
equals running `plans.daily` for every date in order, which the tests check.

Every version carries the index of the run that opened it, so the history as
it stood after any earlier run, and the report of that date, follow from the
same build.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions import scalars as S
from cardwatch.operators import facts as facts_ops
from cardwatch.operators import rules
from cardwatch.operators import scd2
from cardwatch.operators.enrich import AS_OF, enrich, ownership_spans
from cardwatch.sources import feeds, journal
from cardwatch.sources.inbox import Inbox
from cardwatch.sources.live import SourceTables
from cardwatch.storage import materialize

INPUT_TABLES = ("txn_feed", "terminal_feed", "blacklist_feed", "src_accounts", "src_cards", "src_clients")
REGISTER_SCHEMA = (
    "transaction_id string, event_type string, event_dt timestamp_ntz, passport string, fio string, phone string, "
    "first_report_dt date, last_report_dt date, reports bigint, dropped boolean"
)


class JobInputs(NamedTuple):
    """Where the daily job takes its data from: daily feed files and source tables."""

    feeds: feeds.LandedFeeds | Inbox
    sources: journal.Journals | SourceTables


@dataclass(frozen=True)
class Inputs:
    """Landed feed rows and source journals, as the jobs receive them."""

    txn_feed: DataFrame
    terminal_feed: DataFrame
    blacklist_feed: DataFrame
    src_accounts: DataFrame
    src_cards: DataFrame
    src_clients: DataFrame

    @property
    def feeds(self) -> feeds.LandedFeeds:
        return feeds.LandedFeeds(self.txn_feed, self.terminal_feed, self.blacklist_feed)

    @property
    def sources(self) -> journal.Journals:
        return journal.Journals(self.journal)

    def journal(self, dim: scd2.Dimension) -> DataFrame:
        return {"accounts": self.src_accounts, "cards": self.src_cards, "clients": self.src_clients}[dim.name]


def read_inputs(spark: SparkSession, tables_dir: str) -> Inputs:
    """Read the six input tables from `<tables_dir>/<name>.parquet`."""
    return Inputs(*[spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in INPUT_TABLES])


def terminal_snapshots(terminal_feed: DataFrame, dates: list[dt.date]) -> DataFrame:
    """One row per terminal and batch date: the row with the smallest row_no of
    that date's file."""
    return first_listed(feeds.rows_of(terminal_feed, feeds.TERMINALS, dates))


def first_listed(rows: DataFrame) -> DataFrame:
    """One row per terminal and `batch_dt` of terminal rows: the one with the smallest row_no."""
    # A file lists a terminal once or twice, so rows are dealt out before they are grouped.
    rows = rows.filter(F.col("terminal_id").isNotNull()).repartition("terminal_id", "batch_dt")
    pick = F.min(F.struct("row_no", *scd2.TERMINALS.tracked)).alias("r")
    return rows.groupBy("terminal_id", "batch_dt").agg(pick).select(
        "terminal_id", "batch_dt", *[F.col(f"r.{c}").alias(c) for c in scd2.TERMINALS.tracked]
    )


def terminal_state_changes(spark: SparkSession, terminal_feed: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Per terminal, the runs at which it is listed and the first run of each
    absence (the day after a listing that is not followed by one)."""
    runs = spark.createDataFrame(
        [(d, i, S.batch_start(d), S.run_time(d)) for i, d in enumerate(dates)],
        "batch_dt date, run_idx int, batch_start timestamp_ntz, run_ts timestamp_ntz",
    )
    # One row per batch date: a bounded, tiny table.
    runs_b = F.broadcast(runs)
    snap = terminal_snapshots(terminal_feed, dates).join(runs_b, "batch_dt")
    tracked = list(scd2.TERMINALS.tracked)
    present = snap.select(
        "terminal_id",
        "run_idx",
        "run_ts",
        F.lit(True).alias("present"),
        *tracked,
        F.col("batch_start").alias("first_ts"),
        F.col("batch_start").alias("change_ts"),
    )
    last_idx = len(dates) - 1
    w = Window.partitionBy("terminal_id").orderBy("run_idx")
    nxt = F.lead("run_idx").over(w)
    gaps = snap.select("terminal_id", "run_idx", nxt.alias("_next")).filter(
        (F.col("run_idx") < last_idx) & (F.col("_next").isNull() | (F.col("_next") > F.col("run_idx") + 1))
    )
    absent = gaps.select("terminal_id", (F.col("run_idx") + 1).alias("run_idx")).join(
        runs_b.select("run_idx", "run_ts"), "run_idx"
    ).select(
        "terminal_id",
        "run_idx",
        "run_ts",
        F.lit(False).alias("present"),
        *[F.lit(None).cast("string").alias(c) for c in tracked],
        F.lit(None).cast("timestamp_ntz").alias("first_ts"),
        F.lit(None).cast("timestamp_ntz").alias("change_ts"),
    )
    return present.unionByName(absent)


class Warehouse:
    """State after the daily runs of `dates` (default: every complete batch date)."""

    def __init__(self, inputs: Inputs, dates: list[dt.date] | None = None):
        self.inputs = inputs
        self.spark = inputs.txn_feed.sparkSession
        if dates is None:
            dates = feeds.complete_dates(inputs.txn_feed, inputs.terminal_feed, inputs.blacklist_feed)
        self.dates = list(dates)
        self._versions: dict[str, DataFrame] = {}

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str) -> "Warehouse":
        return cls(read_inputs(spark, tables_dir))

    # -- runs ---------------------------------------------------------------

    @property
    def last_date(self) -> dt.date | None:
        return self.dates[-1] if self.dates else None

    @property
    def last_run_time(self) -> dt.datetime | None:
        return S.run_time(self.last_date) if self.dates else None

    def run_index(self, batch_dt: dt.date) -> int:
        return self.dates.index(batch_dt)

    # -- transaction fact ---------------------------------------------------

    @cached_property
    def parsed_transaction_lines(self) -> DataFrame:
        """Every line of the complete dates' transaction files, typed, with its `reason`."""
        lines = feeds.rows_of(self.inputs.txn_feed, feeds.TRANSACTIONS, self.dates)
        return facts_ops.parse_transaction_lines(lines)

    @cached_property
    def valid_transaction_lines(self) -> DataFrame:
        return facts_ops.valid_transactions(self.parsed_transaction_lines)

    @cached_property
    def transactions(self) -> DataFrame:
        """The transaction fact, with `batch_dt`: the date that loaded each id."""
        return facts_ops.first_wins_transactions(self.valid_transaction_lines, keep_batch_dt=True)

    def transactions_through(self, batch_dt: dt.date) -> DataFrame:
        return self.transactions.filter(F.col("batch_dt") <= F.lit(batch_dt))

    # -- blacklist fact -----------------------------------------------------

    @cached_property
    def parsed_blacklist_rows(self) -> DataFrame:
        rows = feeds.rows_of(self.inputs.blacklist_feed, feeds.BLACKLIST, self.dates)
        return facts_ops.parse_blacklist_rows(rows)

    @cached_property
    def blacklist(self) -> DataFrame:
        """The blacklist fact, with `batch_dt`: the date that first listed each passport."""
        valid = self.parsed_blacklist_rows.filter(F.col("reason").isNull())
        return facts_ops.first_listing(valid, keep_batch_dt=True)

    def blacklist_through(self, batch_dt: dt.date) -> DataFrame:
        return self.blacklist.filter(F.col("batch_dt") <= F.lit(batch_dt))

    # -- histories ----------------------------------------------------------

    def state_changes(self, dim: scd2.Dimension) -> DataFrame:
        if dim is scd2.TERMINALS:
            return terminal_state_changes(self.spark, self.inputs.terminal_feed, self.dates)
        return journal.state_changes(self.inputs.journal(dim), dim, self.dates)

    def versions(self, dim: scd2.Dimension) -> DataFrame:
        """All versions after the last run, tagged with the runs that opened them."""
        if dim.name not in self._versions:
            self._versions[dim.name] = scd2.versions_from_states(self.state_changes(dim), dim)
        return self._versions[dim.name]

    def history(self, dim: scd2.Dimension, after: dt.date | None = None) -> DataFrame:
        """The history table after the run of `after` (default: the last run)."""
        if after is None or after == self.last_date:
            return self.versions(dim).select(*dim.history_columns)
        return scd2.history_after_run(self.versions(dim), dim, self.run_index(after))

    def current(self, dim: scd2.Dimension) -> DataFrame:
        return scd2.current(self.history(dim), dim)

    # -- watermarks ---------------------------------------------------------

    def marks(self) -> DataFrame:
        """The watermark table: one mark per source table, and the terminal
        feed's last loaded batch date."""
        out = None
        for dim in scd2.SOURCE_DIMENSIONS:
            m = journal.high_water_marks(self.state_changes(dim), dim)
            out = m if out is None else out.unionByName(m)
        term = self.spark.createDataFrame(
            [("XLSX", "TERMINALS", S.batch_start(self.last_date) if self.dates else S.FLOOR)],
            "schema_name string, table_name string, max_update_dt timestamp_ntz",
        )
        return out.unionByName(term)

    # -- report -------------------------------------------------------------

    def enriched(self, after: dt.date | None = None, versions: str = AS_OF) -> DataFrame:
        """Facts loaded through `after`, each with its `batch_dt`, and the versions of the
        histories after that date's run."""
        after = after or self.last_date
        return enrich(
            self.transactions_through(after),
            self.history(scd2.CARDS, after),
            self.history(scd2.ACCOUNTS, after),
            self.history(scd2.CLIENTS, after),
            self.history(scd2.TERMINALS, after),
            self.blacklist_through(after),
            versions=versions,
        )

    def fraud_report(
        self, report_dt: dt.date | None = None, gap: str = rules.NEXT, versions: str = AS_OF
    ) -> DataFrame:
        report_dt = report_dt or self.last_date
        # The rules read the enriched facts three times (types 1 and 2, and the
        # two halves of the card sequence); compute the joins once.
        read = rules.INPUT_COLUMNS if versions == AS_OF else (*rules.INPUT_COLUMNS, *rules.VERSION_COLUMNS)
        enriched = self.enriched(report_dt, versions).select(*read)
        return rules.fraud_report(materialize(enriched), report_dt, gap, versions)

    def flagged_facts(self) -> DataFrame:
        """The facts behind the last date's report, one row per report row."""
        return rules.flagged_facts(materialize(self.enriched().select(*rules.INPUT_COLUMNS)))

    def event_spans(self, *columns: str, since: int = 0) -> DataFrame:
        """Every fraud event of the reports from run `since` on: `transaction_id`, `event_type`, the given
        columns of its matched fact, and the runs `first_run` to `last_run` whose reports hold it in this form.

        The report of run d covers the facts loaded through d, matched with the histories
        after d. Facts meet the histories once, for whole spans of runs, and so do the
        neighbours on which a city change depends.
        """
        last = len(self.dates) - 1
        idx = F.broadcast(self._date_index())
        spans = ownership_spans(
            self.transactions.join(idx, "batch_dt").drop("batch_dt"),
            *[self.versions(dim) for dim in (scd2.CARDS, scd2.ACCOUNTS, scd2.CLIENTS, scd2.TERMINALS)],
            self.blacklist.join(idx, "batch_dt"),
            last,
        ).filter(F.col("act_account").isNotNull() & (F.col("_last_run") >= since))
        read = ["transaction_id", "transaction_date", "card_num", "oper_type", "ter_terminal_city"]
        spans = spans.withColumns(
            {
                "event_type": rules.passport_or_account_type(spans),
                "_known": F.col("clt_client_id").isNotNull(),
                "_first_run": F.greatest("_first_run", F.lit(since)),
            }
        )
        spans = materialize(spans.select(*dict.fromkeys([*read, *columns]), "event_type", "_known", "_first_run", "_last_run"))
        by_city = rules.card_sequence_by_run(spans.filter("_known").drop("event_type", "_known"))
        by_city = by_city.filter(rules.city_change_condition()).withColumn("event_type", F.lit("3"))
        wanted = ["transaction_id", "event_type", *columns, F.col("_first_run").alias("first_run"), F.col("_last_run").alias("last_run")]
        return spans.filter(F.col("event_type").isNotNull()).select(*wanted).unionByName(by_city.select(*wanted))

    def reported_spans(self, since: int = 0) -> DataFrame:
        """`event_spans` with what the reports say of each event: `event_dt`, `passport`, `fio` and `phone`.

        Few facts are events, so all of them carry only which client version they met; its
        names and numbers are looked up for the events.
        """
        events = self.event_spans("transaction_date", "clt_client_id", "clt_effective_from", since=since)
        events = events.withColumnsRenamed({"clt_client_id": "_client", "clt_effective_from": "_client_from"})
        clients = self.versions(scd2.CLIENTS)
        clients = clients.select(*[F.col(c).alias(f"clt_{c}") for c in scd2.CLIENTS.history_columns])
        met = (F.col("_client") == F.col("clt_client_id")) & (F.col("_client_from") == F.col("clt_effective_from"))
        return events.join(clients, met, "left").select("transaction_id", "event_type", *rules.reported(), "first_run", "last_run")

    def run_date(self, run: Column) -> Column:
        """The batch date of a run index."""
        return F.element_at(F.array(*[F.lit(d) for d in self.dates]), run + 1)

    def cumulative_report(self) -> DataFrame:
        """Every date's report, as the daily job appends them."""
        if not self.dates:
            return self.spark.createDataFrame([], rules.REPORT_SCHEMA)
        rows = self.reported_spans().withColumn("_run", F.explode(F.sequence("first_run", "last_run")))
        return rows.withColumn("report_dt", self.run_date(F.col("_run"))).select(*rules.REPORT_COLUMNS)

    def event_counts(self) -> DataFrame:
        """Report rows per report date and event type, counted by span before the dates are told apart."""
        if not self.dates:
            return self.spark.createDataFrame([], "report_dt date, event_type string, events bigint")
        spans = self.event_spans().groupBy("event_type", "first_run", "last_run").agg(F.count(F.lit(1)).alias("n"))
        runs = spans.select("event_type", "n", F.explode(F.sequence("first_run", "last_run")).alias("_run"))
        counts = runs.groupBy("_run", "event_type").agg(F.sum("n").alias("events"))
        return counts.select(self.run_date(F.col("_run")).alias("report_dt"), "event_type", "events")

    def new_events(self) -> DataFrame:
        """Rows of the last date's report that the date before did not have; a bag.

        A row that both reports hold counts for neither, so only what came or went is compared.
        """
        if not self.dates:
            return self.spark.createDataFrame([], rules.REPORT_SCHEMA)
        last = len(self.dates) - 1
        came, went = F.col("first_run") == last, F.col("last_run") < last
        changed = self.reported_spans(since=max(0, last - 1)).filter(came | went)
        more = F.sum(F.when(came, 1).otherwise(-1))
        rows = changed.groupBy("event_dt", "passport", "fio", "phone", "event_type").agg(more.alias("_more")).filter("_more > 0")
        rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_more")))
        return rows.withColumn("report_dt", F.lit(self.last_date)).select(*rules.REPORT_COLUMNS)

    def event_register(self) -> DataFrame:
        """Each fraud event once, however many dates report it.

        An event is a transaction with an event type. The person's data are those of the
        last report that holds it; `dropped` tells that the newest report doesn't.
        """
        if not self.dates:
            return self.spark.createDataFrame([], REGISTER_SCHEMA)
        person = ("passport", "fio", "phone")
        events = self.reported_spans().groupBy("transaction_id", "event_type").agg(
            F.min("event_dt").alias("event_dt"),
            F.min("first_run").alias("_first"),
            F.max(F.struct("last_run", *person)).alias("_last"),
            F.sum(F.col("last_run") - F.col("first_run") + 1).alias("reports"),
        )
        last = F.col("_last.last_run")
        return events.select(
            "transaction_id",
            "event_type",
            "event_dt",
            *[F.col(f"_last.{c}").alias(c) for c in person],
            self.run_date(F.col("_first")).alias("first_report_dt"),
            self.run_date(last).alias("last_report_dt"),
            "reports",
            (last < len(self.dates) - 1).alias("dropped"),
        )

    def _date_index(self) -> DataFrame:
        """batch_dt -> run index; one row per complete date."""
        return self.spark.createDataFrame(
            [(d, i) for i, d in enumerate(self.dates)], "batch_dt date, run_idx int"
        )
