"""Entry points: one function per report or load, each `(spark, tables_dir)`.

`tables_dir` holds the landed inputs as `<name>.parquet`: `txn_feed`,
`terminal_feed`, `blacklist_feed` (rows of the daily files, with their file
names) and `src_accounts`, `src_cards`, `src_clients` (source journals). Each
function returns a lazy DataFrame; the caller decides when to run it.

Loads and reports are computed for every complete batch date in order, as the
daily job would have left them after its last run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions import scalars as S
from cardwatch.operators import rules, scd2
from cardwatch.operators.enrich import ALL
from cardwatch.plans import views
from cardwatch.plans.warehouse import Warehouse
from cardwatch.sources import journal
from cardwatch.storage import materialize

# Moments used by the point-in-time reports.
AS_OF_MOMENT = dt.datetime(2026, 2, 15, 12, 0, 0)
SOURCE_STATE_MOMENT = dt.datetime(2026, 2, 28, 0, 47, 0)
MARK_MOMENT = dt.datetime(2026, 2, 14, 0, 47, 0)
MARK_RUN_MOMENT = dt.datetime(2026, 2, 15, 0, 47, 0)
# The batch date whose files proved faulty.
FAULTY_DATE = dt.date(2026, 2, 19)


def _wh(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse.from_dir(spark, tables_dir)


# -- loads ----------------------------------------------------------------------


def load_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction fact after all complete dates: first load of an id wins."""
    return _wh(spark, tables_dir).transactions.drop("batch_dt")


def load_blacklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blacklist fact: each passport with the entry date of its first listing."""
    return _wh(spark, tables_dir).blacklist.drop("batch_dt")


def _history(dim: scd2.Dimension):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return _wh(spark, tables_dir).history(dim)

    run.__name__ = f"load_{dim.name}"
    run.__doc__ = f"Type-2 {dim.name} history after the last daily run."
    return run


load_terminals = _history(scd2.TERMINALS)
load_accounts = _history(scd2.ACCOUNTS)
load_cards = _history(scd2.CARDS)
load_clients = _history(scd2.CLIENTS)


def watermark_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.watermark_table(_wh(spark, tables_dir))


def feed_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.feed_discovery(_wh_inputs_only(spark, tables_dir))


def _wh_inputs_only(spark: SparkSession, tables_dir: str) -> Warehouse:
    from cardwatch.plans.warehouse import read_inputs

    return Warehouse(read_inputs(spark, tables_dir), dates=[])


# -- source journals --------------------------------------------------------------


def _source_state(dim: scd2.Dimension):
    def run(spark: SparkSession, tables_dir: str, at: dt.datetime = SOURCE_STATE_MOMENT) -> DataFrame:
        j = spark.read.parquet(f"{tables_dir}/src_{dim.name}.parquet")
        return journal.source_state(j, dim, at)

    run.__name__ = f"source_state_{dim.name}"
    run.__doc__ = f"The {dim.name} source table as a run at `at` sees it."
    return run


source_state_accounts = _source_state(scd2.ACCOUNTS)
source_state_cards = _source_state(scd2.CARDS)
source_state_clients = _source_state(scd2.CLIENTS)


def changed_since_mark(
    spark: SparkSession,
    tables_dir: str,
    mark: dt.datetime = MARK_MOMENT,
    at: dt.datetime = MARK_RUN_MOMENT,
) -> DataFrame:
    """Client rows a run at `at` stages: changed strictly after `mark`."""
    j = spark.read.parquet(f"{tables_dir}/src_clients.parquet")
    state = journal.source_state(j, scd2.CLIENTS, at)
    return state.filter(S.changed_after("update_dt", "create_dt", mark)).withColumn(
        "high_water", S.change_time(F.col("update_dt"), F.col("create_dt"))
    )


# -- views ------------------------------------------------------------------------


def _view(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(_wh(spark, tables_dir))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


current_terminals = _view(views.current_terminals)
current_accounts = _view(views.current_accounts)
current_cards = _view(views.current_cards)
current_clients = _view(views.current_clients)
card_owners = _view(views.card_owners)
blacklisted_clients = _view(views.blacklisted_clients)
expired_passports = _view(views.expired_passports)
expired_accounts = _view(views.expired_accounts)
card_reassignments = _view(views.card_reassignments)
terminal_moves = _view(views.terminal_moves)
client_change_log = _view(views.client_change_log)
deleted_entities = _view(views.deleted_entities)
dimension_change_counts = _view(views.dimension_change_counts)
history_checks = _view(views.history_checks)
history_source_reconciliation = _view(views.history_source_reconciliation)
rejected_feed_rows = _view(views.rejected_feed_rows)
resent_transactions = _view(views.resent_transactions)
late_transactions = _view(views.late_transactions)
load_audit = _view(views.load_audit)
blacklist_date_conflicts = _view(views.blacklist_date_conflicts)
orphan_transactions = _view(views.orphan_transactions)
enrich_transactions = _view(views.enrich_transactions)
card_city_sequence = _view(views.card_city_sequence)
approx_cards_per_terminal = _view(views.approx_cards_per_terminal)
approx_amount_quantiles = _view(views.approx_amount_quantiles)
client_link_groups = _view(views.client_link_groups)
learned_fraud_scoring = _view(views.learned_fraud_scoring)
amount_probing = _view(views.amount_probing)
card_behaviour_features = _view(views.card_behaviour_features)
daily_turnover = _view(views.daily_turnover)
report_by_terminal_city = _view(views.report_by_terminal_city)
client_fraud_exposure = _view(views.client_fraud_exposure)
compromised_terminals = _view(views.compromised_terminals)


def clients_as_of(spark: SparkSession, tables_dir: str, at: dt.datetime = AS_OF_MOMENT) -> DataFrame:
    return views.clients_as_of(_wh(spark, tables_dir), at)


def terminals_as_of(spark: SparkSession, tables_dir: str, at: dt.datetime = AS_OF_MOMENT) -> DataFrame:
    return views.terminals_as_of(_wh(spark, tables_dir), at)


# -- fraud report ---------------------------------------------------------------


def fraud_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report of the last complete batch date."""
    return _wh(spark, tables_dir).fraud_report()


def fraud_passport(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = _wh(spark, tables_dir)
    return rules.passport_account_events(w.enriched(), w.last_date).filter(F.col("event_type") == "1")


def fraud_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = _wh(spark, tables_dir)
    return rules.passport_account_events(w.enriched(), w.last_date).filter(F.col("event_type") == "2")


def fraud_city_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = _wh(spark, tables_dir)
    return rules.city_change_events(materialize(w.enriched().select(*rules.INPUT_COLUMNS)), w.last_date, gap=rules.NEXT)


def fraud_city_change_previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = _wh(spark, tables_dir)
    return rules.city_change_events(materialize(w.enriched().select(*rules.INPUT_COLUMNS)), w.last_date, gap=rules.PREVIOUS)


def fraud_report_all_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with every dimension version joined, as the original matching did."""
    return _wh(spark, tables_dir).fraud_report(versions=ALL)


def fraud_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows per report date and event type over the cumulative report."""
    return _wh(spark, tables_dir).event_counts()


def fraud_event_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fraud event of the cumulative report once, so that the fraud team handles it once."""
    return _wh(spark, tables_dir).event_register()


def fraud_new_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the last date's report that the date before did not have (bag difference)."""
    return _wh(spark, tables_dir).new_events()


# -- the daily job --------------------------------------------------------------


def daily_batch(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the daily job for every complete date and return its report table."""
    from cardwatch.plans.daily import DailyJob
    from cardwatch.plans.warehouse import read_inputs
    from cardwatch.storage import new_work_dir

    job = DailyJob(read_inputs(spark, tables_dir), state_dir or new_work_dir(spark, "daily"))
    job.run()
    return job.report()


def withdraw_faulty_date(
    spark: SparkSession, tables_dir: str, faulty: dt.date = FAULTY_DATE, state_dir: str | None = None
) -> DataFrame:
    """Run the daily job, take one date's files back and return the report table."""
    from cardwatch.plans.daily import DailyJob
    from cardwatch.plans.warehouse import read_inputs
    from cardwatch.storage import new_work_dir

    job = DailyJob(read_inputs(spark, tables_dir), state_dir or new_work_dir(spark, "withdrawal"))
    job.run()
    job.withdraw(faulty)
    return job.report()


class StopRequested(RuntimeError):
    """Raised by a write hook to stop the job at a chosen point."""


def resume_daily_batch(
    spark: SparkSession, tables_dir: str, stops: tuple[tuple[int, str], ...] = ((0, "hist_terminals"), (1, "report"), (-1, "transactions"))
) -> DataFrame:
    """Stop the daily job after the given writes - (date position, step) - and
    start it again each time on the same state; return the final report.

    Each restart finds the last finished date from the stored marks and redoes
    the unfinished one from its inputs.
    """
    from cardwatch.plans.daily import DailyJob
    from cardwatch.plans.warehouse import read_inputs
    from cardwatch.sources import feeds as feeds_mod
    from cardwatch.storage import new_work_dir

    inputs = read_inputs(spark, tables_dir)
    dates = feeds_mod.complete_dates(inputs.txn_feed, inputs.terminal_feed, inputs.blacklist_feed)
    state = new_work_dir(spark, "resume")
    pending = [(dates[i], step) for i, step in stops if dates]

    def hook(d: dt.date, step: str) -> None:
        if pending and pending[0] == (d, step):
            pending.pop(0)
            raise StopRequested(f"stopped after {step} of {d}")

    for _ in range(len(stops) + 1):
        try:
            DailyJob(inputs, state, on_write=hook).run()
            break
        except StopRequested:
            continue
    return DailyJob(inputs, state).report()
