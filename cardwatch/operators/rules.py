"""The three fraud rules and the report row they produce.

Type '1': the client's passport is blacklisted (whatever its entry date) or its
validity ended before the transaction. Type '2': not type 1, and the account's
validity ended before the transaction. Type '3': a non-payment transaction in
another city than the card's previous one, with the card's next transaction
less than a day later. A fact gives at most one of types 1 and 2 and may also
give type 3. Declined transactions count like any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import scalars as S
from cardwatch.operators.enrich import ALL, AS_OF
from cardwatch.operators.neighbours import with_neighbours, with_neighbours_by_run

REPORT_COLUMNS = ("event_dt", "passport", "fio", "phone", "event_type", "report_dt")
REPORT_SCHEMA = (
    "event_dt timestamp_ntz, passport string, fio string, phone string, event_type string, report_dt date"
)
NEXT = "next"
PREVIOUS = "previous"
#: What the rules and the report read of a fact matched as of its time.
INPUT_COLUMNS = (
    *("transaction_id", "transaction_date", "amount", "card_num", "oper_type", "oper_result", "blacklisted"),
    *("act_account", "act_valid_to", "ter_terminal_city", "ter_terminal_type", "clt_client_id", "clt_last_name"),
    *("clt_first_name", "clt_patronymic", "clt_passport_num", "clt_passport_valid_to", "clt_phone"),
)
#: What they read besides of a fact matched with every version.
VERSION_COLUMNS = (
    *("crd_card_num", "crd_effective_from", "act_effective_from", "clt_effective_from", "ter_effective_from"),
    "clt_effective_to",
)


def reported() -> list[Column]:
    """What a report row says of its transaction and client."""
    return [
        F.col("transaction_date").alias("event_dt"),
        F.col("clt_passport_num").alias("passport"),
        S.full_name(F.col("clt_last_name"), F.col("clt_first_name"), F.col("clt_patronymic")).alias("fio"),
        F.col("clt_phone").alias("phone"),
    ]


def report_rows(df: DataFrame, event_type: Column, report_dt: dt.date) -> DataFrame:
    """Select, rename and stamp the six report columns."""
    return df.select(*reported(), event_type.alias("event_type"), F.lit(report_dt).alias("report_dt"))


def passport_or_account_type(enriched: DataFrame):
    """'1', '2' or null for an enriched row: the first rule that holds."""
    t = F.col("transaction_date")
    passport_bad = F.col("clt_client_id").isNotNull() & (
        F.coalesce(F.col("blacklisted"), F.lit(False)) | (F.col("clt_passport_valid_to") < t)
    )
    account_bad = F.col("act_account").isNotNull() & (F.col("act_valid_to") < t)
    return F.when(passport_bad, F.lit("1")).when(account_bad, F.lit("2"))


def passport_account_events(enriched: DataFrame, report_dt) -> DataFrame:
    """Report rows of types 1 and 2."""
    flagged = enriched.withColumn("_type", passport_or_account_type(enriched)).filter(
        F.col("_type").isNotNull()
    )
    return report_rows(flagged, F.col("_type"), report_dt)


def card_sequence(enriched: DataFrame, versions: str = AS_OF) -> DataFrame:
    """Rows that take part in the city-change rule, with the previous row's city
    and time and the next row's time, per card in (time, id) order.

    With `as_of` these are facts whose client is found, keyed by the fact's
    card number. With `all` they are combinations whose client version is open,
    keyed by the card version's stored number and ordered also by the versions'
    start times.
    """
    if versions == ALL:
        base = enriched.filter(F.col("clt_effective_to") == S.open_end())
        key = "crd_card_num"
        order = [
            "transaction_date",
            "transaction_id",
            "crd_effective_from",
            "act_effective_from",
            "clt_effective_from",
            "ter_effective_from",
        ]
    else:
        base = enriched.filter(F.col("clt_client_id").isNotNull())
        key = "card_num"
        order = ["transaction_date", "transaction_id"]
    return with_neighbours(
        base,
        key=key,
        order=order,
        time_col="transaction_date",
        prev_cols={"prev_city": "ter_terminal_city", "prev_date": "transaction_date"},
        next_cols={"next_date": "transaction_date"},
    )


def card_sequence_by_run(spans: DataFrame) -> DataFrame:
    """`card_sequence` after each run, for facts with the spans of runs in which they hold."""
    return with_neighbours_by_run(
        spans,
        key="card_num",
        order=["transaction_date", "transaction_id"],
        prev_cols={"prev_city": "ter_terminal_city"},
        next_cols={"next_date": "transaction_date"},
    )


def city_change_condition(gap: str = NEXT):
    city, prev_city = F.col("ter_terminal_city"), F.col("prev_city")
    t = F.col("transaction_date")
    moved = city.isNotNull() & prev_city.isNotNull() & (city != prev_city)
    not_payment = F.col("oper_type").isNotNull() & (F.col("oper_type") != "PAYMENT")
    if gap == PREVIOUS:
        quick = F.col("prev_date").isNotNull() & S.under_one_day(t, F.col("prev_date"))
    else:
        quick = F.col("next_date").isNotNull() & S.under_one_day(F.col("next_date"), t)
    return moved & not_payment & quick


def city_change_events(
    enriched: DataFrame, report_dt: dt.date, gap: str = NEXT, versions: str = AS_OF
) -> DataFrame:
    """Report rows of type 3. Rows failing the tests still count as neighbours."""
    seq = card_sequence(enriched, versions)
    return report_rows(seq.filter(city_change_condition(gap)), F.lit("3"), report_dt)


def flagged_facts(enriched: DataFrame) -> DataFrame:
    """The facts behind the report: one row per report row, with its `event_type`."""
    by_state = enriched.withColumn("event_type", passport_or_account_type(enriched))
    by_city = card_sequence(enriched).filter(city_change_condition()).withColumn("event_type", F.lit("3"))
    return by_state.filter(F.col("event_type").isNotNull()).unionByName(by_city.select(*by_state.columns))


def fraud_report(enriched: DataFrame, report_dt: dt.date, gap: str = NEXT, versions: str = AS_OF) -> DataFrame:
    """All three types in the report layout; a bag."""
    return passport_account_events(enriched, report_dt).unionByName(
        city_change_events(enriched, report_dt, gap, versions)
    )
