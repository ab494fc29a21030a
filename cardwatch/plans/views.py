"""Reports over the warehouse: current and point-in-time views, change logs,
audits and data-quality listings.

Every function takes a `Warehouse` (the state after the daily runs) and returns
a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import scalars as S
from cardwatch.operators import behaviour, probing, rules, scd2
from cardwatch.operators.enrich import at_terminal, contract_view
from cardwatch.plans.warehouse import Warehouse
from cardwatch.sources import feeds, journal
from cardwatch.storage import materialize

# -- current and point-in-time views ------------------------------------------


def current_terminals(w: Warehouse) -> DataFrame:
    return w.current(scd2.TERMINALS).select(*scd2.TERMINALS.columns, "effective_from")


def current_accounts(w: Warehouse) -> DataFrame:
    return w.current(scd2.ACCOUNTS).select(*scd2.ACCOUNTS.columns, "effective_from")


def current_cards(w: Warehouse) -> DataFrame:
    return w.current(scd2.CARDS).select(
        S.trim_key(F.col("card_num")).alias("card_num"), "account", "effective_from"
    )


def current_clients(w: Warehouse) -> DataFrame:
    return w.current(scd2.CLIENTS).select(*scd2.CLIENTS.columns, "effective_from")


def clients_as_of(w: Warehouse, at: dt.datetime) -> DataFrame:
    return scd2.as_of(w.history(scd2.CLIENTS), at).select(
        *scd2.CLIENTS.columns, "effective_from", "effective_to"
    )


def terminals_as_of(w: Warehouse, at: dt.datetime) -> DataFrame:
    return scd2.as_of(w.history(scd2.TERMINALS), at).select(
        *scd2.TERMINALS.columns, "effective_from", "effective_to"
    )


def card_owners(w: Warehouse) -> DataFrame:
    cards = current_cards(w)
    accounts = current_accounts(w).select(F.col("account").alias("_acc"), F.col("client").alias("client_id"))
    clients = current_clients(w).select(
        F.col("client_id").alias("_cid"),
        S.full_name(F.col("last_name"), F.col("first_name"), F.col("patronymic")).alias("fio"),
    )
    return (
        cards.join(accounts, F.col("account") == F.col("_acc"), "left")
        .join(clients, F.col("client_id") == F.col("_cid"), "left")
        .select("card_num", "account", "client_id", "fio")
    )


def blacklisted_clients(w: Warehouse) -> DataFrame:
    bl = w.blacklist.select(F.col("passport_num").alias("_p"), "entry_dt")
    return (
        current_clients(w)
        .join(bl, F.col("passport_num") == F.col("_p"), "inner")
        .select("client_id", "passport_num", "entry_dt")
    )


def expired_passports(w: Warehouse) -> DataFrame:
    r = S.lit_ntz(w.last_run_time)
    return current_clients(w).filter(F.col("passport_valid_to") < r).select(
        "client_id", "passport_num", "passport_valid_to"
    )


def expired_accounts(w: Warehouse) -> DataFrame:
    r = S.lit_ntz(w.last_run_time)
    return current_accounts(w).filter(F.col("valid_to") < r).select("account", "valid_to", "client")


# -- change logs ----------------------------------------------------------------


def _with_previous(history: DataFrame, dim: scd2.Dimension) -> DataFrame:
    w = Window.partitionBy(dim.key).orderBy("effective_from")
    cols = [*dim.tracked, "deleted_flg", "effective_from"]
    return history.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols])


def card_reassignments(w: Warehouse) -> DataFrame:
    h = _with_previous(w.history(scd2.CARDS), scd2.CARDS)
    moved = (
        (F.col("deleted_flg") == "N")
        & (F.col("prev_deleted_flg") == "N")
        & S.differs(F.col("account"), F.col("prev_account"))
    )
    return h.filter(moved).select(
        S.trim_key(F.col("card_num")).alias("card_num"),
        F.col("prev_account").alias("from_account"),
        F.col("account").alias("to_account"),
        F.col("effective_from").alias("moved_at"),
    )


def terminal_moves(w: Warehouse) -> DataFrame:
    h = _with_previous(w.history(scd2.TERMINALS), scd2.TERMINALS)
    c, p = F.col("terminal_city"), F.col("prev_terminal_city")
    return h.filter(c.isNotNull() & p.isNotNull() & (c != p)).select(
        "terminal_id",
        p.alias("from_city"),
        c.alias("to_city"),
        F.col("effective_from").alias("moved_at"),
    )


def client_change_log(w: Warehouse) -> DataFrame:
    dim = scd2.CLIENTS
    h = _with_previous(w.history(dim), dim)
    names = F.array(
        *[F.when(S.differs(F.col(c), F.col(f"prev_{c}")), F.lit(c)) for c in dim.tracked]
    )
    return h.filter(F.col("prev_effective_from").isNotNull()).select(
        "client_id",
        F.col("effective_from").alias("changed_at"),
        "deleted_flg",
        F.filter(names, lambda x: x.isNotNull()).alias("changed_columns"),
    )


def _key_text(dim: scd2.Dimension) -> Column:
    k = F.col(dim.key)
    return S.trim_key(k) if dim is scd2.CARDS else k


def deleted_entities(w: Warehouse) -> DataFrame:
    out = None
    for dim in scd2.ALL_DIMENSIONS:
        h = w.history(dim).filter((F.col("effective_to") == S.open_end()) & (F.col("deleted_flg") == "Y"))
        part = h.select(
            F.lit(dim.name).alias("dimension"),
            _key_text(dim).alias("key_value"),
            F.col("effective_from").alias("deleted_at"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def dimension_change_counts(w: Warehouse) -> DataFrame:
    """Per dimension and run: keys that were new, changed, deleted and returned."""
    spark = w.spark
    grid = spark.createDataFrame(
        [(d.name, i, b) for d in scd2.ALL_DIMENSIONS for i, b in enumerate(w.dates)],
        "dimension string, run_idx int, batch_dt date",
    )
    counts = None
    for dim in scd2.ALL_DIMENSIONS:
        c = w.versions(dim).groupBy("run_idx").agg(
            *[F.count(F.when(F.col("kind") == k, 1)).alias(f"{k}_keys") for k in ("new", "changed", "deleted", "returned")]
        ).withColumn("dimension", F.lit(dim.name))
        counts = c if counts is None else counts.unionByName(c)
    cols = ["new_keys", "changed_keys", "deleted_keys", "returned_keys"]
    # The grid has one row per dimension and batch date, so it is small.
    return grid.join(counts, ["dimension", "run_idx"], "left").select(
        "dimension", "batch_dt", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


# -- checks ---------------------------------------------------------------------


def history_checks(w: Warehouse) -> DataFrame:
    """Every broken history rule, one row per dimension, key and check."""
    out = None
    for dim in scd2.ALL_DIMENSIONS:
        h = w.history(dim)
        win = Window.partitionBy(dim.key).orderBy("effective_from")
        h = h.select(
            "*",
            F.lag("effective_to").over(win).alias("_prev_to"),
            F.lag("deleted_flg").over(win).alias("_prev_flg"),
            *[F.lag(c).over(win).alias(f"_prev_{c}") for c in dim.tracked],
            F.lag("effective_from").over(win).alias("_prev_from"),
        )
        same = ~S.any_differs([(F.col(c), F.col(f"_prev_{c}")) for c in dim.tracked])
        has_prev = F.col("_prev_from").isNotNull()
        checks = F.array(
            F.when(F.col("effective_from") > F.col("effective_to"), F.lit("order")),
            F.when(
                has_prev
                & ~F.col("effective_from").eqNullSafe(F.col("_prev_to") + F.expr("INTERVAL 1 SECOND")),
                F.lit("gap"),
            ),
            F.when(~F.coalesce(F.col("deleted_flg").isin("N", "Y"), F.lit(False)), F.lit("flag")),
            F.when(
                has_prev
                & (
                    ((F.col("deleted_flg") == "Y") & (F.col("_prev_flg") == "Y"))
                    | ((F.col("deleted_flg") == "N") & (F.col("_prev_flg") == "N") & same)
                ),
                F.lit("twin"),
            ),
        )
        per_row = h.select(F.col(dim.key).alias("key_value"), F.explode(checks).alias("check")).filter(
            F.col("check").isNotNull()
        )
        opens = (
            h.groupBy(F.col(dim.key).alias("key_value"))
            .agg(F.count(F.when(F.col("effective_to") == S.open_end(), 1)).alias("_open"))
            .filter(F.col("_open") != 1)
            .select("key_value", F.lit("open").alias("check"))
        )
        part = per_row.unionByName(opens).distinct().select(
            F.lit(dim.name).alias("dimension"), "key_value", "check"
        )
        out = part if out is None else out.unionByName(part)
    return out


def history_source_reconciliation(w: Warehouse) -> DataFrame:
    out = None
    for dim in scd2.SOURCE_DIMENSIONS:
        src = journal.source_state(w.inputs.journal(dim), dim, w.last_run_time).select(
            F.col(dim.key).alias("_k"), *[F.col(c).alias(f"s_{c}") for c in dim.tracked], F.lit(True).alias("_in_src")
        )
        hist = w.current(dim).select(
            F.col(dim.key).alias("_k"), *[F.col(c).alias(f"h_{c}") for c in dim.tracked], F.lit(True).alias("_in_hist")
        )
        j = src.join(hist, "_k", "full")
        diff = S.any_differs([(F.col(f"s_{c}"), F.col(f"h_{c}")) for c in dim.tracked])
        issue = (
            F.when(F.col("_in_hist").isNull(), F.lit("missing"))
            .when(F.col("_in_src").isNull(), F.lit("extra"))
            .when(diff, F.lit("differs"))
        )
        part = j.select(F.lit(dim.name).alias("dimension"), F.col("_k").alias("key_value"), issue.alias("issue")).filter(
            F.col("issue").isNotNull()
        )
        out = part if out is None else out.unionByName(part)
    return out


# -- feeds and loads ----------------------------------------------------------


def rejected_feed_rows(w: Warehouse) -> DataFrame:
    tx = w.parsed_transaction_lines.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    bl = w.parsed_blacklist_rows.filter(F.col("reason").isNotNull()).select(
        "file_name", F.col("row_no").alias("line_no"), "reason"
    )
    return tx.unionByName(bl)


_COMPARED = ("transaction_date", "amount", "card_num", "oper_type", "oper_result", "terminal")


def resent_transactions(w: Warehouse) -> DataFrame:
    """Lines go to tasks by id before any is grouped: hardly an id repeats, so groups
    made where the lines are read would hold as much as a whole piece of the input."""
    content = F.struct(*_COMPARED)
    by_file = w.valid_transaction_lines.repartition("transaction_id").groupBy("transaction_id", "file_name").agg(
        F.count(F.lit(1)).alias("n"), F.min(content).alias("least"), F.max(content).alias("most")
    )
    return (
        by_file.groupBy("transaction_id")
        .agg(
            F.sum("n").alias("lines"),
            F.count("file_name").alias("files"),
            (F.min("least") != F.max("most")).alias("conflicting"),
        )
        .filter(F.col("lines") >= 2)
    )


def late_transactions(w: Warehouse) -> DataFrame:
    v = w.valid_transaction_lines
    lag_days = F.datediff(F.col("batch_dt"), F.to_date("transaction_date"))
    return v.groupBy("batch_dt").agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.count(F.when(lag_days > 0, 1)).alias("late_lines"),
        F.coalesce(F.max(F.when(lag_days > 0, lag_days)), F.lit(0)).cast("int").alias("max_lag_days"),
    )


def load_audit(w: Warehouse) -> DataFrame:
    lines = w.parsed_transaction_lines.groupBy("batch_dt").agg(
        F.count(F.lit(1)).alias("lines"), F.count("reason").alias("rejected"), F.count(F.when(F.col("reason").isNull(), 1)).alias("_valid")
    )
    added = w.transactions.groupBy("batch_dt").agg(F.count(F.lit(1)).alias("added"))
    grid = w.spark.createDataFrame([(d,) for d in w.dates], "batch_dt date")
    j = grid.join(lines, "batch_dt", "left").join(added, "batch_dt", "left")
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return j.select("batch_dt", z("lines").alias("lines"), z("rejected").alias("rejected"), z("added").alias("added"), (z("_valid") - z("added")).alias("skipped"))


def blacklist_date_conflicts(w: Warehouse) -> DataFrame:
    v = w.parsed_blacklist_rows.filter(F.col("reason").isNull())
    agg = v.groupBy("passport_num").agg(
        F.min("entry_date").alias("first_seen"),
        F.max("entry_date").alias("last_seen"),
        F.countDistinct("entry_date").alias("dates"),
    ).filter(F.col("dates") >= 2)
    kept = w.blacklist.select("passport_num", F.col("entry_dt").alias("kept_dt"))
    return agg.join(kept, "passport_num", "left").select("passport_num", "kept_dt", "first_seen", "last_seen", "dates")


def orphan_transactions(w: Warehouse) -> DataFrame:
    e = w.enriched()
    found = {
        "card_found": F.col("crd_card_num").isNotNull(),
        "account_found": F.col("act_account").isNotNull(),
        "client_found": F.col("clt_client_id").isNotNull(),
        "terminal_found": F.col("ter_terminal_id").isNotNull(),
    }
    any_missing = F.lit(False)
    for c in found.values():
        any_missing = any_missing | ~c
    return e.filter(any_missing).select("transaction_id", *[c.alias(n) for n, c in found.items()])


def enrich_transactions(w: Warehouse) -> DataFrame:
    return contract_view(w.enriched())


def card_city_sequence(w: Warehouse) -> DataFrame:
    seq = rules.card_sequence(materialize(w.enriched().select(*rules.INPUT_COLUMNS)))
    return seq.select(
        "transaction_id",
        "card_num",
        "transaction_date",
        "oper_type",
        F.col("ter_terminal_city").alias("terminal_city"),
        "prev_city",
        "next_date",
    )


def feed_discovery(w: Warehouse) -> DataFrame:
    i = w.inputs
    return feeds.feed_discovery(i.txn_feed, i.terminal_feed, i.blacklist_feed)


def watermark_table(w: Warehouse) -> DataFrame:
    return w.marks()


# -- approximate aggregates ------------------------------------------------------


def approx_cards_per_terminal(w: Warehouse, lg_size: int = 12) -> DataFrame:
    """Estimate of distinct cards per terminal from HyperLogLog sketches, which
    list small sets and so count them exactly."""
    f = w.transactions.filter(F.col("terminal").isNotNull() & F.col("card_num").isNotNull())
    return f.groupBy("terminal").agg(F.hll_sketch_estimate(F.hll_sketch_agg("card_num", lg_size)).cast("double").alias("approx_cards"))


def approx_amount_quantiles(w: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Median and 99th percentile per operation type from mergeable quantile
    sketches (rank error about 1/accuracy of n); n is exact."""
    f = w.transactions.filter(F.col("oper_type").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.99], accuracy)
    return f.groupBy("oper_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "oper_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")
    )


def client_link_groups(w: Warehouse) -> DataFrame:
    from cardwatch.operators.components import link_groups

    c = current_clients(w)
    links = c.select(F.col("client_id").alias("id"), F.concat(F.lit("phone:"), F.col("phone")).alias("value")).unionByName(
        c.select(F.col("client_id").alias("id"), F.concat(F.lit("passport:"), F.col("passport_num")).alias("value"))
    )
    g = link_groups(c.select(F.col("client_id").alias("id")), links)
    return g.select(F.col("id").alias("client_id"), "group_id", "group_size")


def learned_fraud_scoring(w: Warehouse, train_share: float = 2 / 3) -> DataFrame:
    """Fraud risk of every fact, by a model that has seen the first `train_share` of the dates only.

    The model learns from facts loaded in the second half of those dates and from
    the cards' records in the report before. Later facts are scored with the
    records as the last training date's report gives them, so nothing looks ahead.
    Facts of the training dates (`in_training`) are scored with the earlier
    records, which hold some of them. `label` says whether the report of the
    training date, or the last one for later facts, holds an event for the fact.
    """
    from cardwatch.operators import scoring

    if not w.dates:
        raise ValueError("no complete batch date to learn from")
    last = max(0, int(len(w.dates) * train_share) - 1)
    first_cut, cut = w.dates[last // 2], w.dates[last]

    def labelled(through: dt.date) -> DataFrame:
        facts = materialize(w.enriched(through).select(*scoring.INPUT_COLUMNS, "batch_dt"))
        return materialize(scoring.with_label(facts))

    learned, later = labelled(cut), labelled(w.last_date).filter(F.col("batch_dt") > F.lit(cut))
    seen = materialize(scoring.features(learned, scoring.card_records(labelled(first_cut))))
    recent = seen.filter(F.col("batch_dt") > F.lit(first_cut))
    model = scoring.train(seen if recent.isEmpty() else recent)
    everything = seen.unionByName(scoring.features(later, scoring.card_records(learned)))
    return scoring.score(model, everything).select(
        "transaction_id",
        "batch_dt",
        (F.col("batch_dt") <= F.lit(cut)).alias("in_training"),
        "fraud_score",
        "label",
    )


# -- for the fraud team ----------------------------------------------------------


def _total(result: str) -> Column:
    """The amounts of facts with this result; 0.00 if there are none."""
    total = F.sum(F.when(F.col("oper_result") == result, F.col("amount")))
    return F.coalesce(total, F.lit(0)).cast("decimal(28,2)")


def amount_probing(w: Warehouse) -> DataFrame:
    """Declined attempts with falling amounts that end in an approved one within 20 minutes."""
    return probing.amount_probing(w.transactions)


def card_behaviour_features(w: Warehouse) -> DataFrame:
    """What each card did before each of its transactions, for scoring models."""
    facts = at_terminal(w.transactions, w.history(scd2.TERMINALS))
    return behaviour.card_behaviour(facts.withColumnRenamed("ter_terminal_city", "terminal_city"))


def daily_turnover(w: Warehouse) -> DataFrame:
    """Approved and declined transactions by day, terminal city and type, and operation type."""
    facts = at_terminal(w.transactions, w.history(scd2.TERMINALS))
    by = {"day": F.to_date("transaction_date"), "terminal_city": F.col("ter_terminal_city"), "terminal_type": F.col("ter_terminal_type")}
    return facts.groupBy(*[c.alias(name) for name, c in by.items()], "oper_type").agg(
        F.count(F.when(F.col("oper_result") == "SUCCESS", 1)).alias("approved"),
        _total("SUCCESS").alias("approved_amount"),
        F.count(F.when(F.col("oper_result") == "REJECT", 1)).alias("declined"),
        _total("REJECT").alias("declined_amount"),
    )


def report_by_terminal_city(w: Warehouse) -> DataFrame:
    """Events of the last report by the terminal's city and event type, for the daily review."""
    events = w.flagged_facts().groupBy(F.col("ter_terminal_city").alias("terminal_city"), "event_type")
    return events.agg(F.count(F.lit(1)).alias("events")).select(
        F.lit(w.last_date).alias("report_dt"), "terminal_city", "event_type", "events"
    )


def client_fraud_exposure(w: Warehouse) -> DataFrame:
    """Money at risk per client in the last report: whom to call first.

    A transaction with two event types counts once, so events are first brought
    together by transaction. Name and phone are today's, null for deleted clients.
    """
    types = {"passport_events": "1", "account_events": "2", "city_events": "3"}
    facts = (
        w.flagged_facts()
        .filter(F.col("clt_client_id").isNotNull())
        .groupBy(F.col("clt_client_id").alias("client_id"), "transaction_id", "transaction_date", "oper_result", "amount")
        .agg(*[F.count(F.when(F.col("event_type") == k, 1)).alias(name) for name, k in types.items()])
    )
    exposed = facts.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("flagged"),
        *[F.sum(name).alias(name) for name in types],
        _total("SUCCESS").alias("approved_amount"),
        F.max("transaction_date").alias("last_event"),
    )
    name = S.full_name(F.col("last_name"), F.col("first_name"), F.col("patronymic"))
    today = current_clients(w).select("client_id", name.alias("fio"), "phone")
    return exposed.join(today, "client_id", "left").select(
        "client_id", "fio", "phone", "flagged", *types, "approved_amount", "last_event"
    )


def compromised_terminals(w: Warehouse) -> DataFrame:
    """Where cards may have been copied: per terminal, the cards used there and how many
    of them showed a quick city change only after their first use there."""
    facts = w.transactions.filter(F.col("card_num").isNotNull() & F.col("terminal").isNotNull())
    used = facts.groupBy("terminal", "card_num").agg(F.min("transaction_date").alias("first_used"))
    moved = rules.card_sequence(materialize(w.enriched().select(*rules.INPUT_COLUMNS))).filter(rules.city_change_condition())
    alarms = moved.groupBy("card_num").agg(F.min("transaction_date").alias("alarm"))
    later = F.coalesce(F.col("first_used") < F.col("alarm"), F.lit(False))
    counts = used.join(alarms, "card_num", "left").groupBy("terminal").agg(
        F.count(F.lit(1)).alias("cards"), F.count_if(later).alias("flagged_later")
    )
    known = w.current(scd2.TERMINALS).select(F.col("terminal_id").alias("terminal"), "terminal_type", "terminal_city")
    return counts.join(known, "terminal", "left").select(
        "terminal", "terminal_type", "terminal_city", "cards", "flagged_later", (F.col("flagged_later") / F.col("cards")).alias("share")
    )
