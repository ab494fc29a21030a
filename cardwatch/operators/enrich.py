"""Attach card, account, client and terminal versions to transaction facts.

A fact at time T takes the version with deleted_flg 'N' and effective_from <= T
<= effective_to. Cards lead to accounts and accounts to clients, so the three
histories are first merged into one timeline per card: stretches of time over
which card, account, client and blacklisting all stay the same. That work grows
with the histories. The facts, by far the largest table, then meet only two
others: the timeline and the terminals.

`ownership_spans` does the same over a series of runs. There each stretch also
has a first and a last run, because a history looks different after each run: a
version is missing before the run that opened it, and is still open until its
successor comes. A stretch is thus a rectangle of times and runs.

With `versions='all'` every version of a key joins, as the original report did.

No side is hinted: with adaptive execution Spark broadcasts a dimension only when
its measured size is under the broadcast threshold and otherwise shuffles both
sides, and it splits a skewed fact partition (the hot card, the web terminal).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import scalars as S
from cardwatch.operators.scd2 import ACCOUNTS, CARDS, CLIENTS, TERMINALS, Dimension

AS_OF = "as_of"
ALL = "all"
BOUNDS = ("_from", "_to", "_first_run", "_last_run")


def _prefixed(history: DataFrame, dim: Dimension, prefix: str) -> DataFrame:
    return history.select(
        F.col(dim.key).alias(f"{prefix}_key"), *[F.col(c).alias(f"{prefix}_{c}") for c in dim.history_columns]
    )


def _stretches(history: DataFrame, dim: Dimension, prefix: str, last_run: int = 0) -> DataFrame:
    """Per key, stretches that cover all times and all runs up to `last_run` without
    overlap. Where no version is valid, all columns but `<prefix>_key` are null.

    A plain history counts as that of a single run.
    """
    w = Window.partitionBy(dim.key).orderBy("effective_from")
    if "next_run_idx" in history.columns:
        opened, replaced = F.col("run_idx"), F.col("next_run_idx")
    else:
        opened, replaced = F.lit(0), F.when(F.lead("effective_from").over(w).isNotNull(), F.lit(0))
    h = history.select(
        *dim.history_columns,
        opened.alias("_opened"),
        replaced.alias("_replaced"),
        F.lag("effective_to").over(w).alias("_before"),
    )
    start, end, alive = F.col("effective_from"), F.col("effective_to"), F.col("deleted_flg") == "N"
    tick = F.expr("INTERVAL '0.000001' SECOND")
    first_time, last_time = S.lit_ntz(dt.datetime(1, 1, 1)), S.open_end()
    after_last = F.coalesce(F.col("_before") + tick, first_time)

    def piece(t0: Column, t1: Column, r0: Column, r1: Column, valid: Column) -> Column:
        return F.struct(*[c.alias(n) for c, n in zip((t0, t1, r0, r1), BOUNDS)], valid.alias("valid"))

    last = F.lit(last_run)
    pieces = F.array(
        piece(start, end, F.col("_opened"), last, alive),
        # Until its successor comes, a version has no end.
        piece(end + tick, last_time, F.col("_opened"), F.col("_replaced") - 1, alive),
        piece(after_last, start - tick, F.col("_opened"), last, F.lit(False)),
        piece(
            first_time, last_time, F.lit(0), F.when(F.col("_before").isNull(), F.col("_opened") - 1), F.lit(False)
        ),
    )
    solid = F.filter(pieces, lambda p: (p["_from"] <= p["_to"]) & (p["_first_run"] <= p["_last_run"]))
    p = h.select(*dim.history_columns, F.explode(solid).alias("p"))
    return p.select(
        F.col(dim.key).alias(f"{prefix}_key"),
        *[F.when(F.col("p.valid"), F.col(c)).alias(f"{prefix}_{c}") for c in dim.history_columns],
        *[F.col(f"p.{b}").alias(f"{prefix}{b}") for b in BOUNDS],
    )


def _narrowed(left: DataFrame, right: DataFrame, prefix: str, key: Column) -> DataFrame:
    """Left join on `key`; each left stretch is cut where the right side changes."""
    r = {b: F.col(f"{prefix}{b}") for b in BOUNDS}
    meet = (
        (key == F.col(f"{prefix}_key"))
        & (F.col("_from") <= r["_to"])
        & (r["_from"] <= F.col("_to"))
        & (F.col("_first_run") <= r["_last_run"])
        & (r["_first_run"] <= F.col("_last_run"))
    )
    # greatest and least skip nulls, so a stretch without a partner keeps its bounds.
    return left.join(right, meet, "left").withColumns(
        {
            "_from": F.greatest("_from", r["_from"]),
            "_to": F.least("_to", r["_to"]),
            "_first_run": F.greatest("_first_run", r["_first_run"]),
            "_last_run": F.least("_last_run", r["_last_run"]),
        }
    ).drop(*[f"{prefix}{b}" for b in BOUNDS], f"{prefix}_key")


def card_timeline(
    cards: DataFrame, accounts: DataFrame, clients: DataFrame, blacklist: DataFrame, last_run: int = 0
) -> DataFrame:
    """Stretches per card with all card (`crd_`), account (`act_`) and client (`clt_`)
    version columns and `blacklisted` (null with no client).

    `owner_key` is the card number without outer spaces, as facts give it. If the
    blacklist has a `run_idx`, a passport counts from that run on.
    """
    held = _stretches(cards, CARDS, "crd", last_run).filter(F.col("crd_card_num").isNotNull())
    line = held.withColumnsRenamed({f"crd{b}": b for b in BOUNDS}).drop("crd_key")
    line = _narrowed(line, _stretches(accounts, ACCOUNTS, "act", last_run), "act", F.col("crd_account"))
    line = _narrowed(line, _stretches(clients, CLIENTS, "clt", last_run), "clt", F.col("act_client"))
    since = F.col("run_idx") if "run_idx" in blacklist.columns else F.lit(0)
    listed = blacklist.groupBy(F.col("passport_num").alias("_passport")).agg(F.min(since).alias("_since"))
    line = line.join(listed, F.col("clt_passport_num") == F.col("_passport"), "left")
    first, last, known = F.col("_first_run"), F.col("_last_run"), F.col("clt_client_id").isNotNull()
    since = F.coalesce("_since", F.lit(last_run + 1))
    parts = F.array(
        F.struct(first.alias("r0"), F.least(last, since - 1).alias("r1"), F.when(known, F.lit(False)).alias("b")),
        F.struct(F.greatest(first, since).alias("r0"), last.alias("r1"), F.when(known, F.lit(True)).alias("b")),
    )
    line = line.withColumn("_part", F.explode(F.filter(parts, lambda p: p["r0"] <= p["r1"])))
    return line.withColumns(
        {
            "_first_run": F.col("_part.r0"),
            "_last_run": F.col("_part.r1"),
            "blacklisted": F.col("_part.b"),
            "owner_key": S.trim_key(F.col("crd_card_num")),
        }
    ).drop("_part", "_passport", "_since")


def _all_owners(cards: DataFrame, accounts: DataFrame, clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Every card version with every version of its account and client."""
    listed = blacklist.select(F.col("passport_num").alias("_passport")).distinct()
    return (
        _prefixed(cards, CARDS, "crd")
        .join(_prefixed(accounts, ACCOUNTS, "act"), F.col("crd_account") == F.col("act_key"), "left")
        .join(_prefixed(clients, CLIENTS, "clt"), F.col("act_client") == F.col("clt_key"), "left")
        .join(listed, F.col("clt_passport_num") == F.col("_passport"), "left")
        .withColumn("blacklisted", F.when(F.col("clt_key").isNotNull(), F.col("_passport").isNotNull()))
        .withColumn("owner_key", S.trim_key(F.col("crd_key")))
        .drop("crd_key", "act_key", "clt_key", "_passport")
    )


def with_owner(facts: DataFrame, timeline: DataFrame) -> DataFrame:
    """Facts with the account, client and card version of their time, from `card_timeline`.

    A caller with many small batches of facts writes the timeline once and gives it to each."""
    match = (F.col("card_num") == F.col("owner_key")) & F.col("transaction_date").between(F.col("_from"), F.col("_to"))
    return facts.join(timeline, match, "left").drop("owner_key", *BOUNDS)


def at_terminal(facts: DataFrame, terminals: DataFrame, versions: str = AS_OF) -> DataFrame:
    """Facts with the columns of their terminal's version (`ter_`)."""
    ter = _prefixed(terminals, TERMINALS, "ter")
    match = F.col("terminal") == F.col("ter_key")
    if versions == AS_OF:
        ter = ter.filter(F.col("ter_deleted_flg") == "N")
        match = match & F.col("transaction_date").between(F.col("ter_effective_from"), F.col("ter_effective_to"))
    return facts.join(ter, match, "left").drop("ter_key")


def enrich(
    facts: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    terminals: DataFrame,
    blacklist: DataFrame,
    versions: str = AS_OF,
) -> DataFrame:
    """Facts with all card (`crd_`), account (`act_`), client (`clt_`) and
    terminal (`ter_`) version columns, and `blacklisted` (null with no client)."""
    if versions == AS_OF:
        owned = with_owner(facts, card_timeline(cards, accounts, clients, blacklist.select("passport_num")))
    else:
        owners = _all_owners(cards, accounts, clients, blacklist)
        owned = facts.join(owners, F.col("card_num") == F.col("owner_key"), "left").drop("owner_key")
    return at_terminal(owned, terminals, versions)


def ownership_spans(
    facts: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    terminals: DataFrame,
    blacklist: DataFrame,
    last_run: int,
) -> DataFrame:
    """Facts of known cards as `enrich` gives them after each run, with one row for a
    whole span of runs `_first_run` to `_last_run` over which nothing changes.

    `facts` and `blacklist` carry the `run_idx` that loaded them; the histories
    carry `run_idx` and `next_run_idx` (see `Warehouse.versions`).
    """
    t = F.col("transaction_date")
    line = card_timeline(cards, accounts, clients, blacklist, last_run)
    match = (F.col("card_num") == F.col("owner_key")) & t.between(F.col("_from"), F.col("_to"))
    owned = (
        facts.withColumnRenamed("run_idx", "_loaded")
        .join(line, match & (F.col("_loaded") <= F.col("_last_run")))
        .withColumns({"_first_run": F.greatest("_first_run", "_loaded"), "_from": t, "_to": t})
        .drop("_loaded", "owner_key")
    )
    return _narrowed(owned, _stretches(terminals, TERMINALS, "ter", last_run), "ter", F.col("terminal")).drop(
        "_from", "_to"
    )


def contract_view(enriched: DataFrame) -> DataFrame:
    """The enrichment columns a user reads: one row per fact."""
    return enriched.select(
        "transaction_id",
        "transaction_date",
        "amount",
        "card_num",
        "oper_type",
        "oper_result",
        "terminal",
        F.col("act_account").alias("account"),
        F.col("act_valid_to").alias("account_valid_to"),
        F.col("clt_client_id").alias("client_id"),
        F.col("clt_passport_num").alias("passport_num"),
        F.col("clt_passport_valid_to").alias("passport_valid_to"),
        "blacklisted",
        F.col("ter_terminal_type").alias("terminal_type"),
        F.col("ter_terminal_city").alias("terminal_city"),
    )
