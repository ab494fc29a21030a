"""Type-2 history dimensions with soft deletes.

A history holds, per key, versions `(tracked..., effective_from, effective_to,
deleted_flg)`. The open version ends at 9999-12-31 00:00:00, a closed one ends
1 second before its successor starts, and a successor never starts before its
predecessor's start plus 1 second.

Two ways to build it, with the same result:

* `apply_run` is one daily run: the stored history, the rows changed since
  the watermark and the keys alive in the source give the next history. Closed
  versions pass through untouched; the open ones meet the changes and live
  keys in a single shuffle on the key.
* `versions_from_states` rebuilds the whole history of many runs at once from
  the per-run states of each key (backfill). Each key's states are ordered by
  run in one window; no run-by-run loop and no key x run product is formed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import scalars as S

VERSION_COLUMNS = ("effective_from", "effective_to", "deleted_flg")


@dataclass(frozen=True)
class Dimension:
    """A history dimension: its key, the columns whose change makes a version,
    and the row of the watermark table it keeps."""

    name: str
    key: str
    tracked: tuple[str, ...]
    mark_schema: str
    mark_table: str

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.tracked]

    @property
    def history_columns(self) -> list[str]:
        return [self.key, *self.tracked, *VERSION_COLUMNS]


TERMINALS = Dimension(
    "terminals", "terminal_id", ("terminal_type", "terminal_city", "terminal_address"), "XLSX", "TERMINALS"
)
ACCOUNTS = Dimension("accounts", "account", ("valid_to", "client"), "BANK", "ACCOUNTS")
CARDS = Dimension("cards", "card_num", ("account",), "BANK", "CARDS")
CLIENTS = Dimension(
    "clients",
    "client_id",
    (
        "last_name",
        "first_name",
        "patronymic",
        "date_of_birth",
        "passport_num",
        "passport_valid_to",
        "phone",
    ),
    "BANK",
    "CLIENTS",
)
SOURCE_DIMENSIONS = (ACCOUNTS, CARDS, CLIENTS)
ALL_DIMENSIONS = (TERMINALS, ACCOUNTS, CARDS, CLIENTS)


def _micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", S.lit_ntz(dt.datetime(1970, 1, 1)), ts)


def _from_micros(us: Column) -> Column:
    return F.timestamp_add("MICROSECOND", us, S.lit_ntz(dt.datetime(1970, 1, 1)))


def versions_from_states(states: DataFrame, dim: Dimension) -> DataFrame:
    """Rebuild a history from the state changes of each key over a series of runs.

    `states` has one row per key and run at which the key's visible state
    changed: `key, run_idx, present, tracked..., first_ts, change_ts, run_ts`.
    A present state after none opens 'N' at `first_ts`; a present state after a
    present one with other tracked values, or after an absent one, opens 'N' at
    `change_ts`; an absent state after a present one opens 'Y' at `run_ts` with
    the previous values. Everything else changes nothing.

    Returns the history columns plus `run_idx` (the run that opened the
    version), `next_run_idx` (the run that opened its successor) and `kind`
    ('new', 'changed', 'returned', 'deleted').
    """
    key, tracked = dim.key, list(dim.tracked)
    w = Window.partitionBy(key).orderBy("run_idx")
    seen = F.max(F.col("present").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    prev_present = F.lag("present").over(w)
    e = states.select(
        key,
        "run_idx",
        "present",
        "first_ts",
        "change_ts",
        "run_ts",
        *tracked,
        F.coalesce(seen, F.lit(0)).alias("_seen"),
        prev_present.alias("_prev_present"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in tracked],
    )
    differs = S.any_differs([(F.col(c), F.col(f"_prev_{c}")) for c in tracked])
    present = F.col("present")
    kind = (
        F.when(present & (F.col("_seen") == 0), F.lit("new"))
        .when(present & F.col("_prev_present") & differs, F.lit("changed"))
        .when(present & ~F.col("_prev_present"), F.lit("returned"))
        .when(~present & F.col("_prev_present"), F.lit("deleted"))
    )
    e = e.withColumn("kind", kind).filter(F.col("kind").isNotNull())
    natural = (
        F.when(F.col("kind") == "new", F.col("first_ts"))
        .when(F.col("kind") == "deleted", F.col("run_ts"))
        .otherwise(F.col("change_ts"))
    )
    deleted = F.col("kind") == "deleted"
    v = e.select(
        key,
        "run_idx",
        "kind",
        *[F.when(deleted, F.col(f"_prev_{c}")).otherwise(F.col(c)).alias(c) for c in tracked],
        F.when(deleted, F.lit("Y")).otherwise(F.lit("N")).alias("deleted_flg"),
        natural.alias("_natural"),
    )
    # start_i = max(natural_i, start_{i-1} + 1s) unrolls to
    # start_i = i*1s + max over j <= i of (natural_j - j*1s): a running maximum.
    w2 = Window.partitionBy(key).orderBy("run_idx")
    n = F.row_number().over(w2)
    v = v.withColumn("_n", n).withColumn("_shifted", _micros(F.col("_natural")) - F.col("_n") * 1_000_000)
    running = F.max("_shifted").over(w2.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    v = v.withColumn("effective_from", _from_micros(running + F.col("_n") * 1_000_000))
    nxt = F.lead("effective_from").over(w2)
    return v.select(
        key,
        *tracked,
        "effective_from",
        F.coalesce(S.minus_one_second(nxt), S.open_end()).alias("effective_to"),
        "deleted_flg",
        "run_idx",
        F.lead("run_idx").over(w2).alias("next_run_idx"),
        "kind",
    )


def history_after_run(versions: DataFrame, dim: Dimension, run_idx: int) -> DataFrame:
    """The history as it stood after run `run_idx`, from a history built by
    `versions_from_states`: later versions are dropped and the version they
    replaced is open again. Starts never depend on later runs."""
    reopened = F.col("next_run_idx").isNull() | (F.col("next_run_idx") > run_idx)
    return versions.filter(F.col("run_idx") <= run_idx).select(
        *dim.columns,
        "effective_from",
        F.when(reopened, S.open_end()).otherwise(F.col("effective_to")).alias("effective_to"),
        "deleted_flg",
    )


def current(history: DataFrame, dim: Dimension) -> DataFrame:
    """Open, not deleted versions."""
    return history.filter((F.col("deleted_flg") == "N") & (F.col("effective_to") == S.open_end()))


def as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    """Versions not deleted and in force at `at` (both ends inclusive)."""
    t = S.lit_ntz(at)
    return history.filter(
        (F.col("deleted_flg") == "N") & (F.col("effective_from") <= t) & (F.col("effective_to") >= t)
    )


def newest(open_versions: DataFrame, dim: Dimension) -> DataFrame:
    """The last of each key's versions; earlier ones have since been replaced."""
    last = F.max(F.struct("effective_from", *dim.tracked, "effective_to", "deleted_flg")).alias("v")
    return open_versions.groupBy(dim.key).agg(last).select(dim.key, "v.*").select(*dim.history_columns)


def apply_run(
    history: DataFrame,
    changes: DataFrame,
    live_keys: DataFrame,
    dim: Dimension,
    run_ts: dt.datetime,
    unchanged: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """One daily run over a stored history.

    `changes` holds the staged rows, with unique non-null keys, the tracked
    columns, `first_ts` (start of a new key) and `change_ts` (start of a
    successor). `live_keys` holds every key alive in the source now. If `history`
    has several open versions of a key, the newest counts.

    Returns `(open_rows, newly_closed_rows)`. Rows closed before this run are
    not touched and not returned; the full history is those rows plus both
    outputs. With `unchanged=False`, open rows that stay as they were aren't returned
    either.
    """
    key, tracked = dim.key, list(dim.tracked)
    ver = F.struct("effective_from", *tracked, "deleted_flg")
    stg = F.struct(*tracked, "first_ts", "change_ts")
    open_rows = history.filter(F.col("effective_to") == S.open_end())
    null_ver = F.lit(None).cast(open_rows.select(ver).schema[0].dataType)
    null_stg = F.lit(None).cast(changes.select(stg).schema[0].dataType)
    parts = (
        open_rows.select(key, ver.alias("o"), null_stg.alias("c"), F.lit(False).alias("live"))
        .unionByName(changes.select(key, null_ver.alias("o"), stg.alias("c"), F.lit(False).alias("live")))
        .unionByName(live_keys.select(key, null_ver.alias("o"), null_stg.alias("c"), F.lit(True).alias("live")))
    )
    # One shuffle on the key; each key then yields at most two rows.
    g = parts.groupBy(key).agg(F.max("o").alias("o"), F.max("c").alias("c"), F.max("live").alias("live"))
    o, c, live = F.col("o"), F.col("c"), F.col("live")
    has_o, has_c = o.isNotNull(), c.isNotNull()
    is_n = o.getField("deleted_flg") == "N"
    attrs_differ = S.any_differs([(o.getField(t), c.getField(t)) for t in tracked])
    run = S.lit_ntz(run_ts)
    successor_at = F.when(live & has_c & (~is_n | attrs_differ), c.getField("change_ts")).when(
        ~live & is_n, run
    )
    # greatest() skips nulls, so test for a successor first.
    guarded = F.greatest(successor_at, o.getField("effective_from") + F.expr("INTERVAL 1 SECOND"))
    g = g.withColumn("_succ", F.when(has_o & successor_at.isNotNull(), guarded))
    replaced = has_o & F.col("_succ").isNotNull()
    deleting = ~live & is_n

    def version(attr_src: Column, start: Column, end: Column, flag: Column) -> Column:
        return F.struct(
            *[attr_src.getField(t).alias(t) for t in tracked],
            start.alias("effective_from"),
            end.alias("effective_to"),
            flag.alias("deleted_flg"),
        )

    closed_old = version(o, o.getField("effective_from"), S.minus_one_second(F.col("_succ")), o.getField("deleted_flg"))
    kept_old = version(o, o.getField("effective_from"), S.open_end(), o.getField("deleted_flg"))
    new_open = F.when(deleting, version(o, F.col("_succ"), S.open_end(), F.lit("Y"))).otherwise(
        version(c, F.col("_succ"), S.open_end(), F.lit("N"))
    )
    first_open = version(c, c.getField("first_ts"), S.open_end(), F.lit("N"))
    none = F.filter(F.array(kept_old), lambda x: F.lit(False))
    rows = (
        F.when(replaced, F.array(closed_old, new_open))
        .when(has_o, F.array(kept_old) if unchanged else none)
        .when(live & has_c, F.array(first_open))
        .otherwise(none)
    )
    out = g.select(key, F.explode(rows).alias("v")).select(key, "v.*")
    is_open = F.col("effective_to") == S.open_end()
    cols = dim.history_columns
    return out.filter(is_open).select(*cols), out.filter(~is_open).select(*cols)
