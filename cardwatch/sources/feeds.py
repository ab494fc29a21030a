"""Dated file feeds: which inbox file belongs to which feed and batch date.

Each feed arrives as files named `<feed>_DDMMYYYY.<ext>`. Landed rows carry the
name of the file they came from, so classifying files is a projection over the
distinct names, and selecting one date's rows is a filter on that name, which
the scan can prune.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The three feeds, by the name part before `_DDMMYYYY`.
TRANSACTIONS = "transactions"
TERMINALS = "terminals"
BLACKLIST = "passport_blacklist"
FEEDS = (TRANSACTIONS, TERMINALS, BLACKLIST)

# File extension each feed is written with.
EXTENSIONS = {TRANSACTIONS: "txt", TERMINALS: "xlsx", BLACKLIST: "xlsx"}


def _stem(file_name: Column) -> Column:
    """The name without its last extension, by string functions (no regex per row)."""
    keep = F.length(file_name) - F.instr(F.reverse(file_name), ".")
    return F.substring(file_name, F.lit(1), keep)


def classify(file_name: Column) -> tuple[Column, Column]:
    """(feed, batch_dt) of a file name; both null for a stray name.

    The name without its last extension must be exactly a feed name, `_`, and
    eight characters that form a real `ddMMyyyy` date. Case matters. Fixed
    positions and a set test do the shape check, so the date is parsed only for
    names that already look right; Catalyst may push this test to every row of
    the scan, so it is kept cheap.
    """
    stem = _stem(file_name)
    n = F.length(stem)
    feed = F.substring(stem, F.lit(1), n - 9)
    sep = F.substring(stem, n - 8, F.lit(1))
    digits = F.substring(stem, n - 7, F.lit(8))
    shaped = feed.isin(*FEEDS) & (sep == "_")
    parsed = F.when(shaped, F.try_to_date(digits, "ddMMyyyy"))
    ok = shaped & parsed.isNotNull() & (F.date_format(parsed, "ddMMyyyy") == digits)
    return F.when(ok, feed), F.when(ok, parsed)


def file_name_for(feed: str, batch_dt: dt.date) -> str:
    return f"{feed}_{batch_dt:%d%m%Y}.{EXTENSIONS[feed]}"


def inbox_files(txn_feed: DataFrame, terminal_feed: DataFrame, blacklist_feed: DataFrame) -> DataFrame:
    """Distinct file names of the three landed feeds, classified."""
    names = (
        txn_feed.select("file_name")
        .union(terminal_feed.select("file_name"))
        .union(blacklist_feed.select("file_name"))
        .distinct()
    )
    feed, batch_dt = classify(F.col("file_name"))
    return names.select("file_name", feed.alias("feed"), batch_dt.alias("batch_dt"))


def feed_discovery(txn_feed: DataFrame, terminal_feed: DataFrame, blacklist_feed: DataFrame) -> DataFrame:
    """One row per batch date with at least one feed file, and whether all three are present.

    Names are classified once per distinct file, not per landed row. The
    per-date counts are duplicate-sensitive and stray names are dropped by a
    test on an aggregate, so the optimizer keeps the distinct below them
    instead of pushing the name test down to every row of the scans.
    """
    files = inbox_files(txn_feed, terminal_feed, blacklist_feed)

    # A feed counts as present when its exact expected name occurs, whatever the
    # extension: a batch date is named by the part before the extension.
    def has(feed: str) -> Column:
        return F.count_if(F.col("feed") == feed) > 0

    return (
        files.groupBy("batch_dt")
        .agg(
            has(TRANSACTIONS).alias("has_transactions"),
            has(TERMINALS).alias("has_terminals"),
            has(BLACKLIST).alias("has_blacklist"),
            F.count("feed").alias("_files"),
        )
        .filter(F.col("_files") > 0)
        .select(
            "batch_dt",
            "has_transactions",
            "has_terminals",
            "has_blacklist",
            (F.col("has_transactions") & F.col("has_terminals") & F.col("has_blacklist")).alias("complete"),
        )
    )


def complete_dates(txn_feed: DataFrame, terminal_feed: DataFrame, blacklist_feed: DataFrame) -> list[dt.date]:
    """Batch dates whose three feed files are all present, oldest first.

    This is a handful of values per day of inbox, so it is fetched to the driver
    to parametrize the runs.
    """
    rows = (
        feed_discovery(txn_feed, terminal_feed, blacklist_feed)
        .filter("complete")
        .select("batch_dt")
        .collect()
    )
    return sorted(r.batch_dt for r in rows)


def rows_of(feed_df: DataFrame, feed: str, dates: list[dt.date]) -> DataFrame:
    """Rows of one feed's files for the given batch dates, with their `batch_dt`.

    Stray files (copies, other names) never match. The filter is on the file
    name, so a scan partitioned by file can prune. A name that passes the test
    is one of the names of `dates`, so its date is looked up in a literal map
    (one entry per date, already on the driver) instead of being parsed again
    on every row.
    """
    names = {f"{feed}_{d:%d%m%Y}": d for d in dates}
    if not names:
        return feed_df.filter(F.lit(False)).withColumn("batch_dt", F.lit(None).cast("date"))
    stem = _stem(F.col("file_name"))
    by_name = F.create_map(*[x for n, d in names.items() for x in (F.lit(n), F.lit(d))])
    # The prefix test reaches the Parquet scan as a pushed filter; the exact
    # name test then runs on what is left. For one date, only its files are read.
    prefix = next(iter(names)) if len(names) == 1 else f"{feed}_"
    return (
        feed_df.filter(F.col("file_name").startswith(prefix))
        .filter(stem.isin(list(names)))
        .withColumn("batch_dt", F.element_at(by_name, stem))
    )


def files_of(txn_feed: DataFrame, terminal_feed: DataFrame, blacklist_feed: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Distinct names of the three feeds' files for `dates`, with their `batch_dt`.

    Uses the exact-name test of `rows_of`, which stays cheap when it reaches
    every landed row.
    """
    parts = [
        rows_of(df, feed, dates).select("file_name", "batch_dt")
        for df, feed in ((txn_feed, TRANSACTIONS), (terminal_feed, TERMINALS), (blacklist_feed, BLACKLIST))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


class LandedFeeds:
    """Daily files that have been landed as tables, each row with its `file_name`."""

    def __init__(self, txn_feed: DataFrame, terminal_feed: DataFrame, blacklist_feed: DataFrame):
        self.spark = txn_feed.sparkSession
        self._tables = {TRANSACTIONS: txn_feed, TERMINALS: terminal_feed, BLACKLIST: blacklist_feed}

    def complete_dates(self) -> list[dt.date]:
        return complete_dates(*self._tables.values())

    def rows(self, feed: str, batch_dt: dt.date) -> DataFrame:
        """The rows of one date's file as text, with `batch_dt`."""
        return rows_of(self._tables[feed], feed, [batch_dt])

    def file_names(self, batch_dt: dt.date) -> list[str]:
        return sorted(r.file_name for r in files_of(*self._tables.values(), [batch_dt]).collect())

    def left_behind(self, finished: list[dt.date]) -> list[dt.date]:
        """All of them, as landed rows don't show whether a date was put away."""
        return finished

    def put_away(self, batch_dt: dt.date) -> None:
        """Landed rows stay where they are; the job's own marks tell which dates are done."""
