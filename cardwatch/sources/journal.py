"""Source tables kept as a journal of row images.

Each journal row is one image of a source row, saved at its change time
`coalesce(update_dt, create_dt)`. The table as seen at time T holds, per key,
the image with the latest change time not after T, unless that image is
`removed`. Picking that image is `max(struct(change_time, ...))` per key, a
partial aggregate, so even a key with very many images is combined map-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions import scalars as S
from cardwatch.operators.scd2 import Dimension

SOURCE_TIME_COLUMNS = ("create_dt", "update_dt")


def source_columns(dim: Dimension) -> list[str]:
    return [dim.key, *dim.tracked, *SOURCE_TIME_COLUMNS]


def _not_after(at: dt.datetime):
    """coalesce(update_dt, create_dt) <= at, in a form the scan can push down."""
    t = S.lit_ntz(at)
    return (F.col("update_dt") <= t) | (F.col("update_dt").isNull() & (F.col("create_dt") <= t))


def _latest_image(images: DataFrame, dim: Dimension, group: list[str]) -> DataFrame:
    cols = source_columns(dim)
    rest = [c for c in cols if c not in group]
    pick = F.max(
        F.struct(
            S.change_time(F.col("update_dt"), F.col("create_dt")).alias("c"),
            F.col("removed"),
            *rest,
        )
    ).alias("s")
    return images.groupBy(*group).agg(pick).select(
        *group, F.col("s.c").alias("change_ts"), F.col("s.removed").alias("removed"), *[F.col(f"s.{c}").alias(c) for c in rest]
    )


def source_state(journal: DataFrame, dim: Dimension, at: dt.datetime) -> DataFrame:
    """The source table as a run at `at` sees it, with the source columns."""
    latest = _latest_image(journal.filter(_not_after(at)), dim, [dim.key])
    return latest.filter(~F.col("removed")).select(*source_columns(dim))


class Journals:
    """Source tables that are kept as journals, seen as they stood at any time."""

    def __init__(self, journal: Callable[[Dimension], DataFrame]):
        self._journal = journal

    def extract(self, dim: Dimension, mark: dt.datetime, at: dt.datetime, open_versions: DataFrame) -> DataFrame:
        """Every key alive at `at`, `staged` where its row changed after `mark`; only staged rows are filled."""
        state = source_state(self._journal(dim), dim, at)
        changed = S.changed_after("update_dt", "create_dt", mark)
        filled = [F.when(changed, F.col(c)).alias(c) for c in source_columns(dim) if c != dim.key]
        return state.select(dim.key, *filled, changed.alias("staged"))


def run_calendar(spark: SparkSession, dates: list[dt.date]) -> DataFrame:
    """Map each calendar day `k` from the first to the last batch date to the
    first run whose batch date is on or after it.

    One row per calendar day of the batch range, so its size is known before it
    is broadcast: it grows with elapsed days, never with data.
    """
    rows = []
    if dates:
        idx = 0
        day = dates[0]
        while day <= dates[-1]:
            while dates[idx] < day:
                idx += 1
            rows.append((day, idx, dates[idx], S.run_time(dates[idx])))
            day += dt.timedelta(days=1)
    return spark.createDataFrame(
        rows, "day date, run_idx int, batch_dt date, run_ts timestamp_ntz"
    )


def state_changes(journal: DataFrame, dim: Dimension, dates: list[dt.date]) -> DataFrame:
    """Per key, the runs at which its visible image changes, for runs at D+1 00:47
    for each batch date D in `dates` (ascending).

    An image with change time c is first seen by the first run at or after c;
    of several images first seen by one run only the latest matters. Images
    after the last run are not seen. Output fits `versions_from_states`.
    """
    spark = journal.sparkSession
    calendar = run_calendar(spark, dates)
    c = S.change_time(F.col("update_dt"), F.col("create_dt"))
    # Run of date k covers (k 00:47, k+1 00:47]: shift by 1 day 47 minutes and
    # step back one microsecond so that a change exactly at run time stays in it.
    shifted = c - F.expr("INTERVAL '1 00:47:00.000001' DAY TO SECOND")
    day = F.date_add(F.to_date(shifted), 1)
    first_day = F.lit(dates[0]) if dates else F.lit(None).cast("date")
    images = journal.filter(_not_after(S.run_time(dates[-1]) if dates else S.FLOOR)).withColumn(
        "day", F.greatest(day, first_day)
    )
    tagged = images.join(F.broadcast(calendar.select("day", "run_idx", "run_ts")), "day")
    # Hardly two images share key and run, so combining them where they are read would only
    # sort a whole piece of the journal in one task.
    latest = _latest_image(tagged.repartition(dim.key, "run_idx"), dim, [dim.key, "run_idx", "run_ts"])
    return latest.select(
        dim.key,
        "run_idx",
        "run_ts",
        (~F.col("removed")).alias("present"),
        *dim.tracked,
        F.col("create_dt").alias("first_ts"),
        "change_ts",
    )


def high_water_marks(states: DataFrame, dim: Dimension) -> DataFrame:
    """Greatest change time of any row present in the source at any run; the
    floor when there is none."""
    return states.filter("present").agg(
        F.coalesce(F.max("change_ts"), S.lit_ntz(S.FLOOR)).alias("max_update_dt")
    ).select(
        F.lit(dim.mark_schema).alias("schema_name"),
        F.lit(dim.mark_table).alias("table_name"),
        "max_update_dt",
    )
