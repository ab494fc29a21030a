"""Column expressions shared by the loads, histories and fraud rules.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and is pushed to the scan where possible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# An open history version ends here.
OPEN_END = dt.datetime(9999, 12, 31, 0, 0, 0)
# Extraction watermark before any run.
FLOOR = dt.datetime(1800, 1, 1, 0, 0, 0)
# Spreadsheet serial day numbers count days after this date.
SERIAL_EPOCH = dt.date(1899, 12, 30)
# A batch of date D is loaded at D+1 00:47:00.
RUN_OFFSET = dt.timedelta(days=1, minutes=47)

# Text layouts of the feeds.
TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
AMOUNT_PATTERN = r"^\d+([,.]\d{1,2})?$"
WHOLE_NUMBER_PATTERN = r"^\d+$"


def lit_ntz(value: dt.datetime) -> Column:
    """A timestamp literal without time zone. It goes through text, as a datetime
    literal would be shifted by the session's time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def open_end() -> Column:
    return lit_ntz(OPEN_END)


def run_time(batch_dt: dt.date) -> dt.datetime:
    """The moment the batch of a date is loaded."""
    return dt.datetime.combine(batch_dt, dt.time()) + RUN_OFFSET


def batch_start(batch_dt: dt.date) -> dt.datetime:
    return dt.datetime.combine(batch_dt, dt.time())


def full_name(last: Column, first: Column, patronymic: Column) -> Column:
    """last + ' ' + first + ' ' + patronymic, with a missing part read as empty text."""
    return F.concat_ws("", last, F.lit(" "), first, F.lit(" "), patronymic)


def trim_key(c: Column) -> Column:
    """Strip spaces at both ends of a key."""
    return F.trim(c)


def strict_timestamp(c: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` text; anything else (other layouts, impossible dates) is null."""
    return F.when(c.rlike(TS_PATTERN), c.try_cast("timestamp_ntz"))


def decimal_comma(c: Column) -> Column:
    """Read `1046,40` or `1400` as decimal(18,2); text of another shape is null."""
    return F.when(
        c.rlike(AMOUNT_PATTERN), F.regexp_replace(c, ",", ".").try_cast("decimal(18,2)")
    )


def sheet_date(c: Column) -> Column:
    """A spreadsheet date cell: `yyyy-MM-dd`, or a serial day number after 1899-12-30."""
    serial = c.try_cast("int")
    return (
        F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
        .when(
            c.rlike(WHOLE_NUMBER_PATTERN) & serial.isNotNull(),
            F.date_add(F.lit(SERIAL_EPOCH), serial),
        )
    )


def sheet_date_is_valid(c: Column) -> Column:
    return c.isNull() | sheet_date(c).isNotNull()


def change_time(update_dt: Column, create_dt: Column) -> Column:
    """When a source row last changed."""
    return F.coalesce(update_dt, create_dt)


def changed_after(update_dt: str, create_dt: str, mark: dt.datetime) -> Column:
    """coalesce(update_dt, create_dt) > mark, written so that the scan can push it down."""
    m = lit_ntz(mark)
    return (F.col(update_dt) > m) | (F.col(update_dt).isNull() & (F.col(create_dt) > m))


def minus_one_second(c: Column) -> Column:
    return c - F.expr("INTERVAL 1 SECOND")


def differs(left: Column, right: Column) -> Column:
    """True when two values differ, null equal to null."""
    return ~left.eqNullSafe(right)


def any_differs(pairs: list[tuple[Column, Column]]) -> Column:
    out = F.lit(False)
    for a, b in pairs:
        out = out | differs(a, b)
    return out


def under_one_day(later: Column, earlier: Column) -> Column:
    """later - earlier is strictly less than 24 hours."""
    return (later - earlier) < F.expr("INTERVAL 1 DAY")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a timestamp without zone; no zone rules apply."""
    return F.timestamp_diff("SECOND", lit_ntz(dt.datetime(1970, 1, 1)), ts)


def file_name_from_uri(c: Column) -> Column:
    """Undo the %-escaping of a file name taken from a file URI (spaces and the like)."""
    return F.url_decode(F.regexp_replace(c, r"\+", "%2B"))
