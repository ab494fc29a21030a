"""Column expressions and samples that several text operators share.

A word is a run of characters other than space and the ASCII control
characters tab to carriage return.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BREAK = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words in order; none for null."""
    plain = F.trim(F.regexp_replace(text, BREAK, " "))
    return F.when(plain != "", F.split(plain, " ")).otherwise(F.array().cast("array<string>"))


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def held_out(doc_id: Column) -> Column:
    """True for the fixed quarter of documents that no model is fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, stratum: str, size: int) -> DataFrame:
    """About `size` rows of each value of `stratum` (all, where there are fewer).

    Rows are chosen by a hash of `key`, so the same rows are chosen each time
    and two rows with one key go together. Rows with a null stratum are left
    out. Only the two columns are read to count; the text of rows that are not
    chosen goes no further than the scan.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(stratum).count().collect() if r[0] is not None}
    spread = 1 << 30
    share = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(spread))
    chosen = [(F.col(stratum) == F.lit(v)) & (share < int(min(1.0, size / n) * spread)) for v, n in counts.items()]
    return rows.where(reduce(lambda a, b: a | b, chosen, F.lit(False)))
