"""Insert-only fact loads: the transaction fact and the passport blacklist fact.

A fact row is written once, by the earliest batch that delivers its key, and is
never updated. Choosing the winning line is a `min(struct(...))` aggregate, which
Spark combines map-side before the shuffle, so a key repeated across many files
costs one small partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import scalars as S

TXN_TEXT_COLUMNS = ("card_num", "oper_type", "oper_result", "terminal")
TXN_FACT_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "amount",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
)


def parse_transaction_lines(lines: DataFrame) -> DataFrame:
    """Type a landed transaction line and name the first failing test, if any.

    Adds `ts` (timestamp_ntz), `amount_dec` (decimal(18,2)) and `reason`:
    'id', 'date' or 'amount', null for a valid line.
    """
    ts = S.strict_timestamp(F.col("transaction_date"))
    amount = S.decimal_comma(F.col("amount"))
    tid = F.col("transaction_id")
    return (
        lines.withColumn("ts", ts)
        .withColumn("amount_dec", amount)
        .withColumn(
            "reason",
            F.when(tid.isNull() | (tid == ""), F.lit("id"))
            .when(F.col("ts").isNull(), F.lit("date"))
            .when(F.col("amount_dec").isNull(), F.lit("amount")),
        )
    )


def valid_transactions(parsed: DataFrame) -> DataFrame:
    """Valid lines in fact layout, keeping `batch_dt`, `file_name` and `line_no`."""
    return parsed.filter(F.col("reason").isNull()).select(
        "file_name",
        "line_no",
        "batch_dt",
        "transaction_id",
        F.col("ts").alias("transaction_date"),
        F.col("amount_dec").alias("amount"),
        *TXN_TEXT_COLUMNS,
    )


def first_wins_transactions(valid: DataFrame, keep_batch_dt: bool = False) -> DataFrame:
    """One row per transaction id: the earliest batch date holding it, then the
    smallest (transaction_date, amount, card_num, oper_type, oper_result, terminal),
    nulls first.
    """
    pick = F.min(
        F.struct(
            "batch_dt",
            "transaction_date",
            "amount",
            *TXN_TEXT_COLUMNS,
        )
    ).alias("w")
    out = valid.groupBy("transaction_id").agg(pick)
    cols = [F.col("transaction_id")] + [F.col(f"w.{c}").alias(c) for c in TXN_FACT_COLUMNS[1:]]
    if keep_batch_dt:
        cols.append(F.col("w.batch_dt").alias("batch_dt"))
    return out.select(*cols)


def insert_only(batch: DataFrame, existing_keys: DataFrame, key: str) -> DataFrame:
    """Rows of `batch` whose key is not yet in the target; the target never changes.

    The stored keys are first reduced to those of the batch, which is small beside them.
    """
    known = existing_keys.select(key).join(batch.select(key), on=key, how="left_semi")
    return batch.join(known, on=key, how="left_anti")


def parse_blacklist_rows(rows: DataFrame) -> DataFrame:
    """Type a landed blacklist row; `reason` is 'entry_dt' for an unreadable date."""
    return rows.withColumn("entry_date", S.sheet_date(F.col("entry_dt"))).withColumn(
        "reason",
        F.when(F.col("entry_dt").isNotNull() & F.col("entry_date").isNull(), F.lit("entry_dt")),
    )


def first_listing(valid_rows: DataFrame, keep_batch_dt: bool = False) -> DataFrame:
    """One row per passport: the entry date from the earliest file listing it,
    the earliest non-null date among that file's rows, else null.
    """
    pick = F.min(
        F.struct("batch_dt", F.col("entry_date").isNull().alias("blank"), "entry_date")
    ).alias("w")
    out = valid_rows.groupBy("passport_num").agg(pick)
    cols = [F.col("passport_num"), F.col("w.entry_date").alias("entry_dt")]
    if keep_batch_dt:
        cols.append(F.col("w.batch_dt").alias("batch_dt"))
    return out.select(*cols)
