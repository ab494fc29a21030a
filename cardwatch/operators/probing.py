"""Amount probing: declined attempts with falling amounts, then one that passes.

A chain ends at an approved transaction and reaches back at most WITHIN_SECONDS.
So a card's transactions are cut into slices of that length, and each slice also
gets the one before it. Every chain then lies in one slice, and a card with very
many transactions spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import scalars as S

WITHIN_SECONDS = 20 * 60


def amount_probing(facts: DataFrame) -> DataFrame:
    """One row per approved transaction with declines directly before it, each of a
    larger amount than the next. Transactions without a card are left out."""
    seconds = S.epoch_seconds(F.col("transaction_date"))
    sliced = (
        facts.filter(F.col("card_num").isNotNull())
        .select("transaction_id", "card_num", "transaction_date", "amount", "oper_result", seconds.alias("_at"))
        .withColumn("_own", F.explode(F.array(F.lit(True), F.lit(False))))
        .withColumn("_slice", F.floor(F.col("_at") / WITHIN_SECONDS) + F.when(F.col("_own"), 0).otherwise(1))
    )
    in_order = Window.partitionBy("card_num", "_slice").orderBy("transaction_date", "transaction_id")
    continues = (F.lag("oper_result").over(in_order) == "REJECT") & (F.lag("amount").over(in_order) > F.col("amount"))
    chained = sliced.withColumn("_starts", F.when(continues, 0).otherwise(1)).withColumn(
        "_chain", F.sum("_starts").over(in_order)
    )
    # An approved transaction is the last of its chain, so the range holds nothing after it.
    recent = Window.partitionBy("card_num", "_slice", "_chain").orderBy("_at").rangeBetween(-WITHIN_SECONDS, 0)
    first = F.min(F.struct("transaction_date", "transaction_id", "amount")).over(recent)
    return (
        chained.withColumn("declines", F.count(F.lit(1)).over(recent) - 1)
        .withColumn("_first", first)
        .filter(F.col("_own") & (F.col("oper_result") == "SUCCESS") & (F.col("declines") > 0))
        .select(
            "transaction_id",
            "card_num",
            "transaction_date",
            "amount",
            "declines",
            F.col("_first.transaction_date").alias("first_date"),
            F.col("_first.amount").alias("first_amount"),
        )
    )
