"""Quality rules over documents, evaluated as a cascade.

A document is kept if it breaks no rule. Most rejected documents break a cheap
rule, so the rules run in the order that rejects most per unit of cost and stop
at the first one broken. Both figures are measured on a bounded sample. The order
changes how long a run takes, never which documents are kept.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.texts import BREAK, WORD

SYMBOLS = "#*$%&|<>"
#: Documents on which the cost and the rejections of each rule are measured.
SAMPLED_DOCUMENTS = 2_000


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of the whole text.

    n_dup_lines counts lines with a word that equal an earlier line;
    n_repeat_words counts the words that lie in a window of three words found
    more than once in the text. All are 0 for null and empty texts. Columns that had
    these names are replaced.
    """
    given = F.coalesce(F.col(text), F.lit(""))
    line_words = F.filter(F.split(given, "\n"), lambda line: line.rlike(WORD))
    return (
        docs.withColumn("_plain", F.trim(F.regexp_replace(given, BREAK, " ")))
        .withColumn("_words", F.when(F.col("_plain") != "", F.split("_plain", " ")).otherwise(F.array()))
        .withColumn("_windows", windows(F.col("_words")))
        .withColumn("_lines", F.when(F.contains(given, F.lit("\n")), line_words))
        .select(
            *[c for c in docs.columns if c not in MEASURES],
            F.size("_words").cast("long").alias("n_words"),
            (F.length("_plain") - F.greatest(F.size("_words") - 1, F.lit(0))).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(given, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            F.coalesce(F.size("_lines") - F.size(F.array_distinct("_lines")), F.lit(0)).cast("long").alias("n_dup_lines"),
            F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), repeated_words(F.col("_windows")))
            .otherwise(0)
            .cast("long")
            .alias("n_repeat_words"),
        )
    )


def windows(found: Column) -> Column:
    """A 64-bit hash of each word and the two after it.

    The last two places have fewer words. They equal no other window, as one
    has two words and the other has one.
    """
    return F.transform(found, lambda word, i: F.xxhash64(word, F.get(found, i + 1), F.get(found, i + 2)))


def repeated_words(hashes: Column) -> Column:
    """How many words the windows cover that occur more than once.

    Sorting brings equal windows together; of those with an equal neighbour, the
    places are sorted again, and each covers the words up to the next, three at most.
    """
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.aggregate(
        F.array(placed), F.lit(0), lambda _, s: covered(F.sort_array(F.transform(twice(s), lambda x: x["i"])))
    )


def twice(placed: Column) -> Column:
    def same(x: Column, at: Column) -> Column:
        return F.coalesce(F.get(placed, at)["h"] == x["h"], F.lit(False))

    return F.filter(placed, lambda x, k: same(x, k - 1) | same(x, k + 1))


def covered(places: Column) -> Column:
    return F.aggregate(
        places,
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(i - s["last"], F.lit(3))).alias("n"), i.alias("last")),
        lambda s: s["n"],
    )


def default_rules() -> dict[str, Column]:
    """Name -> condition that a document breaks, over the columns of `measured` and the text."""
    given = F.coalesce(F.col("text"), F.lit(""))
    capitals = F.length(F.regexp_replace(given, r"[^\p{Lu}]+", ""))
    return {
        "capitals": capitals * 2 > F.col("word_chars"),
        "symbols": F.col("n_symbols") * 5 > F.col("n_words"),
        "word length": (F.col("word_chars") > 15 * F.col("n_words")) | (F.col("word_chars") < 2 * F.col("n_words")),
        "repeated lines": F.col("n_dup_lines") * 10 > 3 * F.size(F.split(given, "\n")),
    }


def cascade(docs: DataFrame, rules: dict[str, Column], key: str) -> DataFrame:
    """Adds `broken`, the first rule that the document breaks in the cascade's order, or null.

    A rule that is null for a document counts as not broken. `key` chooses the
    sample; without rows or rules nothing is measured.
    """
    order = by_rejections_per_cost(docs, rules, key) if rules else []
    chain = reduce(lambda c, name: c.when(rules[name], name), order, F.when(F.lit(False), ""))
    return docs.withColumn("broken", chain)


def measured_run(sample: DataFrame, rule: Column) -> tuple[int, float]:
    """How many rows the rule rejects and its seconds; the first of two runs also compiles it and doesn't count."""
    sample.where(rule).count()
    began = time.perf_counter()
    return sample.where(rule).count(), time.perf_counter() - began


def by_rejections_per_cost(docs: DataFrame, rules: dict[str, Column], key: str) -> list[str]:
    """The names of the rules, the most rejections per second of evaluation first."""
    rows = docs.count()
    spread = 1 << 30
    share = F.pmod(F.xxhash64(F.lit("rules"), F.col(key)), F.lit(spread))
    sample = docs.where(share < int(min(1.0, SAMPLED_DOCUMENTS / max(rows, 1)) * spread)).persist()
    try:
        _, idle = measured_run(sample, F.col(key).isNull())
        worth = {}
        for name, rule in rules.items():
            rejected, seconds = measured_run(sample, rule)
            worth[name] = rejected / max(seconds - idle, 1e-3)
        return sorted(rules, key=lambda name: -worth[name])
    finally:
        sample.unpersist()
