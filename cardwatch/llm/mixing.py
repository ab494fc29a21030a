"""Mixing sources to target weights by systematic sampling.

Every source has a target in words. A document is expected to be taken
target / source size times, which is rarely whole. Laid end to end, the expected
copies of a source's documents form a line; starting from one random offset, a
document is taken once for each whole number that its stretch of the line
crosses. Documents lie on the line by size, so those taken add up to the target
within the size of the largest document.

All documents of a source have the same expected copies, so a document's place
on the line follows from its rank. Ranks come from counts by source and size, and
by a hash within them, so no task ever sorts or sums a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A source is repeated this often at most.
MOST_COPIES = 3
SEED = 17


def targets(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """(source, source_size) -> plus `target`, the words to take from the source.

    Sources ordered by code point, null last, have the given weights, repeating,
    and share the total of all sizes. A target stops at MOST_COPIES times its
    source's size, and what is above is shared again by weight. Then every target
    is the smaller of its cap and `level` times its weight, and the sources that
    stop are those with the lowest cap per weight. One row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    weighed = sizes.withColumn("weight", weight).withColumn("cap", MOST_COPIES * F.col("source_size"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    levels = weighed.withColumn("fits", left / F.sum("weight").over(after))
    # The first source whose cap is above the level sets it for all after it.
    level = F.min(F.when(F.col("cap") >= F.col("fits") * F.col("weight"), F.struct(F.col("cap") / F.col("weight"), "fits")))
    return levels.withColumn("level", level.over(everything)["fits"]).select(
        "source",
        "source_size",
        F.least(F.col("cap").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def mix(docs: DataFrame, size: Column, weights: list[float], key: str = "doc_id", source: str = "source") -> DataFrame:
    """Adds `size`, `source_size`, `target` and `copies`, how often the mix takes the document.

    All rows and columns stay, but for columns of these four names; repeated rows and rows with a null key each have a
    place of their own. A document of size 0, and any document of a source without
    words, may be taken but adds nothing. Equal input gives an equal mix.
    """
    added = ("size", "source_size", "target", "copies")
    given = [c for c in docs.columns if c not in added]
    rows = docs.select(*given, size.alias("_size"), F.col(source).alias("_source"))
    # Ranks are found in as many parts as keep both the parts and their number small.
    parts = max(1, int(docs.count() ** 0.5) // 4)
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(F.lit("part"), key), F.lit(parts)))
    group = ["_source", "_size", "_part"]
    counts = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))

    by_size = counts.groupBy("_source", "_size").agg(F.sum("n").alias("n"))
    smaller = Window.partitionBy("_source").orderBy("_size").rowsBetween(Window.unboundedPreceding, -1)
    by_size = by_size.withColumn("smaller", F.coalesce(F.sum("n").over(smaller), F.lit(0)))
    per_source = by_size.groupBy(F.col("_source").alias("source")).agg(F.sum(F.col("_size") * F.col("n")).alias("source_size"))
    goals = targets(per_source, weights)

    earlier = Window.partitionBy("_source", "_size").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        counts.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(by_size.select(F.col("_source").alias("s"), F.col("_size").alias("z"), "smaller"),
              F.col("_source").eqNullSafe(F.col("s")) & (F.col("_size") == F.col("z")))
        .join(goals, F.col("_source").eqNullSafe(F.col("source")))
        .select(
            *[F.col(c).alias(f"{c}_of") for c in group],
            (F.col("smaller") + F.col("earlier")).alias("start"),
            "source_size",
            "target",
        )
    )
    inside = Window.partitionBy(*group).orderBy(key)
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(SEED), F.lit("offset"), "_source"), F.lit(1 << 30)) / float(1 << 30)
    rank = F.col("start") + F.col("_rank")
    same = F.col("_source").eqNullSafe(F.col("_source_of"))
    for c in group[1:]:
        same = same & (F.col(c) == F.col(f"{c}_of"))
    return (
        rows.withColumn("_rank", F.row_number().over(inside))
        .join(starts, same)
        .select(
            *given,
            F.col("_size").alias("size"),
            "source_size",
            "target",
            (F.floor(rank * each + offset) - F.floor((rank - 1) * each + offset)).alias("copies"),
        )
    )
