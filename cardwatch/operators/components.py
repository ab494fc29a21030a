"""Groups of entities linked through shared attribute values (connected components).

Entities and values form a bipartite graph. Every entity starts labelled with
its own id; each round, a value takes the smallest label among its entities,
each entity the smallest label among its values, and then the label of its
label (pointer jumping, which halves the distance along a chain each round,
so a chain of n entities settles in about log2(n) rounds instead of n). When
no label changes, each entity is labelled with the smallest id of its group.
The value and entity steps are `groupBy(...).agg(min)` - combined map-side, so
a value shared by a third of all entities costs one partial row per task and
no pairs of entities are ever formed. The jump joins on the label, whose hot
keys adaptive execution splits. Each round's labels are checkpointed to the
shared folder to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.storage import materialize


def link_groups(entities: DataFrame, links: DataFrame) -> DataFrame:
    """`entities(id)`, `links(id, value)` -> `(id, group_id, group_size)`.

    Null values never link. Labels only decrease and are always ids of the
    entity's own group, so the loop ends; it has no round limit.
    """
    ents = entities.select(F.col("id")).distinct()
    mem = materialize(links.filter(F.col("value").isNotNull()).select("id", "value").distinct())
    labels = materialize(ents.select("id", F.col("id").alias("label")))
    while True:
        by_value = mem.join(labels, "id").groupBy("value").agg(F.min("label").alias("vl"))
        by_entity = mem.join(by_value, "value").groupBy("id").agg(F.min("vl").alias("nl"))
        stepped = labels.join(by_entity, "id", "left").select(
            "id",
            F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label"),
            F.col("label").alias("_old"),
        )
        parent = labels.select(F.col("id").alias("_pid"), F.col("label").alias("_plabel"))
        jumped = materialize(
            stepped.join(parent, stepped["label"] == parent["_pid"], "left").select(
                "id", F.least(F.col("label"), F.coalesce(F.col("_plabel"), F.col("label"))).alias("label"), "_old"
            )
        )
        changed = jumped.filter(F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped.select("id", "label")
        if changed == 0:
            sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
            return labels.join(sizes, "label").select("id", F.col("label").alias("group_id"), "group_size")
