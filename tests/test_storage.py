"""Tables written between the steps of a job."""

from pyspark.sql import functions as F

from cardwatch.storage import materialize


def test_planned_size_does_not_grow_with_the_steps_behind_a_table(spark):
    table = spark.range(1000).withColumn("label", F.col("id") % 7)
    for _ in range(4):
        other = table.select("id", F.col("label").alias("known"))
        table = materialize(table.join(other, "id").select("id", F.least("label", "known").alias("label")))
    assert table.count() == 1000
    assert int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 1_000_000
