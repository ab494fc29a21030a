"""Where jobs keep the tables they write between steps.

The shared folder is the one the cluster names in `spark.checkpoint.dir`.
Only a local session with no such setting gets a folder of its own, made here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="cardwatch-")
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared one, for one run of one job."""
    return f"{shared_dir(spark)}/cardwatch-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into a new shared folder and read it back, so a plan that uses
    it several times does not recompute it, and its lineage ends there.

    The table is stored by columns and compressed. Readers take only the columns they
    need, and Spark plans with its real size rather than one guessed from all the
    joins behind it, which grows beyond measure where a loop builds on its last result.
    """
    path = new_work_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
