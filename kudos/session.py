"""Session helpers: recommended settings and the shared checkpoint folder.

Operators never create sessions or change configuration; the caller owns the
session.  The only exception is :func:`checkpoint_dir`, which makes sure the
SparkContext uses the folder named by ``spark.checkpoint.dir`` before an
iterative operator cuts its lineage there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for.  Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions and turns joins against
# small runtime results into broadcast joins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


class CheckpointDirMissing(RuntimeError):
    """Raised when an iterative job needs a checkpoint folder and none is set."""


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    The folder comes from the SparkContext if already set, else from the
    ``spark.checkpoint.dir`` setting.  Nothing machine-local is invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise CheckpointDirMissing(
            "set spark.checkpoint.dir to a folder shared by all executors "
            "(for example on HDFS or object storage)"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and
    return a DataFrame reading it back.

    Iterative graph jobs call this every round so a lost executor costs one
    round, not the whole history.  Reading a written table starts a fresh
    plan; a checkpointed DataFrame would still drag the logical plans of all
    earlier rounds along, which grows with every round.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/kudos-rounds/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


class Rounds:
    """Written tables of one iterative job, one current version per name.

    ``write(name, df)`` stores ``df`` in a folder of this job below the shared
    checkpoint folder and returns a DataFrame reading it.  The version that
    ``name`` had before is deleted once the new one is complete, so a long job
    holds one copy of each table.  Only folders written by the same object
    are ever deleted.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._home = f"{checkpoint_dir(spark).rstrip('/')}/kudos-rounds/{uuid.uuid4().hex}"
        self._current: dict[str, str] = {}
        self._written = 0

    def write(self, name: str, df: DataFrame) -> DataFrame:
        self._written += 1
        folder = f"{self._home}/{self._written}-{name}"
        df.write.parquet(folder)
        self.drop(name)
        self._current[name] = folder
        return self._spark.read.schema(df.schema).parquet(folder)

    def drop(self, name: str) -> None:
        """Delete the current version of ``name``, if there is one."""
        folder = self._current.pop(name, None)
        if folder:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
