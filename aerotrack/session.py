"""Session conventions shared by every job.

All hour keys and timestamps are UTC. Jobs that write intermediate or final files put
them under the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``;
each run takes a fresh sub-folder so nothing written earlier is touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so hour keys never depend on the host."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir`` where it is set.

    Without it, a folder inside the warehouse, which every executor can reach too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/aerotrack/{name}/{uuid.uuid4().hex}"


def checkpointed(spark: SparkSession, df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a later step reads the same rows several times; losing an executor
    then re-reads the checkpoint instead of recomputing the whole plan.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
