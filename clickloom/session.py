"""Session settings and the shared work folder.

``TUNED_CONF`` lists the settings the jobs are designed for: adaptive query
execution with runtime partition coalescing, skew-join splitting of hot keys
and broadcast switching from measured sizes. They are Spark's defaults in
recent releases; ``apply_tuned_conf`` sets them explicitly for sessions
whose cluster configuration turned them off. Results never depend on the
session time zone.

Jobs that write files (streams, exports, archives) put them under the
session's checkpoint folder (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``), which on a cluster is shared storage
that survives the loss of any executor. A session without the setting uses a
folder inside its warehouse, which is shared in the same way.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

TUNED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_tuned_conf(spark: SparkSession) -> None:
    """Set the recommended settings on the session."""
    for key, value in TUNED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from the session (``SparkContext.getCheckpointDir`` or
    ``spark.checkpoint.dir``). When neither is set, the folder ``_checkpoints``
    in the session's warehouse is set as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint folder for one run of ``name``."""
    return f"{checkpoint_root(spark)}/clickloom/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under a fresh work folder and read it back.

    Used where one intermediate feeds several branches of a job (for
    example the joined sessions feeding both the hourly quotas and the
    draw): the expensive upstream shuffle runs once, and the lineage is cut
    at a file on shared storage, so a lost executor does not recompute it.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
