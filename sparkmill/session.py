"""Where jobs keep their durable state and outputs.

Jobs that write tables, quarantines, k-means pass checkpoints or streaming
checkpoints need a folder every executor can reach.  On a cluster that is
the shared folder named by ``spark.checkpoint.dir``; the library reads it
from the session and never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises when neither ``spark.checkpoint.dir`` nor
    ``SparkContext.setCheckpointDir`` has named one.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir on the session"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/sparkmill/{job}/run-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder, lineage cut.

    Uses the folder named by ``spark.checkpoint.dir`` (registering it with
    the SparkContext if only the setting names it); never a local one.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)
