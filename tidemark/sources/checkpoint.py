"""Cut long lineage with reliable checkpoints in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which the driver and all executors share."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        context.setCheckpointDir(configured)
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder for a job's tables in the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in ``spark.checkpoint.dir`` and return a DataFrame reading it.

    Lost executors do not lose the result, and later stages no longer replay
    its lineage. The folder comes from the session; without one this raises.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
