"""Materialize intermediate results so that they survive executor loss.

All data is stored under the shared directory set by ``spark.checkpoint.dir``.
"""

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory on shared storage.

    If ``spark.checkpoint.dir`` is unset, a local session uses a temporary directory that lasts
    until the process exits. On a cluster the setting is required, as local disks are not shared.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or f"file://{_local_temp_dir().name}")
    return sc.getCheckpointDir()


@functools.cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="porchlight-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that all downstream queries see the same rows."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``df`` by writing it to Parquet and reading it back.

    This costs more to write than :func:`materialize`, but allows pruning and gives the planner
    accurate size statistics. Iterative jobs need those statistics: a checkpoint inherits size
    estimates, which each subsequent join multiplies.
    """
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
