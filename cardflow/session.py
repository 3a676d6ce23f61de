"""Session helpers: where jobs keep checkpoints and written tables.

Stream checkpoints, changelog tables and lineage cuts live under the shared
folder named by ``spark.checkpoint.dir``, which a cluster points at storage
every executor can reach. Only a local-mode session without that setting gets
a private folder, so that tests and notebooks work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a private folder is created and registered as
    the checkpoint folder; on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get(CHECKPOINT_DIR_CONF)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at storage shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="cardflow-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, table: str) -> str:
    """Path of a Parquet table stored as ``<data_dir>/<table>.parquet``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"
