"""Where jobs keep the tables they write, and how they cut lineage.

Jobs write their outputs under a folder that every executor can reach. By
default that is a subfolder of the session's checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at shared storage. A caller
can name another root with the ``shelfspark.output.dir`` setting or pass an
explicit folder to each job.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "shelfspark.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one in local mode only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfspark-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: the explicit setting, else beside the checkpoints."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    root = checkpoint_root(spark)
    return os.path.dirname(root.rstrip("/")) + "/shelfspark-output"


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or delete each other's files."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and return a plan that reads it back."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
