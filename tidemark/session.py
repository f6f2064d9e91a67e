"""Session helpers: a local session for development and the shared work folder.

Jobs that write (layers, incremental state, streaming checkpoints) put their
output under the folder the cluster names in ``spark.checkpoint.dir``. On a
cluster that setting must point at shared storage; only a local session that
lacks it gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tidemark") -> SparkSession:
    """A local session configured like the cluster profile, for tests and benches."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only a
    local-mode session without one gets a new private folder, which is then
    registered as its checkpoint dir; a cluster session without one is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tidemark-")
        # spark.checkpoint.dir cannot be changed on a running session; the
        # context's checkpoint dir is what later calls find.
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared checkpoint folder, for results that are read several times."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored_model(spark: SparkSession, model: PipelineModel) -> PipelineModel:
    """``model`` stored in the shared checkpoint folder and read back.

    A model fresh from training holds on to its session, which cannot be sent to tasks
    once rows have been observed in it. As read back it holds what it learned only.
    """
    folder = run_folder(spark, "models")
    model.write().save(folder)
    return PipelineModel.load(folder)
