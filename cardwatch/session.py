"""Session settings and the shared folder that jobs write into.

Jobs write their tables, side outputs and stream checkpoints under the folder
the cluster names in ``spark.checkpoint.dir``; on a cluster that folder is on
shared storage, so a lost executor never takes job output with it. Only a
local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "cardwatch") -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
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
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output: the session's checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or a folder set with setCheckpointDir). When
    neither is set and the session is local, a fresh temporary folder is made
    and registered as the checkpoint folder; a cluster session without the
    setting is an error, since a machine-local folder would not survive the
    loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running cardwatch jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardwatch-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, unique per call."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/cardwatch/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def ship_package() -> None:
    """Send cardwatch's own functions to Python workers by value.

    The per-card fold runs in Python workers, which may not have the package
    on their path; pickling its functions by value makes every task carry the
    code it runs, with no install step on the executors.
    """
    import cardwatch
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(cardwatch)
