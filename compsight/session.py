"""Session and storage helpers shared by jobs.

Jobs write intermediate and output tables under the folder named by
``spark.checkpoint.dir``, which on a cluster must be shared storage.  Only
when it is unset and Spark runs in local mode do we create a private
scratch folder, so that tests and local runs work without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_SCRATCH: dict[str, str] = {}


def build_session(app_name: str = "compsight", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  If it is unset and the
    master is local, a scratch folder is created once per process and set as
    the checkpoint folder; on a cluster an unset folder is an error, because
    a machine-local path would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    key = sc.applicationId
    if key not in _LOCAL_SCRATCH:
        _LOCAL_SCRATCH[key] = tempfile.mkdtemp(prefix="compsight-")
        sc.setCheckpointDir(os.path.join(_LOCAL_SCRATCH[key], "checkpoints"))
    return _LOCAL_SCRATCH[key]


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job, under the shared folder."""
    return f"{checkpoint_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def empty_files(spark: SparkSession, path: str) -> list[str]:
    """Data files without content under a file or folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(p, True)
    found = []
    while files.hasNext():
        file = files.next()
        if file.getLen() == 0 and file.getPath().getName()[0] not in "._":
            found.append(file.getPath().toString())
    return found
