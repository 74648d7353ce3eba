"""Where jobs keep their written tables and checkpoints.

A cluster names a shared folder in ``spark.checkpoint.dir``; jobs write
their tables below it so that lineage can be cut and results survive lost
executors.  When the setting is missing (a local test session) a private
folder is created and registered, but only for a local master.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

_OUTPUT_CONF = "spark.ledgerlight.outputDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering one if needed."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf)
        return conf
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster needs a shared folder for checkpoints"
        )
    path = tempfile.mkdtemp(prefix="ledgerlight-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables."""
    conf = spark.conf.get(_OUTPUT_CONF, None)
    if conf:
        return conf
    return checkpoint_dir(spark).rstrip("/") + "/ledgerlight-tables"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder for one job's tables, keyed by the input folder it read."""
    tag = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:32]
    return f"{output_root(spark)}/{tag}/{job}"


def model_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder for what one job learned from the input folder as it is now.

    Names, sizes and times of the input files are part of the folder's name, so
    that a model is never applied to data that changed after its training.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files, found = [], store.listFiles(path, True)
    while found.hasNext():
        status = found.next()
        files.append(f"{status.getPath().toUri().getPath()} {status.getLen()} {status.getModificationTime()}")
    return f"{job_dir(spark, job, source)}/{hashlib.sha256(chr(10).join(sorted(files)).encode()).hexdigest()[:16]}"
