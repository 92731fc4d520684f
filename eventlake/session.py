"""Session helpers: building a session and locating shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of this library is written for.  Adaptive execution lets
# Spark coalesce small shuffles, split skewed partitions and switch to
# broadcast joins only after it has measured the real size of a join side.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "eventlake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for this library."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state between refreshes write under
    this folder, which on a cluster is a path every executor can reach.  When
    the setting is unset on a local session (tests, laptops) a fresh folder
    under the system temp directory is taken and registered; on a cluster an
    unset value is an error, since a machine-local folder would lose state
    when an executor goes away.
    """
    jsc = spark.sparkContext
    current = jsc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not jsc.getCheckpointDir():
            jsc.setCheckpointDir(current)
        return current.rstrip("/")
    if not jsc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ABFS, ...) before running eventlake jobs on a cluster")
    path = tempfile.mkdtemp(prefix="eventlake-ckpt-")
    jsc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named path under the shared folder for one job run; Spark's writers create it."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    The result no longer depends on the executors that computed it, and later
    jobs over it don't repeat the work.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
