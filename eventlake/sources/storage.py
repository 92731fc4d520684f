"""Plain-Parquet table storage with atomic commits.

A table is a set of batch folders under its root.  Each refresh writes its
rows to a new folder named after the refresh (overwriting only that folder,
so a retried refresh rewrites the same output), and only then appends a
commit record that lists the folders of every table.  Readers take the
latest commit, so they see a refresh either completely or not at all, and a
crash between the write and the commit leaves the previous state intact.
The commit log is one small JSON file per refresh.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, or anything it matches as a pattern, exists, by Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).globStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file by Hadoop's file system API, without a Spark job; an older one is replaced."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


class CommitLog:
    """Manifest of committed table folders, one small JSON file per refresh.

    Commit files are written through the Hadoop file system API (no Spark
    job): first under a temporary name, then renamed into place, so a reader
    sees a commit whole or not at all.  The latest commit is the one with the
    highest number.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/_commits"
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._dir = jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._dir.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def latest(self) -> dict | None:
        if not self._fs.exists(self._dir):
            return None
        names = [st.getPath().getName() for st in self._fs.listStatus(self._dir)]
        done = sorted(n for n in names if n.endswith(".json"))
        if not done:
            return None
        stream = self._fs.open(self._jvm.org.apache.hadoop.fs.Path(self._dir, done[-1]))
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    def commit(self, batch_id: int, last_run_id: int | None, manifest: dict) -> None:
        record = {"batch_id": batch_id, "last_run_id": last_run_id, **manifest}
        name = f"{batch_id:012d}.json"
        tmp = self._jvm.org.apache.hadoop.fs.Path(self._dir, f".{name}.tmp")
        out = self._fs.create(tmp, True)
        try:
            out.write(bytearray(json.dumps(record).encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, self._jvm.org.apache.hadoop.fs.Path(self._dir, name)):
            raise RuntimeError(f"could not commit {name} under {self.path}")


def write_folder(df: DataFrame, path: str, files: int | None = None) -> str:
    """Write ``df`` to ``path``, replacing only that folder; returns the path."""
    out = df.coalesce(files) if files else df
    out.write.mode("overwrite").parquet(path)
    return path


def read_folders(spark: SparkSession, paths: list[str], schema: T.StructType | None = None) -> DataFrame | None:
    """Read committed folders as one table; wider later schemas merge in (old rows read null)."""
    if not paths:
        return None
    reader = spark.read.option("mergeSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths)
