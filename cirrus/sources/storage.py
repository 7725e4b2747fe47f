"""File-system helpers that work on any Hadoop-compatible store (local, HDFS, object stores).

They go through the JVM's Hadoop ``FileSystem`` so that paths on a cluster's shared storage behave
the same as local ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path`; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job created in this run (never a path given by a user)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file at `path`, or replace it in one step, so that readers never see a part of it."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs, new = _fs_and_path(spark, f"{path}.{uuid.uuid4().hex}")
    out = fs.create(new, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(new, jvm.org.apache.hadoop.fs.Path(path), options)


def read_marker(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
    )
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Raises when no checkpoint folder is configured: a machine-local folder would not be visible to
    every executor.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for job state")
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, path: str) -> DataFrame:
    """`rows` written to a new folder and read back. The schema is known, so no job looks for it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
