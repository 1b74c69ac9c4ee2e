"""File-system checks through Hadoop's FileSystem API, for any storage Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """``(Path, FileSystem)`` for a path on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    jpath, fs = hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def require_new_folder(spark: SparkSession, path: str) -> None:
    """Fail when the output folder already exists."""
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def committed_folder(spark: SparkSession, path: str) -> str | None:
    """The first folder within ``path``, by name, that Spark finished writing."""
    jpath, fs = hadoop_path(spark, path)
    if not fs.exists(jpath):
        return None
    folders = sorted(s.getPath().toString() for s in fs.listStatus(jpath) if s.isDirectory())
    return next((f for f in folders if path_exists(spark, f"{f}/_SUCCESS")), None)
