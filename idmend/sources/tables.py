"""Parquet table I/O on the shared file system, with completion markers for resumable jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    fs, hadoop_path = _fs_path(spark, path)
    return bool(fs.exists(hadoop_path))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table write to ``path`` finished: Spark's committer left ``_SUCCESS``."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet, replacing whatever the folder held."""
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _read_as(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str]) -> DataFrame:
    """Read a written table with the schema it was written with, so empty tables read too."""
    fields = [f for f in schema.fields if f.name not in partition_by] + [
        f for f in schema.fields if f.name in partition_by
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: a lineage cut that survives executor loss."""
    write_parquet(df, path, partition_by)
    return _read_as(df.sparkSession, path, df.schema, partition_by)


def read_or_build(spark: SparkSession, path: str, build, partition_by: Sequence[str] = ()) -> DataFrame:
    """Read the finished table at ``path``, or build it with ``build()`` and write it there.

    This is what lets a stopped job resume: every finished step is read back, and ``build`` is
    not even called for it.
    """
    if is_complete(spark, path):
        try:
            return spark.read.parquet(path)
        except AnalysisException:
            # A partitioned table without rows has no file that tells its columns.
            pass
    return materialize(build(), path, partition_by)


def describe_files(spark: SparkSession, path: str) -> list[str]:
    """Name, length and time of the data files at ``path``: equal lists mean unchanged data."""
    fs, hadoop_path = _fs_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    found, files = fs.listFiles(hadoop_path, True), []
    while found.hasNext():
        f = found.next()
        files.append(f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}")
    return sorted(files)


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, replacing one that is there."""
    fs, hadoop_path = _fs_path(spark, path)
    fs.create(hadoop_path, True).close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    fs, hadoop_path = _fs_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory()]
