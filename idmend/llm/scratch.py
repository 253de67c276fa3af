"""Intermediate tables that are removed as soon as nothing reads them any more."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from idmend.session import new_run_dir


class Scratch:
    """A new folder under the shared work folder, for the tables of one run of ``job``."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self._spark, self._path = spark, new_run_dir(spark, job)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the table ``name`` and read it back."""
        df.write.option("compression", "zstd").parquet(f"{self._path}/{name}")
        return self._spark.read.schema(df.schema).parquet(f"{self._path}/{name}")

    def write_buckets(self, df: DataFrame, name: str, column: str, buckets: int) -> DataFrame:
        """Write ``df`` dealt into ``buckets`` by ``column``: grouping by it later moves none of its rows."""
        table = f"scratch_{uuid.uuid4().hex}"
        writer = df.write.option("compression", "zstd").option("path", f"{self._path}/{name}")
        writer.format("parquet").bucketBy(buckets, column).saveAsTable(table)
        written = self._spark.table(table)
        written.schema
        # The files stay; the catalog was only needed to tell Spark how they are dealt.
        self._spark.sql(f"DROP TABLE {table}")
        return written

    def remove(self, *names: str) -> None:
        """Delete tables that this object wrote; without names, the whole folder."""
        jvm, conf = self._spark.sparkContext._jvm, self._spark.sparkContext._jsc.hadoopConfiguration()
        for name in names or ("",):
            path = jvm.org.apache.hadoop.fs.Path(f"{self._path}/{name}")
            path.getFileSystem(conf).delete(path, True)
