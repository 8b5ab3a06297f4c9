"""Intermediate tables in the shared work folder.

A table written once and read again cuts the lineage of an iterative job: after
the loss of an executor only the last step runs again. The folder comes from
``marketlens.session.new_run_dir``, so on a cluster it lies in the shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import delete_folder, new_run_dir

#: Has Spark delete a query's shuffle files as soon as it is done. Else they fill the
#: executors' disks for as long as the driver has memory to spare.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Stage:
    """Writes named tables under one fresh run folder and reads them back."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_run_dir(spark, job)
        self._written = 0

    def table(self, frame: DataFrame, name: str) -> DataFrame:
        """``frame`` as written, so later steps read it instead of computing it again."""
        self._written += 1
        path = f"{self.folder}/{self._written:03d}-{name}"
        schema = frame.schema
        before = self.spark.conf.get(CLEAN_UP, "false")
        self.spark.conf.set(CLEAN_UP, "true")
        try:
            frame.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(CLEAN_UP, before)
        return self.spark.read.schema(schema).parquet(path)

    def versions(self, name: str) -> Callable[[DataFrame], DataFrame]:
        """A writer like ``table`` for one that a loop renews: each version replaces the one before."""
        before = []

        def write(frame: DataFrame) -> DataFrame:
            stored = self.table(frame, name)
            for path in before:
                delete_folder(self.spark, path)
            before[:] = [f"{self.folder}/{self._written:03d}-{name}"]
            return stored

        return write

    def delete(self) -> None:
        """Delete all tables of this run, once no step reads them any more."""
        delete_folder(self.spark, self.folder)

    def path(self, name: str) -> str:
        """A folder of this run that the caller writes itself."""
        return f"{self.folder}/{name}"
