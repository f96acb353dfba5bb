"""Exactly-once sinks for micro-batch outputs.

``Changelog`` stores each micro-batch's rows under ``{path}/batch_id={n}``; a batch that
is re-run after a failure overwrites its own folder, so restarts neither lose nor double
rows.  Aggregations emit updated rows (update output mode) and the current table is the
latest version of each key; append-only outputs are simply the union of all batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


class Changelog:
    def __init__(self, path: str, keys: Sequence[str] = (), partition_by: Sequence[str] = ()):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.partition_by = list(partition_by)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.path}/batch_id={int(batch_id)}")

    def all_rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def of_batch(self, spark: SparkSession, batch_id: int, schema: StructType | str) -> DataFrame:
        """What one batch stored."""
        return spark.read.schema(schema).parquet(f"{self.path}/batch_id={int(batch_id)}")

    def before(self, spark: SparkSession, batch_id: int, schema: StructType) -> DataFrame:
        """What earlier batches stored."""
        rows = spark.read.schema(StructType([*schema, StructField("batch_id", LongType())])).parquet(self.path)
        return rows.where(F.col("batch_id") < batch_id).drop("batch_id")

    def latest(self, spark: SparkSession) -> DataFrame:
        """Latest version of each key (the row of the highest batch id)."""
        rows = self.all_rows(spark)
        value_cols = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        newest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("v"))
        return newest.select(*self.keys, "v.*")
