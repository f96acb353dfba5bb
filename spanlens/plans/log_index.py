"""An index of the stored log files, so that a search for a rare text reads few of them.

The index has one row for each file and sequence of three characters that occurs in the
file's lower-cased messages.  A file can only hold a message with the searched text if it has
all sequences of that text.  The rows found are those of a search through all files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlens.operators.logs import log_search
from spanlens.session import path_exists
from spanlens.sources.tables import SCHEMAS

INDEX_DDL = "gram string, file string"

# Characters in a sequence; shorter texts are searched in all files.
GRAM = 3


def _grams(text: Column) -> Column:
    """The distinct sequences of ``GRAM`` characters in a text; none for a shorter or null one."""
    def sequences(letters: Column) -> Column:
        starts = F.when(F.size(letters) >= GRAM, F.sequence(F.lit(0), F.size(letters) - GRAM)).otherwise(F.array())
        return F.transform(starts, lambda i: F.concat(*[F.get(letters, i + k) for k in range(GRAM)]))

    # As the element of an array, the split text is worked out once and not for each sequence.
    return F.array_distinct(F.flatten(F.transform(F.array(F.split(F.lower(text), "")), sequences)))


def _log_files(spark: SparkSession, logs_path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["app_logs"]).parquet(logs_path).withColumn("file", F.col("_metadata.file_path"))


def index_log_files(spark: SparkSession, logs_path: str, index_path: str) -> DataFrame:
    """Add the log files below ``logs_path`` that the index doesn't have yet.

    Each file also gets a row with an empty sequence, which says that it is indexed.  The rows
    are sorted by sequence, so a search reads only the parts of the index that it needs.  Log
    files must not change once they are written; a log table only gains files.
    """
    rows = _log_files(spark, logs_path)
    if path_exists(spark, index_path):
        rows = rows.where(~F.col("_metadata.file_path").isin(_indexed_files(spark, index_path)))
    grams = rows.select("file", F.explode(F.concat(F.array(F.lit("")), F.coalesce(_grams(F.col("message")), F.array()))).alias("gram"))
    (grams.distinct().select("gram", "file").repartitionByRange("gram").sortWithinPartitions("gram")
     .write.mode("append").parquet(index_path))
    return spark.read.schema(INDEX_DDL).parquet(index_path)


def _indexed_files(spark: SparkSession, index_path: str) -> list[str]:
    """Names of the indexed files; Spark's own listing of the log table is as long."""
    index = spark.read.schema(INDEX_DDL).parquet(index_path)
    return [row.file for row in index.where(F.col("gram") == "").select("file").distinct().collect()]


def files_without(spark: SparkSession, index_path: str, text: str) -> list[str]:
    """The indexed files that can't hold a message with ``text``, as a sequence of it is missing."""
    wanted = spark.range(1).select(_grams(F.lit(text)).alias("grams")).first()["grams"]
    index = spark.read.schema(INDEX_DDL).parquet(index_path).where(F.col("gram").isin(["", *wanted]))
    found = index.groupBy("file").agg(F.count_distinct("gram").alias("n"))
    return [row.file for row in found.where(F.col("n") <= len(wanted)).select("file").collect()]


def indexed_log_search(spark: SparkSession, logs_path: str, index_path: str, text: str | None = None) -> DataFrame:
    """``log_search`` over a stored log table, without reading files that can't hold ``text``.

    Files that were added after the last indexing are read as well.
    """
    logs = _log_files(spark, logs_path)
    if text:
        logs = logs.where(~F.col("_metadata.file_path").isin(files_without(spark, index_path, text)))
    return log_search(logs, text)
