"""Application log batches delivered as JSON files.

A batch file holds a JSON array of ``{timestamp, source, message}`` entries.  Files are
read with the declared schema; a file whose top level is not an array adds no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanlens.sources.tables import SCHEMAS

LOG_ENTRY = SCHEMAS["app_logs"]


def read_log_batches(spark: SparkSession, path: str) -> DataFrame:
    """Entries of every JSON batch file below ``path``.

    Each file is read whole as text; ``from_json`` with an array schema yields null for
    any other top-level value, so such a file contributes nothing.
    """
    files = spark.read.option("wholetext", "true").option("recursiveFileLookup", "true").text(path)
    return entries_of_batch(files)


def entries_of_batch(files: DataFrame, *others: str) -> DataFrame:
    """The entries in whole batch files, given as text in ``value``, with the ``others`` columns."""
    is_list = F.col("value").rlike(r"^\s*\[")
    parsed = files.select(*others, F.when(is_list, F.from_json("value", T.ArrayType(LOG_ENTRY))).alias("entries"))
    return parsed.select(*others, F.explode("entries").alias("e")).select(*others, "e.timestamp", "e.source", "e.message")
