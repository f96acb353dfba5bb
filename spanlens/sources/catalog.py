"""Catalog and ad hoc SQL: table preview, row counts, table listing, parameterised SQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlens.functions.frames import conform
from spanlens.sources.tables import read_table

PREVIEW_SCHEMA = [("position", "int"), ("column_name", "string"), ("data_type", "string"),
                  ("value", "string")]


def table_preview(df: DataFrame) -> DataFrame:
    """One row of ``df`` shown column by column: position, name, type and value as text.

    All values come from the same row (a single-row limit, unpivoted).
    """
    one = df.limit(1)
    items = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                      F.lit(f.dataType.simpleString()).alias("data_type"),
                      F.col(f"`{f.name}`").cast("string").alias("value"))
             for i, f in enumerate(df.schema.fields)]
    return conform(one.select(F.explode(F.array(*items)).alias("x")).select("x.*"), PREVIEW_SCHEMA)


def row_count(df: DataFrame) -> DataFrame:
    """Number of rows, repeats counted."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def register_tables(spark: SparkSession, root: str, names) -> None:
    """Expose tables below ``root`` to SQL as temporary views under their names."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Tables of ``database`` (or the current one); the databases when that listing fails."""
    try:
        if database:
            return spark.sql("SHOW TABLES IN " + _quote_ident(database))
        return spark.sql("SHOW TABLES")
    except Exception:
        return spark.sql("SHOW DATABASES")


def _quote_ident(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def run_sql(spark: SparkSession, text: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Run a SQL statement with named parameters (``:name`` markers), never pasted text."""
    return spark.sql(text, args=dict(args or {}))
