"""Prepares the ``documents`` table for training: from raw texts to token ids, in five stages.

Each stage takes (spark, docs, root) and works on what the one before it kept.  Rows without
a ``doc_id`` can't be matched between steps: stages that drop documents by id keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlens.llm.byte_bpe import decode_tokens, encode_texts
from spanlens.llm.columns import held_out, let
from spanlens.llm.decontamination import find_benchmark_passages
from spanlens.llm.language_id import language_of, learn_languages
from spanlens.llm.personal_data import personal_data_in, redact
from spanlens.llm.simhash import near_duplicate_groups
from spanlens.session import stored

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops texts whose language can't be told: null ones, ones without a letter, and ties."""
    language = language_of(spark, learn_languages(docs.where(~held_out())))
    return docs.where(language(F.col("text"))["score"] > MIN_LANGUAGE_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest id of each SimHash group; of equal rows one."""
    groups = near_duplicate_groups(docs)
    firsts = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    kept = docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.where(F.col("doc_id").isNull()))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold an item of the ``benchmark`` table, whole or edited."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Puts each span's kind in its place; ``n_chars``, where there is one, follows the text."""
    clean = docs.withColumn("text", let(
        personal_data_in(F.col("text")), lambda spans: redact(F.col("text"), spans)))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each text, and the text that they decode to.

    The ids are stored in between: done in one go, each task would hold two Python workers.
    """
    decoded = decode_tokens(stored(encode_texts(docs), "corpus-token-ids"))
    return decoded.select("doc_id", "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return docs
