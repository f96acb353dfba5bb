"""Quality rules for documents, made stricter for hosts that fail them too often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlens.llm.columns import let, words_of
from spanlens.session import stored

SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_SYMBOL_PERCENT = 10
MAX_DUPLICATE_LINE_PERCENT = 30
MAX_HOST_FAILURE_RATE = 0.5
# A host is judged bad earlier if it lies so many standard deviations of all hosts above their mean.
HOST_DEVIATIONS = 3.0


def repeated_window_words(words: Column, length: int = 3) -> Column:
    """How many words lie in a window of ``length`` words that the text holds twice or more.

    Sorts the windows' hashes, and with their places only where some are equal, so the cost
    follows the text's length, however repetitive it is.
    """
    last = F.size(words) - length

    def window_hash(place: Column) -> Column:
        return F.xxhash64(*[F.get(words, place + i) for i in range(length)])

    def covered(places: Column) -> Column:
        return F.aggregate(
            F.transform(places, lambda p, i: F.when(i == 0, length).otherwise(
                F.least(F.lit(length), p - F.get(places, i - 1)))),
            F.lit(0), lambda total, step: total + step)

    def places_of_equals(pairs: Column) -> Column:
        same = F.filter(pairs, lambda p, i: (
            p["hash"].eqNullSafe(F.get(pairs, i - 1)["hash"])
            | p["hash"].eqNullSafe(F.get(pairs, i + 1)["hash"])))
        return F.sort_array(F.transform(same, lambda p: p["place"]))

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(pairs, lambda p: let(places_of_equals(p), covered)))

    return F.when(last < 0, 0).otherwise(let(
        F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), window_hash), count))


def document_measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      host_column: str = "source") -> DataFrame:
    """Per row: ``id``, ``host``, and what the rules look at, counted over the whole text."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_window_words(words).cast("long").alias("n_repeat_words")))
    line_counts = let(lines, lambda found: F.struct(
        F.size(found).cast("long").alias("n_lines"),
        (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines")))
    symbols = (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long")
    return docs.select(
        F.col(id_column).alias("id"), F.col(host_column).alias("host"), counts.alias("words"),
        line_counts.alias("lines"), symbols.alias("n_symbols")).select(
        "id", "host", "words.*", "n_symbols", "lines.*")


def host_failure_rates(measures: DataFrame) -> DataFrame:
    """Per host the failure rate of its documents, drawn towards the rate of all hosts.

    The hosts' rates are taken as draws from a beta distribution with the mean and spread
    that the table shows; the prior counts as much as that distribution is narrow.  A host
    with few documents so stays near the mean, one with many keeps its own rate.  ``usual_limit``
    is the distribution's mean and ``HOST_DEVIATIONS`` of its standard deviations.
    """
    hosts = measures.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("k"))
    rate = F.col("k") / F.col("n")
    totals = hosts.agg(
        F.sum("n").alias("all_n"), (F.sum("k") / F.sum("n")).alias("mean"), F.count("*").alias("hosts"),
        F.sum(F.col("n") * rate * rate).alias("squares"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("n_squares"))
    noise = F.col("mean") * (1 - F.col("mean"))
    spread = ((F.col("squares") - F.col("all_n") * F.col("mean") * F.col("mean")
               - (F.col("hosts") - 1) * noise)
              / F.nullif(F.col("all_n") - F.col("n_squares") / F.col("all_n"), F.lit(0.0)))
    weight = F.greatest(F.lit(1.0), F.least(F.lit(10_000.0), F.coalesce(
        noise / F.nullif(F.greatest(spread, F.lit(0.0)), F.lit(0.0)) - 1, F.lit(10_000.0))))
    prior = totals.select("mean", weight.alias("weight")).withColumn("usual_limit", F.col("mean") + HOST_DEVIATIONS * F.sqrt(
        F.greatest(F.lit(0.0), F.col("mean") * (1 - F.col("mean"))) / (F.col("weight") + 1)))
    return hosts.crossJoin(F.broadcast(prior)).select(
        "host", ((F.col("k") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
                 ).alias("host_failure_rate"), "usual_limit")


def judge_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    host_column: str = "source",
                    max_host_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Each row's id with its measures, ``base_failed``, ``host_failure_rate`` and ``kept``.

    Base rules drop documents of under 50 words and those with over half their words in
    repeated three-word windows.  Hosts are judged by the share of their documents that fail
    any rule, symbols and repeated lines included.  Where a host's shrunken share exceeds
    ``max_host_failure_rate``, or lies far above what is usual among hosts, documents that fail
    one of the latter go as well; clean documents stay on every host.

    A null or empty text has no words and fails.  A document without a host is judged by the
    base rules alone.  Repeated rows and null ids stay; an empty table gives an empty result.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words)
    suspect = ((100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("word_chars"))
               | (100 * F.col("n_dup_lines") > MAX_DUPLICATE_LINE_PERCENT * F.col("n_lines")))
    measures = stored(
        document_measures(docs, id_column, text_column, host_column)
        .withColumn("base_failed", base_failed).withColumn("suspect", suspect)
        .withColumn("failed", F.col("base_failed") | F.col("suspect")), "host-quality-measures")
    hosts = stored(host_failure_rates(measures), "host-quality-hosts")
    strict = F.coalesce(F.col("host_failure_rate") > F.least(F.lit(max_host_failure_rate), "usual_limit"), F.lit(False))
    return measures.join(hosts, "host", "left").select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~(strict & F.col("suspect"))).alias("kept"), "host_failure_rate")


def document_quality(spark, root: str) -> DataFrame:
    """Quality measures and verdict of every document, with ``source`` as its host."""
    return judge_documents(spark.read.parquet(f"{root}/documents.parquet"))
