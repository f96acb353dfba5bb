"""Feedback (assessments) on recorded traces: summaries, low-rating cases, scores."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from spanlens.functions.frames import conform, join_null_safe
from spanlens.functions.quantiles import exact_percentiles
from spanlens.operators.records import tag, typed_records


def distinct_assessments(assessments: DataFrame) -> DataFrame:
    """One row per assessment_id (rows sharing an id are copies of one another)."""
    return assessments.dropDuplicates(["assessment_id"])


FEEDBACK_SUMMARY_SCHEMA = [("source", "string"), ("name", "string"), ("assessments", "bigint"),
                           ("with_value", "bigint"), ("mean_value", "double"),
                           ("min_value", "double"), ("max_value", "double")]


def feedback_summary(assessments: DataFrame) -> DataFrame:
    """Count and value statistics of feedback per (source, name)."""
    out = distinct_assessments(assessments).groupBy("source", "name").agg(
        F.count(F.lit(1)).alias("assessments"), F.count("value").alias("with_value"),
        F.avg("value").alias("mean_value"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))
    return conform(out, FEEDBACK_SUMMARY_SCHEMA)


# Ratings below this value become test cases.
LOW_RATING = 3.0


def negative_feedback_cases(assessments: DataFrame, records: DataFrame,
                            below: float = LOW_RATING) -> DataFrame:
    """Low user ratings joined to the rated record's request."""
    low = distinct_assessments(
        assessments.where((F.col("name") == "user_rating") & (F.col("value") < F.lit(below))))
    out = low.join(records.select("trace_id", "experiment_id", "request"), "trace_id")
    return conform(out.select("assessment_id", "trace_id", "value", "rationale", "experiment_id", "request"),
                   [("assessment_id", "string"), ("trace_id", "string"), ("value", "double"),
                    ("rationale", "string"), ("experiment_id", "string"), ("request", "string")])


def mean_score(assessments: DataFrame, name: str) -> DataFrame:
    """Mean of one named score as a one-row metric (null mean when none)."""
    kept = distinct_assessments(assessments.where(F.col("name") == F.lit(name)))
    return conform(kept.agg(F.lit(name).alias("metric"), F.avg("value").alias("mean"),
                            F.count("value").alias("scored")),
                   [("metric", "string"), ("mean", "double"), ("scored", "bigint")])


def experiment_feedback(assessments: DataFrame, records: DataFrame) -> DataFrame:
    """Feedback count, records judged and mean value per (experiment, feedback name)."""
    joined = distinct_assessments(assessments).join(records.select("trace_id", "experiment_id"), "trace_id")
    out = joined.groupBy("experiment_id", "name").agg(
        F.count(F.lit(1)).alias("assessments"), F.countDistinct("trace_id").alias("records"),
        F.avg("value").alias("mean_value"))
    return conform(out, [("experiment_id", "string"), ("name", "string"), ("assessments", "bigint"),
                         ("records", "bigint"), ("mean_value", "double")])


FEEDBACK_NAMES = ["user_rating", "thumbs_up", "relevance", "correctness"]


def model_release_report(records: DataFrame, assessments: DataFrame) -> DataFrame:
    """Failures, run time and feedback of each (model, release) that the records' tags name.

    A missing tag is a null of its own.  ``judged`` counts records with feedback; the means
    are over the feedback itself.
    """
    keys = ["model", "release"]
    tagged = records.select("trace_id", "status", "execution_time_ms", *[tag(k).alias(k) for k in keys])
    runs = exact_percentiles(
        tagged, keys, "execution_time_ms", [0.5, 0.95], ["run_ms_p50", "run_ms_p95"],
        extra_aggs=[F.count(F.lit(1)).alias("records"), F.count_if(F.col("status") == "ERROR").alias("failed")])
    judged = (distinct_assessments(assessments).join(tagged.select("trace_id", *keys), "trace_id")
              .groupBy(*keys).agg(F.countDistinct("trace_id").alias("judged"), *[
                  F.avg(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in FEEDBACK_NAMES]))
    return join_null_safe(runs, judged, keys, "left").select(
        *keys, "records", "failed", "run_ms_p50", "run_ms_p95",
        F.coalesce("judged", F.lit(0).cast("long")).alias("judged"), *FEEDBACK_NAMES)


def accepted_answers(expectations: DataFrame) -> DataFrame:
    """Distinct (trace_id, answer) of the responses that reviewers accept."""
    return expectations.select("trace_id", F.explode("accepted_responses").alias("answer")).where(
        F.col("answer").isNotNull()).distinct()


def evaluation_dataset(records: DataFrame, assessments: DataFrame, expectations: DataFrame,
                       below: float = LOW_RATING) -> DataFrame:
    """Test cases of each experiment: its questions that were rated badly or have a known answer.

    Records with the same question in an experiment make one case, with the lowest user rating
    of any of them and all answers that are accepted for one.
    """
    case = ["experiment_id", "question"]
    ratings = assessments.where(F.col("name") == "user_rating").groupBy("trace_id").agg(
        F.min("value").alias("lowest_rating"))
    answers = accepted_answers(expectations)
    questions = typed_records(records).select("trace_id", "experiment_id", F.col("request_text").alias("question"))
    taken = questions.where(F.col("question").isNotNull()).join(ratings, "trace_id", "left").join(
        answers.select("trace_id").distinct().withColumn("answered", F.lit(True)), "trace_id", "left").where(
        (F.col("lowest_rating") < below) | F.col("answered"))
    known = taken.join(answers, "trace_id").groupBy(*case).agg(F.array_sort(F.collect_set("answer")).alias("answers"))
    return taken.groupBy(*case).agg(
        F.count("*").alias("records"), F.min("lowest_rating").alias("lowest_rating")).join(known, case, "left").select(
        *case, "records", "lowest_rating", F.coalesce("answers", F.array().cast("array<string>")).alias("answers"))


def word_overlap(predictions: pd.Series, targets: pd.Series) -> pd.Series:
    """Share of distinct words that two texts have in common, from 0 to 1; case doesn't count."""
    def overlap(prediction: str, target: str) -> float:
        p, t = (set(filter(None, text.lower().split(" "))) for text in (prediction, target))
        return 2 * len(p & t) / (len(p) + len(t)) if p or t else 0.0

    return pd.Series(map(overlap, predictions, targets), index=predictions.index, dtype="float64")


def score_responses(records: DataFrame, expectations: DataFrame, fn: Callable[[pd.Series, pd.Series], pd.Series],
                    name: str) -> DataFrame:
    """Score recorded responses against the accepted ones and report the mean as a metric.

    ``fn`` takes two pandas Series, predictions and targets, and returns their scores.  A record
    counts with its best score over all targets.  Those without a response or a target don't count.
    """
    scorer = pandas_udf(lambda p, t: fn(p, t).astype("float64"), "double")
    pairs = typed_records(records).where(F.col("response_text").isNotNull()).select("trace_id", "response_text").join(
        accepted_answers(expectations), "trace_id")
    best = pairs.select("trace_id", scorer("response_text", "answer").alias("score")).groupBy("trace_id").agg(
        F.max("score").alias("score"))
    return best.agg(F.lit(name).alias("metric"), F.avg("score").alias("mean"), F.count("score").alias("scored"))


def score(df: DataFrame, fn: Callable[[pd.Series, pd.Series], pd.Series], prediction: str,
          target: str, name: str) -> DataFrame:
    """Apply a user scorer to (prediction, target) columns in Arrow batches and report its mean.

    ``fn`` takes two pandas Series and returns a Series of numeric scores.
    """
    scorer = pandas_udf(lambda p, t: fn(p, t).astype("float64"), "double")
    scored = df.select(scorer(F.col(prediction), F.col(target)).alias("s"))
    return scored.agg(F.lit(name).alias("metric"), F.avg("s").alias("mean"), F.count("s").alias("scored"))
