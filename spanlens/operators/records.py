"""Recorded model-call traces: typed records, search, tag conditions and step timings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlens.functions.frames import conform

RECORD_SCHEMA = [("trace_id", "string"), ("experiment_id", "string"), ("status", "string"),
                 ("start_time", "timestamp"), ("execution_time_ms", "bigint"),
                 ("environment", "string"), ("model", "string"), ("request_valid", "boolean"),
                 ("request_text", "string"), ("response_text", "string"), ("span_count", "int")]


def tag(key: str) -> Column:
    """Value of one tag (null when the map or key is missing)."""
    return F.try_element_at(F.col("tags"), F.lit(key))


def is_json_object(text: Column) -> Column:
    """True when the text parses as a JSON object (not an array, scalar or broken text)."""
    return F.coalesce(F.json_object_keys(text).isNotNull(), F.lit(False))


def size_or_null(c: str) -> Column:
    return F.when(F.col(c).isNotNull(), F.size(c))


def typed_records(records: DataFrame) -> DataFrame:
    """One typed row per record with the request and response payloads read.

    request_text is ``messages[0].content`` of a request that is a JSON object,
    response_text ``choices[0].message.content`` of the response.
    """
    req_ok = is_json_object(F.col("request"))
    resp_ok = is_json_object(F.col("response"))
    out = records.select(
        "trace_id", "experiment_id", "status",
        F.timestamp_millis("timestamp_ms").alias("start_time"), "execution_time_ms",
        tag("environment").alias("environment"), tag("model").alias("model"),
        req_ok.alias("request_valid"),
        F.when(req_ok, F.get_json_object("request", "$.messages[0].content")).alias("request_text"),
        F.when(resp_ok, F.get_json_object("response", "$.choices[0].message.content")).alias("response_text"),
        size_or_null("spans").alias("span_count"))
    return conform(out, RECORD_SCHEMA)


SEARCH_SCHEMA = [("trace_id", "string"), ("status", "string"), ("start_time", "timestamp"),
                 ("execution_time_ms", "bigint"), ("tags", "map<string,string>"),
                 ("request_preview", "string"), ("response_preview", "string"),
                 ("span_count", "int")]

# Characters kept in a payload preview.
PREVIEW_CHARS = 200


def preview(c: Column, chars: int = PREVIEW_CHARS) -> Column:
    """First ``chars`` characters followed by '...'; null for a null or empty value."""
    return F.when(F.coalesce(F.length(c), F.lit(0)) > 0,
                  F.concat(F.substring(c, 1, chars), F.lit("...")))


def trace_record_search(records: DataFrame, experiment_ids, max_results: int = 5,
                        order: str = "desc") -> DataFrame:
    """Records of the chosen experiments by timestamp (ties by trace_id), first k, summarised.

    ``experiment_ids`` is a list of ids or a one-column DataFrame of them (semi join).
    """
    if isinstance(experiment_ids, DataFrame):
        kept = records.join(experiment_ids.select(F.col(experiment_ids.columns[0]).alias("experiment_id")),
                            "experiment_id", "left_semi")
    else:
        kept = records.where(F.col("experiment_id").isin(list(experiment_ids)))
    ts = F.col("timestamp_ms").desc() if order == "desc" else F.col("timestamp_ms").asc()
    top = kept.orderBy(ts, F.col("trace_id").asc()).limit(max_results)
    return conform(top.select(
        "trace_id", "status", F.timestamp_millis("timestamp_ms").alias("start_time"),
        "execution_time_ms", "tags", preview(F.col("request")).alias("request_preview"),
        preview(F.col("response")).alias("response_preview"), size_or_null("spans").alias("span_count")),
        SEARCH_SCHEMA)


def most_frequent_experiments(records: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` experiment ids with most records (ties by id)."""
    return (records.groupBy("experiment_id").count()
            .orderBy(F.col("count").desc(), F.col("experiment_id").asc()).limit(k)
            .select("experiment_id"))


_OPS = {"=": lambda a, b: a == b, "!=": lambda a, b: a != b, "<": lambda a, b: a < b,
        ">": lambda a, b: a > b, "<=": lambda a, b: a <= b, ">=": lambda a, b: a >= b}
# Record attributes that conditions may compare.
RECORD_ATTRIBUTES = ["status", "timestamp_ms", "execution_time_ms"]


def condition(field: str, op: str, value) -> Column:
    """One comparison: an attribute name or ``tags.<key>``; missing or null fails.

    Tags and ``status`` compare as text, whatever the value looks like.
    """
    if op not in _OPS:
        raise ValueError(f"unknown comparison {op!r}")
    if field.startswith("tags."):
        left, value = tag(field[len("tags."):]), str(value)
    elif field in RECORD_ATTRIBUTES:
        left, value = F.col(field), str(value) if field == "status" else value
    else:
        raise ValueError(f"unknown field {field!r}")
    return F.coalesce(_OPS[op](left, F.lit(value)), F.lit(False))


def trace_records_by_tag(records: DataFrame, conditions: Sequence[tuple[str, str, object]]) -> DataFrame:
    """Records meeting every (field, op, value) condition."""
    cond = F.lit(True)
    for field, op, value in conditions:
        cond = cond & condition(field, op, value)
    return records.where(cond).select("trace_id", "experiment_id", "status", "timestamp_ms",
                                      "execution_time_ms", "tags")


# Steps shown per record in the span preview.
PREVIEW_STEPS = 3


def trace_record_span_preview(records: DataFrame, steps: int = PREVIEW_STEPS) -> DataFrame:
    """The first ``steps`` steps of each record with 1-based position, name and type."""
    out = (records.select("trace_id", F.posexplode(F.slice("spans", 1, steps)).alias("p", "s"))
           .select("trace_id", (F.col("p") + 1).alias("pos"), F.col("s.name").alias("name"),
                   F.col("s.span_type").alias("span_type")))
    return conform(out, [("trace_id", "string"), ("pos", "int"), ("name", "string"), ("span_type", "string")])


def record_span_durations(records: DataFrame) -> DataFrame:
    """Every step with its duration in ms from start and end nanoseconds."""
    out = (records.select("trace_id", F.posexplode("spans").alias("p", "s"))
           .select("trace_id", (F.col("p") + 1).alias("pos"), F.col("s.name").alias("name"),
                   F.col("s.span_type").alias("span_type"),
                   ((F.col("s.end_time_ns") - F.col("s.start_time_ns")).cast("double") / F.lit(1_000_000.0))
                   .alias("duration_ms")))
    return conform(out, [("trace_id", "string"), ("pos", "int"), ("name", "string"),
                         ("span_type", "string"), ("duration_ms", "double")])
