"""Span-level operators: flattening assembled traces, assembling traces from flat spans,
cleaning raw span deliveries and deriving service dependency edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlens.functions.timerange import ts_lit, utc_date
from spanlens.session import stored

SPAN_COLUMNS = ["trace_id", "span_id", "parent_span_id", "service_name", "operation",
                "start_time", "duration_ms", "is_error", "status_code", "ingested_at",
                "attributes"]

ASSEMBLED_COLUMNS = ["trace_id", "trace_start", "span_details", "services_involved",
                     "total_trace_duration_ms", "span_count"]


def explode_spans(traces: DataFrame) -> DataFrame:
    """One row per element of ``span_details`` with its 1-based position.

    Traces whose ``span_details`` is null or empty give no rows (inner explode); a null
    element gives a row whose span fields are null.
    """
    return (traces.select("trace_id", "trace_start",
                          F.posexplode("span_details").alias("pos0", "s"))
            .select("trace_id", "trace_start",
                    (F.col("pos0") + 1).cast("int").alias("pos"),
                    F.col("s.service_name").alias("service_name"),
                    F.col("s.duration_ms").alias("duration_ms"),
                    F.col("s.is_error").alias("is_error")))


def span_rows(traces: DataFrame, since: datetime | None = None) -> DataFrame:
    """Span rows (trace_start, service_name, duration_ms, is_error) of assembled traces.

    ``since`` keeps traces with ``trace_start >= since``; the predicate is applied to the
    trace table before the explode, so it reaches the Parquet scan.
    """
    src = traces
    if since is not None:
        src = src.where(F.col("trace_start") >= ts_lit(since))
    else:
        src = src.where(F.col("trace_start").isNotNull())
    return (src.select("trace_start", F.explode("span_details").alias("s"))
            .select("trace_start",
                    F.col("s.service_name").alias("service_name"),
                    F.col("s.duration_ms").alias("duration_ms"),
                    F.col("s.is_error").alias("is_error")))


def row_digest(df: DataFrame) -> Column:
    """A stand-in for the wide ``attributes`` text when comparing whole span rows.

    SHA-256 of the text (with a marker for null) lets exact-duplicate removal shuffle 32
    bytes instead of several kilobytes per row.
    """
    return F.when(F.col("attributes").isNull(), F.lit("-")).otherwise(
        F.sha2(F.col("attributes"), 256))


def _identity_columns(df: DataFrame) -> list[Column]:
    cols = [F.col(c) for c in SPAN_COLUMNS if c != "attributes"]
    return cols + [row_digest(df).alias("attr_digest")]


def distinct_span_rows(spans: DataFrame) -> DataFrame:
    """Distinct span rows with the attributes text replaced by its digest."""
    return spans.select(*_identity_columns(spans)).dropDuplicates()


def span_key() -> Column:
    """A short text that two span rows share only if they are equal in all columns.

    It is half a SHA-256 of the row.  With it in their place, the columns that a result doesn't
    need stay out of the shuffles that remove repeats.
    """
    exact = {"start_time": F.unix_micros("start_time"), "ingested_at": F.unix_micros("ingested_at"),
             "duration_ms": F.col("duration_ms") + F.lit(0.0)}  # 0.0 for -0.0, which equals it
    row = F.concat_ws("\x1f", *[F.coalesce(exact.get(c, F.col(c)).cast("string"), F.lit("\x00")) for c in SPAN_COLUMNS])
    return F.base64(F.substring(F.unhex(F.sha2(row, 256)), 1, 16))


def distinct_spans(spans: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The given columns of each distinct span row, and its ``row_key``."""
    return spans.select(*columns, span_key().alias("row_key")).distinct()


def span_hash() -> Column:
    """A number that equal span rows share, and hardly any others; quick to work out."""
    return F.xxhash64(*[F.col(c) + F.lit(0.0) if c == "duration_ms" else F.col(c) for c in SPAN_COLUMNS])


# Rows that may have an equal are told to every task, by their hashes, up to this many.
SHARED_HASHES = 5_000_000


def without_repeats(rows: DataFrame, earlier: DataFrame | None = None, among: DataFrame | None = None,
                    shared_hashes: int = SHARED_HASHES) -> DataFrame:
    """Distinct ``rows``, without those that ``earlier`` holds.

    Equal rows have an equal ``row_key`` (``span_key``) and ``row_hash`` (``span_hash``).  Few rows
    of a span table have an equal.  Counts per hash find them, and only they are shuffled and
    compared by the key; all others stay where they are.  ``among`` may name a table that holds
    the hashes of all ``rows`` and is quicker to read.
    """
    hashes = (rows if among is None else among).select("row_hash")
    if earlier is not None:
        hashes = hashes.unionByName(earlier.select("row_hash"))
    shared = stored(hashes.groupBy("row_hash").agg(F.count("*").alias("n")).where("n > 1").select("row_hash"),
                    "shared-hashes")
    several, single = rows, None
    if shared.count() <= shared_hashes:
        several = rows.join(F.broadcast(shared), "row_hash", "left_semi")
        single = rows.join(F.broadcast(shared), "row_hash", "left_anti")
    several = several.dropDuplicates(["row_hash", "row_key"])
    if earlier is not None:
        several = several.join(earlier.select("row_hash", "row_key"), ["row_hash", "row_key"], "left_anti")
    return several if single is None else single.unionByName(several)


def rows_not_in(spans: DataFrame, current: DataFrame) -> DataFrame:
    """Distinct clean span rows that ``current`` doesn't hold; nulls equal nulls.

    Both have ``start_date``; only the dates that ``spans`` has are read of ``current``.  The
    attributes text is compared by its digest.
    """
    new = spans.dropDuplicates(SPAN_COLUMNS).withColumn("attr_digest", row_digest(spans))
    dates = new.select("start_date").distinct()
    old = current.join(F.broadcast(dates), "start_date", "left_semi")
    old = old.select(*[c for c in SPAN_COLUMNS if c != "attributes"], row_digest(old).alias("attr_digest"))
    same = (new["trace_id"] == old["trace_id"]) & (new["span_id"] == old["span_id"])
    for c in old.columns:
        if c not in ("trace_id", "span_id"):
            same = same & new[c].eqNullSafe(old[c])
    return new.join(old, same, "left_anti").drop("attr_digest")


def assemble_traces(spans: DataFrame) -> DataFrame:
    """Assemble flat span rows into one nested row per trace.

    Exact repeated rows count once.  ``span_details`` holds one (service_name,
    duration_ms, is_error) struct per distinct span row, sorted by those fields with
    nulls first; ``services_involved`` the distinct non-null names in code-point order;
    ``total_trace_duration_ms`` the sum of non-null durations; ``span_count`` the number
    of distinct rows.  One shuffle on trace_id: duplicates are removed inside the
    per-trace set, which is partially built before the shuffle.
    """
    ident = F.struct("service_name", "duration_ms", "is_error", span_key().alias("row_key"))
    grouped = spans.groupBy("trace_id").agg(
        F.collect_set(ident).alias("rows"),
        F.min("start_time").alias("trace_start"),
    )
    return with_assembled_rows(grouped).select(*ASSEMBLED_COLUMNS)


def with_assembled_rows(grouped: DataFrame) -> DataFrame:
    """``grouped`` with the assembled columns in place of ``rows``, an array of distinct span rows.

    Durations are added up in the order of ``span_details``, so the total is always the same.
    """
    details = F.array_sort(F.transform("rows", lambda r: F.struct(
        r["service_name"].alias("service_name"),
        r["duration_ms"].alias("duration_ms"),
        r["is_error"].alias("is_error"))))
    names = F.filter(F.transform("span_details", lambda r: r["service_name"]), lambda x: x.isNotNull())
    durations = F.filter(F.transform("span_details", lambda r: r["duration_ms"]), lambda x: x.isNotNull())
    total = F.when(F.size(durations) > 0,
                   F.aggregate(durations, F.lit(0.0), lambda acc, x: acc + x))
    return (grouped.withColumn("span_details", details).drop("rows").withColumns({
        "services_involved": F.array_sort(F.array_distinct(names)),
        "total_trace_duration_ms": total,
        "span_count": F.size("span_details").cast("long")}))


def merge_late_spans(traces: DataFrame, spans: DataFrame, cutoff) -> DataFrame:
    """The assembled table after upserting spans ingested after ``cutoff``.

    Every trace touched by a new span is re-assembled from all of its span rows and
    replaces its old row; all other rows stay as they are.  Only the touched traces'
    spans are regrouped, found by a semi join on the touched ids.
    """
    touched = (spans.where(F.col("ingested_at") > ts_lit(cutoff))
               .select("trace_id").distinct())
    rebuilt = assemble_traces(spans.join(touched, "trace_id", "left_semi"))
    kept = traces.join(touched, "trace_id", "left_anti")
    return kept.select(*ASSEMBLED_COLUMNS).unionByName(rebuilt.select(*ASSEMBLED_COLUMNS))


# Reasons a raw span row is set aside, in the order the tests are applied.
BAD_SPAN_REASONS = [
    ("empty trace_id", lambda: F.coalesce(F.col("trace_id"), F.lit("")).rlike(r"^\s*$")),
    ("empty span_id", lambda: F.coalesce(F.col("span_id"), F.lit("")).rlike(r"^\s*$")),
    ("null service_name", lambda: F.col("service_name").isNull()),
    ("null duration_ms", lambda: F.col("duration_ms").isNull()),
    ("negative duration_ms", lambda: F.col("duration_ms") < 0),
]


def bad_reason() -> Column:
    """Name of the first failed row test, or null for a good row."""
    expr = None
    for reason, test in reversed(BAD_SPAN_REASONS):
        expr = F.when(test(), F.lit(reason)) if expr is None else F.when(test(), F.lit(reason)).otherwise(expr)
    return expr


def clean_spans(spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw span deliveries into (good, quarantine).

    Good: one row per distinct good row, all eleven columns unchanged plus ``start_date``
    (UTC date of start_time).  Quarantine: one row per distinct bad row plus ``reason``.
    Both sides share one classification pass; duplicates are removed per side.
    """
    tagged = spans.select(*SPAN_COLUMNS).withColumn("reason", bad_reason())
    good = (tagged.where(F.col("reason").isNull()).drop("reason").dropDuplicates()
            .withColumn("start_date", utc_date(F.col("start_time"))))
    bad = tagged.where(F.col("reason").isNotNull()).dropDuplicates()
    return good, bad


def derive_service_edges(spans: DataFrame) -> DataFrame:
    """Caller -> callee call counts from parent-child links between spans.

    A call is a pair of distinct span rows of one trace where the child's parent_span_id
    equals the parent's span_id.  Rather than materialising every pair, each side is
    first counted per (trace_id, span id, service) and the counts are multiplied after
    the join, so a span id repeated many times in one trace costs one row per side.  A
    row that names itself as its parent would pair with itself; those are subtracted.
    """
    named = spans.where(F.col("service_name").isNotNull())

    def side(link: str, service: str, count: str) -> DataFrame:
        # Rows are dealt out as the join needs them; repeats and counts then need no other shuffle.
        rows = named.where(F.col(link).isNotNull()).select(
            "trace_id", F.col(link).alias("link"), F.col("service_name").alias(service), span_key().alias("row_key"))
        return rows.repartition("trace_id", "link").distinct().groupBy("trace_id", "link", service).agg(
            F.count(F.lit(1)).alias(count))

    children = side("parent_span_id", "target_service", "nc")
    parents = side("span_id", "source_service", "np")
    pairs = (children.join(parents, ["trace_id", "link"])
             .groupBy("source_service", "target_service")
             .agg(F.sum(F.col("nc") * F.col("np")).alias("pairs")))
    self_links = (distinct_spans(named.where(F.col("span_id") == F.col("parent_span_id")), ["service_name"])
                  .groupBy(F.col("service_name").alias("source_service"))
                  .agg(F.count(F.lit(1)).alias("selfs"))
                  .withColumn("target_service", F.col("source_service")))
    out = (pairs.join(self_links, ["source_service", "target_service"], "left")
           .select("source_service", "target_service",
                   (F.col("pairs") - F.coalesce(F.col("selfs"), F.lit(0))).cast("long").alias("call_count"))
           .where(F.col("call_count") > 0))
    return out
