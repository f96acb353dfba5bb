"""Span-link edges, trace assembly and graph reach against brute-force Python."""

import itertools
import random
from collections import deque
from datetime import datetime, timedelta, timezone

from spanlens.operators.reach import downstream_reach, multi_source_reach, upstream_impact
from spanlens.operators.spans import assemble_traces, derive_service_edges, merge_late_spans
from spanlens.sources.tables import SCHEMAS

T0 = datetime(2026, 12, 1, tzinfo=timezone.utc)


def _spans(seed=3, n=400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        trace = f"t{rng.randrange(30)}"
        span = f"s{rng.randrange(12)}"
        parent = rng.choice([None, f"s{rng.randrange(12)}", span])
        svc = rng.choice(["a", "b", "c", None, "a "])
        dur = rng.choice([None, -1.0, 1.0, 2.5, 3.0])
        start = T0 + timedelta(seconds=rng.randrange(600))
        row = (trace, span, parent, svc, "GET /x", start, dur, rng.choice([True, False, None]), 200,
               start + timedelta(seconds=rng.randrange(3)), rng.choice([None, "{}", '{"k":1}']))
        rows.append(row)
        if rng.random() < 0.2:
            rows.append(row)
    return rows


def test_edges_match_pairs(spark):
    rows = _spans()
    df = spark.createDataFrame(rows, SCHEMAS["spans"])
    distinct = list(dict.fromkeys(rows))
    want = {}
    for p, c in itertools.permutations(range(len(distinct)), 2):
        pr, cr = distinct[p], distinct[c]
        if pr[0] == cr[0] and cr[2] is not None and cr[2] == pr[1] and pr[3] is not None and cr[3] is not None:
            want[(pr[3], cr[3])] = want.get((pr[3], cr[3]), 0) + 1
    got = {(r.source_service, r.target_service): r.call_count for r in derive_service_edges(df).collect()}
    assert got == want


def test_assemble_and_merge(spark):
    rows = _spans()
    df = spark.createDataFrame(rows, SCHEMAS["spans"])
    got = {r.trace_id: r for r in assemble_traces(df).collect()}
    distinct = list(dict.fromkeys(rows))
    for tid in {r[0] for r in rows}:
        mine = [r for r in distinct if r[0] == tid]
        g = got[tid]
        assert g.span_count == len(mine)
        assert g.trace_start == min(r[5] for r in mine).replace(tzinfo=None) or g.trace_start == min(r[5] for r in mine)
        assert g.services_involved == sorted({r[3] for r in mine if r[3] is not None})
        durs = [r[6] for r in mine if r[6] is not None]
        assert (g.total_trace_duration_ms is None and not durs) or abs(g.total_trace_duration_ms - sum(durs)) < 1e-9
        key = lambda d: tuple((v is not None, v if v is not None else 0) for v in d)
        assert [tuple(d) for d in g.span_details] == sorted([(r[3], r[6], r[7]) for r in mine], key=key)
    traces = assemble_traces(df.where("ingested_at <= timestamp'2026-12-01 00:05:00'"))
    cutoff = "2026-12-01T00:05:00Z"
    merged = merge_late_spans(traces, df, cutoff)
    full = {r.trace_id: r for r in assemble_traces(df).collect()}
    once = {r.trace_id: r for r in merged.collect()}
    assert once == full
    twice = {r.trace_id: r for r in merge_late_spans(merged, df, cutoff).collect()}
    assert twice == once


def _bfs(edges, start, reverse=False):
    adj = {}
    for a, b in edges:
        if a is None or b is None:
            continue
        if reverse:
            a, b = b, a
        adj.setdefault(a, set()).add(b)
    dist, q = {}, deque([(start, 0)])
    while q:
        node, d = q.popleft()
        for nxt in adj.get(node, ()):
            if nxt not in dist:
                dist[nxt] = d + 1
                q.append((nxt, d + 1))
    return dist


def test_reach_matches_bfs(spark):
    rng = random.Random(5)
    names = [f"n{i}" for i in range(15)] + [None]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(40)] + [("n0", "n0"), ("n1", "n2"), ("n1", "n2")]
    df = spark.createDataFrame([(a, b, 1) for a, b in edges],
                               "source_service string, target_service string, call_count bigint")
    for start in ["n0", "n1", "n7", "zz"]:
        down = {r.service_name: r.hops for r in downstream_reach(df, start).collect()}
        up = {r.service_name: r.hops for r in upstream_impact(df, start).collect()}
        assert down == _bfs(edges, start)
        assert up == _bfs(edges, start, reverse=True)
    src = spark.createDataFrame([("n1",), ("n2",)], "origin string")
    multi = multi_source_reach(df, src).collect()
    for steps in (None, 1, 3, 6):
        by_joins = multi_source_reach(df, src, max_steps=steps, shared_edges=0).collect()
        assert sorted(by_joins) == sorted(multi_source_reach(df, src, max_steps=steps).collect())
    assert {(r.origin, r.service_name): r.hops for r in multi} == {
        (o, k): v for o in ("n1", "n2") for k, v in _bfs(edges, o).items()}
