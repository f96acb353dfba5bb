"""Failure origins against a walk over every span, and clusters against a plain search."""

import random
from collections import defaultdict
from datetime import datetime, timezone

from spanlens.operators.clusters import service_clusters
from spanlens.operators.failures import failure_origins
from spanlens.sources.tables import SCHEMAS

T0 = datetime(2026, 12, 1, tzinfo=timezone.utc)


def _spans():
    rng = random.Random(21)
    rows = []
    for trace in range(30):
        for i in range(rng.randrange(1, 14)):
            parent = None if i == 0 else rng.choice([f"s{rng.randrange(i)}", f"s{i - 1}", "gone", f"s{i}"])
            # Ids repeat now and then, with another service or another parent.
            rows.append((f"t{trace}", f"s{max(0, i - (rng.random() < 0.1))}", parent, rng.choice(["a", "b", None]),
                         rng.choice(["GET /x", "GET /y"]), T0, float(i), rng.choice([True, True, True, False, None]),
                         500, T0, None))
    rows.append(("loop", "p", "q", "a", "GET /x", T0, 1.0, True, 500, T0, None))
    rows.append(("loop", "q", "p", "a", "GET /x", T0, 1.0, True, 500, T0, None))
    rows.append(("loop", "r", "q", "loop-leaf", "GET /x", T0, 1.0, True, 500, T0, None))
    return rows + rows[:20]


def _expected():
    failed = [r for r in set(_spans()) if r[7]]
    below = {r: [c for c in failed if c[0] == r[0] and c[2] == r[1]] for r in failed}
    found = defaultdict(lambda: [0, set(), set(), 0])
    surfaced = set()
    for row in failed:
        seen, todo = set(), list(below[row])
        while todo:
            child = todo.pop()
            if child not in seen:
                seen.add(child)
                todo += below[child]
        for origin in seen:
            if not below[origin]:
                found[origin[3], origin[4]][2].add(row)
                if row[2] is None:
                    surfaced.add(origin)
    for row in failed:
        if not below[row]:
            group = found[row[3], row[4]]
            group[0] += 1
            group[1].add(row[0])
            group[3] += row in surfaced or row[2] is None
    return {key: (n, len(traces), len(callers), top) for key, (n, traces, callers, top) in found.items()}


def test_failure_origins(spark):
    got = failure_origins(spark.createDataFrame(_spans(), SCHEMAS["spans"])).collect()
    expected = _expected()
    assert expected["loop-leaf", "GET /x"] == (1, 1, 2, 0)
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == expected and len(got) == len(expected)
    assert failure_origins(spark.createDataFrame([], SCHEMAS["spans"])).count() == 0


def test_service_clusters(spark):
    rng = random.Random(5)
    names = [f"s{i:02d}" for i in range(40)] + ["Ä", "s01 "]
    rows = [(rng.choice(names), rng.choice(names), rng.choice([None, 0, 1, 2, 5, 40])) for _ in range(45)]
    rows += [(f"chain{i:02d}", f"chain{i + 1:02d}", 9) for i in range(30)] + [(None, "s01", 7), ("alone", "alone", 99)]
    weights = defaultdict(int)
    for a, b, n in rows:
        if a and b and a != b:
            weights[frozenset((a, b))] += n or 0
    everyone = {x for a, b, _ in rows for x in (a, b) if x}
    expected, level = {}, 1
    while any(w >= level for w in weights.values()):
        for name in everyone:
            group, todo = {name}, [name]
            while todo:
                at = todo.pop()
                new = {x for link, w in weights.items() if w >= level and at in link for x in link} - group
                group |= new
                todo += new
            expected[level, name] = (min(group, key=str.encode), len(group))
        level *= 2
    edges = spark.createDataFrame(rows, "source_service string, target_service string, call_count long")
    got = service_clusters(edges).collect()
    assert len(got) == len(expected) and {(r[0], r[1]): (r[2], r[3]) for r in got} == expected
    assert service_clusters(edges.where("call_count = 0")).count() == 0
