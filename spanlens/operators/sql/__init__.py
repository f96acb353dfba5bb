"""DuckDB statements that state, in plain SQL, what some queries return.

Each ``<query>.sql`` file beside this module computes the same rows as the query of that
name over the tables registered as views under their names.  The statements carry
``{placeholders}`` for the report parameters (see ``spanlens.plans.reports.Params``).
They serve as independent checks of the Spark plans, which compute the same results
with bounded-state percentiles, single-scan window tagging and pre-aggregated joins.
"""

from __future__ import annotations

from pathlib import Path

from spanlens.functions.timerange import range_seconds, to_instant

_HERE = Path(__file__).parent


def oracle_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def render(name: str, params=None) -> str:
    from spanlens.plans.reports import Params

    p = params or Params()
    values = {
        "as_of": to_instant(p.as_of).strftime("%Y-%m-%d %H:%M:%S+00"),
        "seconds": range_seconds(p.time_range),
        "service": p.service.replace("'", "''"),
        "log_query": p.log_query.replace("'", "''"),
        "tail_last_seen": int(p.tail_last_seen or 0),
        "tail_query": p.tail_query.replace("'", "''"),
        "score_name": p.score_name.replace("'", "''"),
        "name_pattern": p.name_pattern.replace("'", "''"),
        "statuses_sql": ", ".join("'" + x.replace("'", "''") + "'" for x in p.statuses.split("|")),
        "min_error_rate": float(p.min_error_rate),
        "min_requests": int(p.min_requests),
        "cutoff": to_instant(p.merge_cutoff).strftime("%Y-%m-%d %H:%M:%S+00"),
        "timeline_start": to_instant(p.timeline_start).strftime("%Y-%m-%d %H:%M:%S+00"),
        "timeline_end": to_instant(p.timeline_end).strftime("%Y-%m-%d %H:%M:%S+00"),
        "timeline_step": range_seconds(p.timeline_step),
        "compare_sql": ", ".join("('" + x.replace("'", "''") + "')" for x in p.compare.split("|")),
    }
    return (_HERE / f"{name}.sql").read_text().format(**values)


def rendered_oracles(params=None) -> dict[str, str]:
    return {name: render(name, params) for name in oracle_names()}
