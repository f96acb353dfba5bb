"""Health classification rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEALTH_STATES = ["healthy", "warning", "critical"]

# Error-rate limits of the error-rate rule: above 5 % critical, above 1 % warning.
ERROR_RATE_CRITICAL = 0.05
ERROR_RATE_WARNING = 0.01


def latency_traffic_status(p50: Column, base_p50: Column, count: Column, base_count: Column) -> Column:
    """'critical' if the median rose, else 'warning' if traffic rose, else 'healthy'.

    Both comparisons are strict; a missing baseline or a null side fails its test.  Over
    one range length, comparing requests per second is comparing span counts, which
    avoids a float division.
    """
    return (F.when(F.coalesce(p50 > base_p50, F.lit(False)), F.lit("critical"))
            .when(F.coalesce(count > base_count, F.lit(False)), F.lit("warning"))
            .otherwise(F.lit("healthy")))


def error_rate_status(rate: Column, critical: float = ERROR_RATE_CRITICAL,
                      warning: float = ERROR_RATE_WARNING) -> Column:
    """'critical' above ``critical``, 'warning' above ``warning``, else (also null) 'healthy'."""
    return (F.when(F.coalesce(rate > F.lit(critical), F.lit(False)), F.lit("critical"))
            .when(F.coalesce(rate > F.lit(warning), F.lit(False)), F.lit("warning"))
            .otherwise(F.lit("healthy")))
