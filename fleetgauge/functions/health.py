"""The health score and the bands that classify nodes.

Scores are computed from the columns ``record_count``, ``vram_exceed_count``, ``kv_eviction_count``
and ``avg_ttft_ms``, the last of which must already be rounded to two decimal places.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge import policy

# SQL predicates on a history row. A null metric matches none of them.
OVERLOADED = f"peak_vram_usage > {policy.VRAM_OVERLOAD}"
EVICTING = "kv_evictions_in_batch > 0"
IDLE = f"avg_vram_usage < {policy.VRAM_IDLE}"

HEALTH_BANDS = ("Normal", "Warning", "Critical")

# Penalty per cause in thousandths of a point, multiplied by record_count. The values are
# integers, so ties between causes and rounding ties are resolved exactly.
_PENALTY_SQL_BY_CAUSE = {
    "vram": f"1000D * {policy.OVERLOAD_POINTS} * vram_exceed_count",
    "evictions": f"1000D * {policy.EVICTION_POINTS} * kv_eviction_count",
    "latency": (
        f"record_count * greatest(0D, rint(1000D * (avg_ttft_ms - {policy.TTFT_ALLOWANCE_MS})"
        f" / {policy.TTFT_MS_PER_POINT}))"
    ),
}
PENALTY_CAUSES = tuple(_PENALTY_SQL_BY_CAUSE)


def points(*causes: str) -> Column:
    """Sum the penalty points for the given causes, without rounding or capping."""
    penalty_sql = " + ".join(_PENALTY_SQL_BY_CAUSE[cause] for cause in causes)
    return F.expr(f"({penalty_sql}) / (1000D * record_count)")


def health_score() -> Column:
    """Compute the health score from 0 (healthy) to 100, rounded to one decimal place."""
    return F.round(F.least(points(*PENALTY_CAUSES), F.lit(policy.MAX_HEALTH_SCORE)), 1)


def health_level(score: str) -> Column:
    """Return the index of a score's band in ``HEALTH_BANDS``, or null for a null score."""
    return F.expr(
        f"int({score} > {policy.HEALTH_WARNING}) + int({score} > {policy.HEALTH_CRITICAL})"
    )


def health_band(score: str) -> Column:
    """Return the name of a score's band."""
    return F.lit(list(HEALTH_BANDS))[health_level(score)]


def vram_severity(usage_pct: str) -> Column:
    """Classify VRAM usage by its rounded display value, so 94.96 is critical."""
    rounded_pct = F.round(usage_pct, 1)
    return (
        F.when(rounded_pct >= policy.VRAM_CRITICAL, "CRITICAL")
        .when(rounded_pct >= policy.VRAM_HIGH, "HIGH")
        .otherwise("Normal")
    )


def cache_band(hit_rate: str) -> Column:
    """Classify the cache hit rate as good, fair or poor. A null rate counts as poor."""
    rate = F.col(hit_rate)
    return (
        F.when(rate > policy.KV_HIT_GOOD, "good")
        .when(rate > policy.KV_HIT_FAIR, "fair")
        .otherwise("poor")
    )
