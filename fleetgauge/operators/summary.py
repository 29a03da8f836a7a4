"""Aggregate history rows into one behaviour summary per node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge import policy
from fleetgauge.functions import exact, health
from fleetgauge.plans.totals import Totals
from fleetgauge.sources.schemas import SUMMARY

# History columns summarized by an unweighted mean, mapped to their decimal places.
_MEANS = {
    "avg_throughput": 2,
    "avg_vram_usage": 2,
    "avg_kv_hit_rate": 3,
    "avg_ttft_ms": 2,
    "avg_pipeline_latency": 2,
    "avg_gpu_util": 2,
}

HEALTH_TOTALS = Totals(
    counts={
        "record_count": "true",
        "vram_exceed_count": health.OVERLOADED,
        "kv_eviction_count": health.EVICTING,
    },
    decimals={"avg_ttft_ms_total": "avg_ttft_ms"},
)
NODE_TOTALS = Totals(
    counts={**HEALTH_TOTALS.counts, "idle_count": health.IDLE},
    sums={
        "total_kv_evictions": "kv_evictions_in_batch",
        "total_requests_completed": "requests_completed",
    },
    decimals={f"{column}_total": column for column in _MEANS},
    lowest={"data_start": "last_update_time"},
    highest={
        "gpu_model": "gpu_model",
        "peak_vram_usage": "peak_vram_usage",
        "max_ttft_ms": "avg_ttft_ms",
        "data_end": "last_update_time",
    },
)

# The summary schema plus the aggregation state needed to merge in more history.
MERGEABLE_SUMMARY = (
    SUMMARY
    | {"idle_count": "bigint"}
    | dict.fromkeys(NODE_TOTALS.decimals, exact.TOTAL_TYPE)
)
STORED_TOTALS = {
    name: MERGEABLE_SUMMARY[name] for name in ["instance_id", *NODE_TOTALS.columns]
}


def summarize_nodes(
    history: DataFrame, batches_per_minute: int = policy.BATCHES_PER_MINUTE
) -> DataFrame:
    """Aggregate each node's full history into one row in a single pass.

    Averages are unweighted means of batch means, and ``total_tokens`` sums rates, not tokens.
    See ``series.compute_time_weighted_usage`` for time-weighted metrics.
    """
    totals = NODE_TOTALS.of(history, "instance_id")
    return with_summary(totals, batches_per_minute).selectExpr(*SUMMARY)


def with_summary(
    totals: DataFrame, batches_per_minute: int = policy.BATCHES_PER_MINUTE
) -> DataFrame:
    """Add the summary columns to ``NODE_TOTALS`` rows, keeping them mergeable."""
    columns = {
        **{
            name: exact.mean_from_totals(f"{name}_total", decimals)
            for name, decimals in _MEANS.items()
        },
        "total_tokens": F.round(exact.sum_from_totals("avg_throughput_total")).try_cast(
            "bigint"
        ),
        "vram_high_duration_min": F.expr(
            f"round(vram_exceed_count / {batches_per_minute}D, 1)"
        ),
        "idle_duration_min": F.expr(f"round(idle_count / {batches_per_minute}D, 1)"),
        "peak_vram_usage": F.expr("round(peak_vram_usage, 2)"),
        "max_ttft_ms": F.expr("round(max_ttft_ms, 2)"),
    }
    return totals.withColumns(columns).withColumn("health_score", health.health_score())


def with_health(totals: DataFrame) -> DataFrame:
    """Add ``avg_ttft_ms`` and ``health_score`` to ``HEALTH_TOTALS`` rows."""
    df = totals.withColumn(
        "avg_ttft_ms", exact.mean_from_totals("avg_ttft_ms_total", 2)
    )
    return df.withColumn("health_score", health.health_score())
