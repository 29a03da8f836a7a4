"""Statistical models of the fleet: behaviour clustering, latency regression and anomalies."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import exact
from fleetgauge.functions.text import non_empty
from fleetgauge.operators.readings import filter_named_nodes, deduplicate_by_file
from fleetgauge.plans.linear import fit_least_squares, with_mahalanobis
from fleetgauge.plans.scratch import materialize

MIN_ROWS_PER_MODEL = 100

BEHAVIOR_FEATURES = [
    "avg_vram_usage",
    "avg_throughput",
    "avg_ttft_ms",
    "avg_kv_hit_rate",
]
BEHAVIOR_GROUPS = 4

ANOMALY_METRICS = [
    "vram_usage_percent",
    "kv_cache_hit_rate",
    "request_queue_len",
    "ttft_ms",
    "throughput_tokens_s",
]
ANOMALY_THRESHOLD = 25

# Larger feature values would overflow the variance and break scaling for every node.
_MAX_MAGNITUDE = 1e100

_MODEL_KEY = ["gpu_model"]
_LOAD_PREDICTORS = {
    "vram_coef": "vram_usage_percent",
    "queue_coef": "request_queue_len",
    "eviction_coef": "kv_cache_evictions",
}


def cluster_node_behavior(
    history: DataFrame, num_clusters: int = BEHAVIOR_GROUPS, seed: int = 0
) -> DataFrame:
    """Cluster nodes with k-means on their standardised feature means."""
    means = [
        exact.decimal_mean(feature).alias(feature) for feature in BEHAVIOR_FEATURES
    ]
    has_all_features = " AND ".join(
        f"{feature} IS NOT NULL" for feature in BEHAVIOR_FEATURES
    )
    nodes = (
        filter_named_nodes(history)
        .groupBy("instance_id")
        .agg(*means)
        .filter(has_all_features)
    )
    clamped_features = [
        F.expr(f"greatest(least({name}, {_MAX_MAGNITUDE}), -{_MAX_MAGNITUDE})")
        for name in BEHAVIOR_FEATURES
    ]
    vectors = materialize(
        nodes.withColumn("raw", array_to_vector(F.array(*clamped_features)))
    )
    if vectors.isEmpty():
        return vectors.select(*nodes.columns, F.lit(0).alias("cluster"))
    scaler = StandardScaler(withMean=True, inputCol="raw", outputCol="features")
    scaled = scaler.fit(vectors).transform(vectors)
    # The default solver fails when there are fewer distinct feature vectors than clusters.
    model = KMeans(
        k=num_clusters, seed=seed, tol=0.01, solver="row", predictionCol="cluster"
    ).fit(scaled)
    return model.transform(scaled).select(*nodes.columns, "cluster")


def fit_ttft_load_model(telemetry: DataFrame) -> DataFrame:
    """Fit a linear regression of TTFT on VRAM usage, queue length and evictions per GPU model."""
    valid_rows = telemetry.filter(non_empty("gpu_model")).filter(
        """ttft_ms > 0 AND vram_usage_percent BETWEEN 0 AND 100
           AND request_queue_len >= 0 AND kv_cache_evictions >= 0"""
    )
    readings = deduplicate_by_file(
        valid_rows, "gpu_model", "ttft_ms", *_LOAD_PREDICTORS.values()
    )
    coefficient_exprs = [
        f"slopes[{index}] AS {name}" for index, name in enumerate(_LOAD_PREDICTORS)
    ]
    return (
        fit_least_squares(
            readings, _MODEL_KEY, list(_LOAD_PREDICTORS.values()), "ttft_ms"
        )
        .filter(F.col("row_count") >= MIN_ROWS_PER_MODEL)
        .selectExpr(
            "gpu_model", "row_count", "intercept", *coefficient_exprs, "rmse", "r2"
        )
    )


def detect_anomalies(
    telemetry: DataFrame, min_score: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return readings whose Mahalanobis score within their GPU model exceeds ``min_score``."""
    complete_rows = telemetry.filter(non_empty("gpu_model")).dropna(
        subset=ANOMALY_METRICS
    )
    readings = deduplicate_by_file(complete_rows, "gpu_model", *ANOMALY_METRICS)
    scored = with_mahalanobis(
        complete_rows, readings, _MODEL_KEY, ANOMALY_METRICS, MIN_ROWS_PER_MODEL
    )
    # Duplicates get the same score, so deduplicate after filtering, when few rows remain.
    anomalies = scored.filter(F.col("score") > min_score)
    return deduplicate_by_file(anomalies, "instance_id", "gpu_model", "score")
