"""Statistical and machine learning models trained on fleet data."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import models, predictions
from fleetgauge.sources import catalog


def node_behavior_clusters(
    spark: SparkSession, data_dir: str, groups: int = models.BEHAVIOR_GROUPS
) -> DataFrame:
    """Cluster nodes by behavior using k-means.

    Returns one row per node with its mean memory usage, throughput, latency and cache hit rate,
    and the ``cluster`` assigned after standardising those four features. Unlike the fixed health
    bands, the clusters adapt to the fleet's data.
    """
    return models.cluster_node_behavior(catalog.history(spark, data_dir), groups)


def ttft_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress time to first token (TTFT) on memory usage, queueing and evictions.

    Returns one row per GPU model with at least 100 plausible readings: the least-squares
    coefficients in milliseconds per unit, and the goodness of fit. These are null if the solution
    is not unique.
    """
    return models.fit_ttft_load_model(catalog.telemetry(spark, data_dir))


def telemetry_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings that are multivariate outliers for their GPU model.

    Returns one row per reading whose squared Mahalanobis distance over five metrics exceeds 25.
    This detects unusual combinations that per-metric thresholds miss, such as high latency on an
    idle node.
    """
    return models.detect_anomalies(catalog.telemetry(spark, data_dir))


def overload_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict critical memory usage over a horizon of one minute's worth of batches.

    Trains a logistic regression on the oldest 80 percent of the history. Returns the latest 20
    percent with the predicted ``probability`` and the observed ``label``.
    """
    examples = predictions.build_overload_examples(catalog.history(spark, data_dir))
    return predictions.predict_overload(examples)


def throughput_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each node's throughput over a 12-batch horizon.

    Each node's latest 12 values are held out and predicted from its earlier history. Returns the
    ``forecast`` and ``actual`` values for nodes with at least 36 observations.
    """
    return predictions.forecast_throughput(catalog.history(spark, data_dir))
