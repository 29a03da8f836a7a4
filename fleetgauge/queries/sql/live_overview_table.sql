SELECT $_overview_columns
FROM ($latest_metrics_feed)
