WITH history AS (
    FROM perf_history
    UNION ALL BY NAME
    FROM ($batch_metrics) WHERE instance_id IS NOT NULL
)
$_summary_of_history
