WITH history AS (FROM perf_history)
$_summary_of_history
