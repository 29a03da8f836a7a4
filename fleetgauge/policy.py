"""Operational thresholds and defaults shared by all jobs and dashboards."""

# Ingest cadence: one history row per node and batch, and one summary per minute of batches.
BATCH_SECONDS = 5
BATCHES_PER_MINUTE = 60 // BATCH_SECONDS
BATCHES_PER_REFRESH = 12
FILES_PER_TRIGGER = 100

# Dashboard polling interval, in seconds.
POLL_SECONDS = 30

# Maximum length of a node name, GPU model or timestamp string in the history table, in characters.
MAX_TEXT_LENGTH = 50

# GPU memory usage thresholds, in percent.
VRAM_IDLE = 30
VRAM_HIGH = 80
VRAM_OVERLOAD = 90
VRAM_CRITICAL = 95

# Health score (higher is worse): penalty weights, maximum score and severity thresholds.
OVERLOAD_POINTS = 60
EVICTION_POINTS = 30
TTFT_ALLOWANCE_MS = 200
TTFT_MS_PER_POINT = 10
MAX_HEALTH_SCORE = 100
HEALTH_WARNING = 20
HEALTH_CRITICAL = 50

# KV cache hit rates above which the cache is rated fair or good.
KV_HIT_FAIR = 0.6
KV_HIT_GOOD = 0.8

# Seconds after which a reading is late, a reporting gap is an outage, and a node is silent.
LATE_SECONDS = 60
OUTAGE_SECONDS = 30
SILENCE_SECONDS = 60

# Node names: the standard fleet prefix, and placeholders for a missing name.
FLEET_PREFIX = "vLLM-Node-"
UNNAMED_NODE = "vLLM-Node-Unknown"
UNNAMED_LABEL = "Unknown"
