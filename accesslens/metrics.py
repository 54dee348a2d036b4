"""The six metrics that a monitor tracks, with their message tags and topic names."""

# Metric tags, as they appear in messages and in the store.
ALL_STATUSES = "ResCodesAll"
CLIENT_ERRORS = "ResCodes4xx"
SERVER_ERRORS = "ResCodes5xx"
HOSTS = "IpAddress"
RESOURCES = "Resources"
FAILING_RESOURCES = "ResourcesErrors"

# Reports list every key of a status metric, and the TOP_K highest of a ranked metric.
STATUS_METRICS = (ALL_STATUSES, CLIENT_ERRORS, SERVER_ERRORS)
RANKED_METRICS = (HOSTS, RESOURCES, FAILING_RESOURCES)
ALL_METRICS = STATUS_METRICS + RANKED_METRICS
TOP_K = 10

# Default topics for log lines and metric messages.
RAW_TOPIC = "rawLogs"
RESULT_TOPIC = "analyzedData"

# Default batch interval of the analyser.
BATCH_MILLIS = 300
