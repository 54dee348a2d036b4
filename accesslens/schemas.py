"""Input table schemas, declared explicitly to avoid schema inference."""

LOG_LINES = "line_id BIGINT, file_name STRING, line STRING"

RAW_RECORDS = (
    "msg_offset BIGINT, topic STRING, partition_no INT, msg_time TIMESTAMP, "
    "msg_key BINARY, msg_value BINARY"
)

REQUEST_ARCHIVE = (
    "request_id BIGINT, host STRING, ident STRING, user_id STRING, time_raw STRING, "
    "method STRING, resource STRING, protocol STRING, status INT, bytes BIGINT, is_valid BOOLEAN"
)

RESULT_RECORDS = (
    "seq BIGINT, topic STRING, metric STRING, sent_at TIMESTAMP, payload STRING"
)

STORED_DOCUMENTS = (
    "document_id BIGINT, unique_key STRING, topic STRING, metric STRING, key_val STRING"
)

METRIC_UPDATES = (
    "seq BIGINT, topic STRING, metric STRING, metric_key STRING, total BIGINT"
)

TABLES = {
    "log_lines": LOG_LINES,
    "raw_records": RAW_RECORDS,
    "request_archive": REQUEST_ARCHIVE,
    "result_records": RESULT_RECORDS,
    "stored_documents": STORED_DOCUMENTS,
    "metric_updates": METRIC_UPDATES,
}
