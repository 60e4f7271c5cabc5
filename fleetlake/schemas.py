"""Schemas of the stored tables, as DDL strings."""

REQUESTS = "batch_id string, received_at timestamp, body string"

RECEIPTS = "batch_id string, status string, key string, count bigint"

RAW = "device_id string, ts timestamp, value double, dt date"

REJECTED_REQUESTS = (
    f"{REQUESTS}, faults array<struct<pos: int, field: string, error: string>>"
)

# Readings with lineage columns: the source request's ID and the reading's position in that request.
RAW_WITH_LINEAGE = f"batch_id string, pos int, {RAW}"

OBJECTS = "object_key string, written_at timestamp, content string"

BAD_LINES = "object_key string, line_no bigint, dt date, line string"

SUMMARY = (
    "device_id string, dt date, count bigint, avg_val double, min_val double, max_val double, "
    "processed_at timestamp"
)

CLIENT_RECORDS = "record_id bigint, device_id string, ts string, value double, location string, status string"

LAUNCHES = "run_id bigint, started_at timestamp, process_date string, env string"

DAY_REPORTS = (
    "process_date date, status string, reason string, affected_rows bigint, input_bytes bigint, "
    "job_id string, labels map<string, string>, processed_at timestamp"
)
