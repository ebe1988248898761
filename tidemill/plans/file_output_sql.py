"""DuckDB statements of what reading text output back returns, used to check the sinks."""

from __future__ import annotations

FILE_SINK_ROWS_SQL = """
SELECT unnest(string_split(value, chr(10))) AS line FROM event_lines"""

FILE_SINK_TIME_BUCKETS_SQL = """
SELECT strftime(arrived_at, '%Y-%m-%d %H') AS bucket,
       unnest(string_split(value, chr(10))) AS line
FROM event_lines"""

EVENTS_HOURLY_FILE_SINK_SQL = """
SELECT strftime(ts, '%Y-%m-%d %H') AS bucket, CAST(event_id AS VARCHAR) AS line FROM events"""

LINE_STREAM_INGEST_SQL = "SELECT seq, value FROM event_lines"
