"""DuckDB statements of what the message-log jobs return, used to check them.

Payload decoding is left to the Spark side (DuckDB has no lenient UTF-8 decoder), so these
statements cover the positional logic: subscription, positions in force, resume and lag.
"""

from __future__ import annotations

DISTINCT_CTE = """
msgs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM message_log
),
pos AS (
  SELECT group_id, topic, "partition",
         arg_max(next_offset, (committed_at, next_offset)) AS position
  FROM committed_offsets GROUP BY ALL
)
"""

KAFKA_SUBSCRIBE_SQL = f"""WITH {DISTINCT_CTE}
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM msgs WHERE topic IN ('plant.readings')"""

_RESUMED = """
resumed AS (
  SELECT m.* FROM msgs m
  LEFT JOIN (SELECT * FROM pos WHERE group_id = 'ingest-main') p
    ON m.topic = p.topic AND m."partition" = p."partition"
  WHERE m.topic IN ('plant.readings', 'chat.lines')
    AND (p.position IS NULL OR m."offset" >= p.position)
)
"""

KAFKA_RESUME_OFFSETS_SQL = f"""WITH {DISTINCT_CTE}, {_RESUMED}
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM resumed"""

KAFKA_COMMIT_OFFSETS_SQL = f"""WITH {DISTINCT_CTE}, {_RESUMED}
SELECT 'ingest-main' AS group_id, topic, "partition", max("offset") + 1 AS next_offset
FROM resumed GROUP BY ALL"""

KAFKA_CONSUMER_LAG_SQL = f"""WITH {DISTINCT_CTE},
ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM msgs GROUP BY ALL),
covered AS (
  SELECT g.group_id, e.topic, e."partition", e.log_end
  FROM (SELECT DISTINCT group_id, topic FROM committed_offsets) g JOIN ends e USING (topic)
)
SELECT c.group_id, c.topic, c."partition", p.position AS committed, c.log_end,
       (SELECT count(*) FROM msgs m WHERE m.topic = c.topic AND m."partition" = c."partition"
          AND (p.position IS NULL OR m."offset" >= p.position)) AS pending
FROM covered c LEFT JOIN pos p
  ON p.group_id = c.group_id AND p.topic = c.topic AND p."partition" = c."partition\""""

MESSAGE_LOG_DEDUP_SQL = f"""WITH {DISTINCT_CTE}
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM msgs"""

EVENTS_MESSAGE_LOG_RESUME_SQL = """
WITH log AS (
  SELECT event_type AS topic, CAST(user_id % 4 AS INTEGER) AS "partition",
         row_number() OVER (PARTITION BY event_type, user_id % 4 ORDER BY event_id, props) - 1
           AS "offset",
         props AS value
  FROM events WHERE event_type IN ('click', 'view')
),
pos AS (
  SELECT * FROM (VALUES ('click', 0, 100), ('click', 1, 250), ('view', 0, 50))
    t(topic, "partition", position)
)
SELECT l.topic, l."partition", l."offset", l.value
FROM log l LEFT JOIN pos p ON l.topic = p.topic AND l."partition" = p."partition"
WHERE p.position IS NULL OR l."offset" >= p.position"""

CONSUMER_LAG_HISTORY_SQL = f"""WITH {DISTINCT_CTE}
SELECT c.group_id, c.topic, c."partition", c.committed_at, c.next_offset,
       (SELECT count(*) FROM msgs m WHERE m.topic = c.topic AND m."partition" = c."partition"
          AND m."offset" >= c.next_offset AND m."timestamp" <= c.committed_at) AS pending
FROM (SELECT DISTINCT * FROM committed_offsets) c"""

MESSAGE_LOG_GAPS_SQL = f"""WITH {DISTINCT_CTE},
pairs AS (
  SELECT topic, "partition", "timestamp" AS time_before, "offset",
         lead("offset") OVER later AS next_offset, lead("timestamp") OVER later AS time_after
  FROM msgs WINDOW later AS (PARTITION BY topic, "partition" ORDER BY "offset")
)
SELECT topic, "partition", "offset" + 1 AS first_missing, next_offset - 1 AS last_missing,
       next_offset - "offset" - 1 AS missing, time_before, time_after
FROM pairs WHERE next_offset > "offset" + 1"""

AUDIT_CURRENT_STATE_SQL = f"""WITH {DISTINCT_CTE},
newest AS (
  SELECT *, row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) AS age
  FROM msgs WHERE topic = 'ops.audit' AND key IS NOT NULL
)
SELECT "partition", "offset", decode(key) AS key, "timestamp", decode(value) AS value
FROM newest WHERE age = 1 AND value IS NOT NULL"""

AUDIT_ACCOUNT_HISTORY_SQL = f"""WITH {DISTINCT_CTE},
versions AS (
  SELECT *, lead("timestamp") OVER (PARTITION BY "partition", key ORDER BY "offset") AS valid_to
  FROM msgs WHERE topic = 'ops.audit' AND key IS NOT NULL
)
SELECT "partition", "offset", decode(key) AS key, decode(value) AS value,
       "timestamp" AS valid_from, valid_to
FROM versions WHERE value IS NOT NULL"""


CONSUMER_DELAY_HOURLY_SQL = f"""WITH {DISTINCT_CTE},
delays AS (
  SELECT g.group_id, m.topic, date_trunc('hour', m."timestamp" AT TIME ZONE 'UTC') AS hour,
         (SELECT min(epoch_us(c.committed_at)) FROM committed_offsets c
          WHERE c.group_id = g.group_id AND c.topic = m.topic AND c."partition" = m."partition"
            AND c.next_offset > m."offset") - epoch_us(m."timestamp") AS delay
  FROM msgs m JOIN (SELECT DISTINCT group_id, topic FROM committed_offsets) g USING (topic)
)
SELECT group_id, topic, hour, count(*) AS messages, count(*) - count(delay) AS waiting,
       quantile_disc(delay, 0.5) / 1e6 AS median_s, quantile_disc(delay, 0.95) / 1e6 AS p95_s,
       max(delay) / 1e6 AS max_s
FROM delays GROUP BY ALL"""
