"""DuckDB statements of what the jobs over the shared tables return, used to check them."""

from __future__ import annotations

READINGS_CTE = """
readings AS (
  SELECT event_id AS seq, event_type AS id,
         CAST((epoch_us(ts) // 1000000 - 1704067200) // 600 + 20
              - CASE WHEN event_id % 7 = 0 THEN event_id % 13 ELSE 0 END AS INTEGER) AS ts,
         CAST(floor(value) AS INTEGER) AS value
  FROM events
),
win AS (
  SELECT *, CAST(ts AS BIGINT) - (((CAST(ts AS BIGINT) % 10) + 10) % 10) AS wstart,
         max(CAST(ts AS BIGINT)) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING
                                       AND 1 PRECEDING) AS max_before
  FROM readings
)
"""

FLAGSHIP_READINGS_WINDOW_SUM_SQL = f"""WITH {READINGS_CTE}
SELECT id, make_timestamp(wstart * 1000000) AS window_start, arg_min(ts, (seq, ts)) AS ts,
       CAST(sum(value) AS BIGINT) AS value
FROM win GROUP BY id, wstart"""

READINGS_DROP_LATE_SQL = f"""WITH {READINGS_CTE}
SELECT id, make_timestamp(wstart * 1000000) AS window_start, arg_min(ts, (seq, ts)) AS ts,
       CAST(sum(value) AS BIGINT) AS value
FROM win
WHERE NOT coalesce(max_before * 1000 - 2001 >= (wstart + 10) * 1000 - 1, false)
GROUP BY id, wstart"""

DOCUMENTS_WORD_COUNT_SQL = """
WITH lines AS (
  SELECT doc_id, i - 1 AS line_no, parts[i] AS line
  FROM (SELECT doc_id,
               CASE WHEN text = '' THEN ['']
                    ELSE string_split(rtrim(text, chr(10)), chr(10)) END AS parts
        FROM documents), range(1, len(parts) + 1) r(i)
),
split_lines AS (
  SELECT CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS parts
  FROM lines
)
SELECT parts[i] AS word, count(*) AS count
FROM split_lines, range(1, len(parts) + 1) r(i) GROUP BY 1"""
