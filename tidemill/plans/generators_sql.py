"""DuckDB statements of what the generator jobs return, used to check them."""

from __future__ import annotations

# Index = 0-based rank of an event_lines row by seq; value = index div 3 as text.
_INDEXED = """
indexed AS (
  SELECT row_number() OVER (ORDER BY seq) - 1 AS seq FROM event_lines
),
records AS (
  SELECT seq, CAST(seq // 3 AS VARCHAR) AS value FROM indexed
)
"""

GEN_SEQUENCE_SQL = f"WITH {_INDEXED} SELECT seq, value FROM records"

GENERATED_CONCAT_JOB_SQL = f"""WITH {_INDEXED}
SELECT seq, value AS key,
       array_to_string(list(value) OVER (PARTITION BY value ORDER BY seq
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), '')
         AS value
FROM records"""

REDUCE_TRACE_SQL = f"""WITH {_INDEXED},
traced AS (
  SELECT seq, value,
         array_to_string(list(value) OVER (PARTITION BY value ORDER BY seq
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                         '') AS acc,
         count(*) OVER (PARTITION BY value ORDER BY seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM records
)
SELECT seq, acc AS value1, value AS value2 FROM traced WHERE before > 0"""

COUNTED_KEEP_FIRST_JOB_SQL = f"""WITH {_INDEXED}
SELECT seq, first(value) OVER (PARTITION BY value ORDER BY seq) AS value FROM records"""
