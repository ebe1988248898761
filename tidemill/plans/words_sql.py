"""DuckDB statements of what the word-count jobs return, used to check them."""

from __future__ import annotations

# Tokens: split at U+0020 with trailing empty tokens dropped; an empty line is one empty
# token and a line of only spaces has none.
TOKENS_CTE = """
split_lines AS (
  SELECT seq, arrived_at,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS parts
  FROM text_lines
),
tokens AS (
  SELECT seq, arrived_at, CAST(i - 1 AS INTEGER) AS pos, parts[i] AS word
  FROM split_lines, range(1, len(parts) + 1) r(i)
)
"""

TOKENIZE_SQL = f"WITH {TOKENS_CTE} SELECT seq, pos, word, 1 AS n FROM tokens"

WORD_COUNT_FINAL_SQL = f"WITH {TOKENS_CTE} SELECT word, count(*) AS count FROM tokens GROUP BY word"

HOURLY_WORD_COUNT_SQL = f"""WITH {TOKENS_CTE}
SELECT date_trunc('hour', arrived_at) AS hour, word, count(*) AS count
FROM tokens GROUP BY ALL"""

RUNNING_WORD_COUNT_SQL = f"""WITH {TOKENS_CTE}
SELECT seq, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS BETWEEN UNBOUNDED PRECEDING
                      AND CURRENT ROW) AS n
FROM tokens"""

TRENDING_WORDS_SQL = f"""WITH {TOKENS_CTE},
counts AS (
  SELECT date_trunc('hour', l.arrived_at) AS hour, t.word, count(*) AS n
  FROM tokens t JOIN text_lines l USING (seq) WHERE t.word <> '' GROUP BY ALL
),
totals AS (SELECT hour, sum(n) AS total FROM counts GROUP BY hour),
rises AS (
  SELECT c.hour, c.word, c.n, coalesce(b.n, 0) AS n_before, t.total, p.total AS total_before,
         c.n * p.total - coalesce(b.n, 0) * t.total AS rise
  FROM counts c JOIN totals t USING (hour)
  JOIN totals p ON p.hour = c.hour - INTERVAL 1 HOUR
  LEFT JOIN counts b ON b.hour = p.hour AND b.word = c.word
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY rise DESC, word) AS rank
  FROM rises WHERE rise > 0
)
SELECT hour, rank, word, n AS count, n_before AS count_before,
       CAST(rise AS DOUBLE) / total / total_before AS rise
FROM placed WHERE rank <= 20"""
