"""DuckDB statements of what the user-function jobs return, used to check them."""

from __future__ import annotations

from tidemill.plans.readings_sql import VALID_EVENTS_CTE
from tidemill.plans.words_sql import TOKENS_CTE

MAP_WITH_SETUP_SQL = "SELECT seq, arrived_at, feed, value FROM event_lines"

FLAT_MAP_RECORDS_SQL = f"WITH {TOKENS_CTE} SELECT seq, pos, word FROM tokens"

KEYED_REDUCE_SQL = f"""WITH {VALID_EVENTS_CTE}
SELECT id, seq,
       CAST(sum(value) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                             AND CURRENT ROW) AS BIGINT) AS value
FROM valid"""

_WINDOW_CALLS = """
SELECT id, make_timestamp(wstart * 1000000) AS window_start,
       make_timestamp((wstart + 10) * 1000000) AS window_end,
       count(*) AS records, min(seq) AS first_seq, CAST(sum(value) AS BIGINT) AS value,
       max(value) AS max_value
FROM {src} GROUP BY id, wstart"""

PROCESS_WINDOW_SQL = f"WITH {VALID_EVENTS_CTE}" + _WINDOW_CALLS.format(src="win")

PROCESS_WINDOW_STREAM_SQL = (f"WITH {VALID_EVENTS_CTE}, kept AS (SELECT * FROM marked WHERE NOT late)"
                             + _WINDOW_CALLS.format(src="kept"))

COUNT_RECORDS_SQL = "SELECT 'myCounter' AS name, count(*) AS value FROM event_lines"
