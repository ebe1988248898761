"""DuckDB statements of what the reading-line jobs return, used to check them.

Each constant is a query over tables registered as views under their own names
(``event_lines`` here). They restate the rules independently with plain SQL windows, which is
fine at test scale; the Spark jobs compute the same results without single-task windows.
"""

from __future__ import annotations

from tidemill.functions.text import decimal_digit_table


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_SRC, _DST = (_sql_text(x) for x in decimal_digit_table())


def _java_int(field: str) -> str:
    ascii_form = (f"CASE WHEN regexp_full_match({field}, '[\\x00-\\x7F]*') THEN {field} "
                  f"ELSE translate({field}, {_SRC}, {_DST}) END")
    return (f"CASE WHEN regexp_full_match({ascii_form}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({ascii_form} AS INTEGER) END")


# Valid reading lines: split at commas with trailing empty fields dropped, >= 3 fields,
# fields two and three 32-bit integers in any script's digits.
VALID_EVENTS_CTE = f"""
fields AS (
  SELECT seq, arrived_at, feed, value AS line,
         CASE WHEN value = '' THEN [''] ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM event_lines
),
typed AS (
  SELECT seq, arrived_at, feed, line, len(f) AS nf, f[1] AS id,
         {_java_int('f[2]')} AS ts, {_java_int('f[3]')} AS value
  FROM fields
),
valid AS (
  SELECT seq, arrived_at, feed, id, ts, value FROM typed
  WHERE nf >= 3 AND ts IS NOT NULL AND value IS NOT NULL
),
win AS (
  SELECT *, CAST(ts AS BIGINT) - (((CAST(ts AS BIGINT) % 10) + 10) % 10) AS wstart,
         max(CAST(ts AS BIGINT)) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING
                                       AND 1 PRECEDING) AS max_before
  FROM valid
),
marked AS (
  SELECT *, max_before * 1000 - 2001 AS wm_ms,
         coalesce(max_before * 1000 - 2001 >= (wstart + 10) * 1000 - 1, false) AS late
  FROM win
)
"""

PARSE_EVENTS_QUARANTINE_SQL = f"WITH {VALID_EVENTS_CTE} SELECT seq, id, ts, value FROM valid"

ASSIGN_EVENT_TIME_SQL = f"""WITH {VALID_EVENTS_CTE}
SELECT seq, id, ts, value, make_timestamp(CAST(ts AS BIGINT) * 1000000) AS event_time FROM valid"""

TUMBLING_WINDOW_SQL = f"""WITH {VALID_EVENTS_CTE}
SELECT seq, id, make_timestamp(wstart * 1000000) AS window_start,
       make_timestamp((wstart + 10) * 1000000) AS window_end
FROM win"""

_SUMS = """
SELECT id, make_timestamp(wstart * 1000000) AS window_start,
       make_timestamp((wstart + 10) * 1000000) AS window_end,
       arg_min(ts, (seq, ts)) AS ts, CAST(sum(value) AS BIGINT) AS value
FROM {src} GROUP BY id, wstart"""

TUMBLING_SUM_SQL = f"WITH {VALID_EVENTS_CTE} " + _SUMS.format(src="win")

WATERMARK_BOUNDED_SQL = f"""WITH {VALID_EVENTS_CTE}
SELECT seq, make_timestamp(wm_ms * 1000) AS watermark FROM marked"""

WATERMARK_MAX_SEEN_SQL = f"""WITH {VALID_EVENTS_CTE}
SELECT seq, make_timestamp(greatest(coalesce(max_before * 1000, 0), 0) * 1000) AS watermark
FROM win"""

_PERIODIC = """,
ticks AS (
  SELECT *, CAST(floor(epoch_us(arrived_at) / 5000000) AS BIGINT) AS tick FROM win
),
per_tick AS (SELECT tick, max(CAST(ts AS BIGINT)) AS tmax FROM ticks GROUP BY tick),
tick_prefix AS (
  SELECT tick, max(tmax) OVER (ORDER BY tick RANGE BETWEEN UNBOUNDED PRECEDING
                               AND 1 PRECEDING) AS before FROM per_tick
),
periodic AS (
  SELECT t.*, p.before * 1000 - 2001 AS pwm_ms,
         coalesce(p.before * 1000 - 2001 >= (t.wstart + 10) * 1000 - 1, false) AS plate
  FROM ticks t JOIN tick_prefix p USING (tick)
)
"""

WATERMARK_PERIODIC_SQL = f"""WITH {VALID_EVENTS_CTE}{_PERIODIC}
SELECT seq, make_timestamp(pwm_ms * 1000) AS watermark FROM periodic"""

DROP_LATE_SQL = f"WITH {VALID_EVENTS_CTE} SELECT seq, id, ts, value FROM marked WHERE NOT late"

LATE_ROWS_SIDE_OUTPUT_SQL = f"""WITH {VALID_EVENTS_CTE}
SELECT seq, id, ts, value, make_timestamp(wstart * 1000000) AS window_start,
       make_timestamp(wm_ms * 1000) AS watermark
FROM marked WHERE late"""

LATE_ROWS_PER_KEY_SQL = f"""WITH {VALID_EVENTS_CTE}
SELECT id, count(*) AS lines, count(*) FILTER (WHERE late) AS late,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM marked GROUP BY id"""

LATE_ROWS_PER_FEED_SQL = f"""WITH {VALID_EVENTS_CTE}
SELECT feed, count(*) AS lines, count(*) FILTER (WHERE late) AS late,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM marked GROUP BY feed"""

LATENESS_HISTOGRAM_SQL = f"""WITH {VALID_EVENTS_CTE}
SELECT CAST(d AS INTEGER) AS delay_s,
       CAST(count(w.seq) FILTER (WHERE w.max_before * 1000 - d * 1000 - 1
                                 >= (w.wstart + 10) * 1000 - 1) AS BIGINT) AS late
FROM range(0, 11) r(d) CROSS JOIN win w GROUP BY d"""

TUMBLING_SUM_NO_DELAY_SQL = f"""WITH {VALID_EVENTS_CTE},
nd AS (
  SELECT * FROM win
  WHERE NOT (greatest(coalesce(max_before * 1000, 0), 0) >= (wstart + 10) * 1000 - 1)
)""" + _SUMS.format(src="nd")

TUMBLING_SUM_PERIODIC_SQL = (f"WITH {VALID_EVENTS_CTE}{_PERIODIC}, kept AS "
                             "(SELECT * FROM periodic WHERE NOT plate)" + _SUMS.format(src="kept"))

EVENT_WINDOW_SUM_LENIENT_SQL = (f"WITH {VALID_EVENTS_CTE}, kept AS "
                                "(SELECT * FROM marked WHERE NOT late)" + _SUMS.format(src="kept"))

WINDOW_FIRE_POINTS_SQL = f"""WITH {VALID_EVENTS_CTE},
windows AS (SELECT DISTINCT id, wstart FROM marked WHERE NOT late),
running AS (
  SELECT seq, max(CAST(ts AS BIGINT)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                            AND CURRENT ROW) AS max_incl
  FROM valid
)
SELECT w.id, make_timestamp(w.wstart * 1000000) AS window_start,
       (SELECT min(r.seq) FROM running r
        WHERE r.max_incl * 1000 - 2001 >= (w.wstart + 10) * 1000 - 1) AS fire_seq
FROM windows w"""

RUNNING_SUM_SQL = f"""WITH {VALID_EVENTS_CTE}
SELECT seq, id,
       first(ts) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                       AND CURRENT ROW) AS ts,
       CAST(sum(value) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                             AND CURRENT ROW) AS BIGINT) AS value
FROM valid"""

RUNNING_FIRST_SQL = f"""WITH {VALID_EVENTS_CTE}
SELECT seq, id, arg_min(ts, seq) OVER (PARTITION BY id) AS ts,
       arg_min(value, seq) OVER (PARTITION BY id) AS value
FROM valid"""

DEDUPE_EVENTS_SQL = f"""WITH {VALID_EVENTS_CTE}
SELECT min(seq) AS seq, id, ts, value, count(*) AS copies FROM valid GROUP BY id, ts, value"""

PRINT_SINK_SQL = f"""WITH {VALID_EVENTS_CTE}
SELECT seq, 'sum result=> EventBean{{id=''' || id || ''', ts=' || ts || ', value=' || value || '}}'
       AS line
FROM valid"""

WINDOW_SUMS_TO_FILES_SQL = f"""WITH {VALID_EVENTS_CTE},
kept AS (SELECT * FROM marked WHERE NOT late),
sums AS ({_SUMS.format(src="kept")})
SELECT 'sum result=> EventBean{{id=''' || id || ''', ts=' || ts || ', value=' || value || '}}'
       AS line
FROM sums"""

WINDOW_SUM_CORRECTIONS_SQL = f"""WITH {VALID_EVENTS_CTE}
SELECT id, make_timestamp(wstart * 1000000) AS window_start,
       CAST(sum(value) FILTER (WHERE NOT late) AS BIGINT) AS kept_value,
       CAST(sum(value) AS BIGINT) AS full_value,
       count(*) FILTER (WHERE late) AS late_lines,
       CAST(sum(value) FILTER (WHERE late) AS BIGINT) AS late_value
FROM marked GROUP BY id, wstart HAVING count(*) FILTER (WHERE late) > 0"""

DEVICE_ACTIVITY_SESSIONS_SQL = f"""WITH {VALID_EVENTS_CTE},
steps AS (
  SELECT id, CAST(ts AS BIGINT) AS t, value,
         CAST(ts AS BIGINT) - lag(CAST(ts AS BIGINT)) OVER (PARTITION BY id ORDER BY ts, seq) AS silence,
         seq
  FROM valid
),
numbered AS (
  SELECT *, sum(CASE WHEN silence <= 60 THEN 0 ELSE 1 END)
              OVER (PARTITION BY id ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS session
  FROM steps
)
SELECT id, to_timestamp(min(t)) AS session_start, to_timestamp(max(t)) AS session_end,
       count(*) AS lines, CAST(sum(value) AS BIGINT) AS value,
       max(CASE WHEN silence > 60 THEN silence END) AS silence_s
FROM numbered GROUP BY id, session"""

DEVICE_ALARM_LOG_SQL = f"""WITH {VALID_EVENTS_CTE},
signals AS (
  SELECT seq, id, ts, value, value >= 1000 AS alarm FROM valid WHERE value >= 1000 OR value < 500
),
steps AS (
  SELECT *, lag(alarm, 1, false) OVER (PARTITION BY id ORDER BY seq) AS before FROM signals
)
SELECT seq, id, ts, value, CASE WHEN alarm THEN 'raised' ELSE 'cleared' END AS state
FROM steps WHERE alarm <> before"""


DEVICE_TIMELINE_FILLED_SQL = f"""WITH {VALID_EVENTS_CTE},
latest AS (SELECT id, ts, arg_max(value, seq) AS value FROM valid GROUP BY id, ts),
wanted AS (SELECT DISTINCT id, wstart + 10 * i AS wstart FROM win, range(0, 31) r(i)),
counts AS (SELECT id, wstart, count(*) AS lines FROM win GROUP BY id, wstart)
SELECT w.id, make_timestamp(w.wstart * 1000000) AS window_start, l.ts, l.value,
       coalesce(c.lines, 0) AS lines
FROM wanted w ASOF JOIN latest l ON w.id = l.id AND w.wstart + 9 >= l.ts
LEFT JOIN counts c ON c.id = w.id AND c.wstart = w.wstart
WHERE w.wstart + 10 - l.ts <= 300"""
