"""Reference SQL (DuckDB dialect) stating what the report queries return.

Each constant is a self-contained query over the tables registered as
views under their own names.  The test suite runs them against the same
Parquet tables and compares with the Spark results.
"""

# Enrichment as SQL: ISO-8601 with offset only, impossible dates null.
_EVENTS = r"""
events AS (
  SELECT *,
         CAST(timezone('UTC', event_time) AS DATE) AS date
  FROM (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp,
                       '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?[+-][0-9]{2}:[0-9]{2}')
                     AND try_cast(substr(timestamp, 1, 10) AS DATE) IS NOT NULL
                THEN try_strptime(timestamp, ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z'])
           END AS event_time,
           CASE WHEN log_level IN ('ERROR', 'CRITICAL') THEN 1 ELSE 0 END AS is_error
    FROM log_records) r
)"""

# Half-up rounded measures; latencies carry two decimals.
_MEAN = ("CASE WHEN count(response_time_ms) > 0 THEN "
         "((2 * sum(round(response_time_ms * 100)::BIGINT) + count(response_time_ms)) "
         "// (2 * count(response_time_ms)))::DOUBLE / 100 END")
_RATE = "((20000 * sum(is_error)::BIGINT + count(*)) // (2 * count(*)))::DOUBLE / 10000"
_P99_DISC = "round(quantile_disc(response_time_ms, 0.99), 2)"
_P99_CONT = "round(quantile_cont(response_time_ms, 0.99)::DECIMAL(18,6), 2)::DOUBLE"

ENRICH_EVENTS_SQL = f"""
WITH {_EVENTS}
SELECT timestamp, service_name, log_level, message, response_time_ms, status_code, host,
       event_time, date, is_error
FROM events
"""

SERVICE_SUMMARY_SQL = f"""
WITH {_EVENTS}
SELECT service_name, count(*) AS total_events, sum(is_error)::BIGINT AS errors,
       {_MEAN} AS avg_resp_ms, {_P99_DISC} AS p99_resp_ms, {_RATE} AS error_rate
FROM events GROUP BY service_name
ORDER BY error_rate DESC, service_name ASC NULLS FIRST
"""

SERVICE_SUMMARY_EXACT_SQL = f"""
WITH {_EVENTS}
SELECT service_name, count(*) AS total_events, sum(is_error)::BIGINT AS errors,
       {_MEAN} AS avg_resp_ms, {_P99_CONT} AS p99_resp_ms, {_RATE} AS error_rate
FROM events GROUP BY service_name
ORDER BY error_rate DESC, service_name ASC NULLS FIRST
"""

HOST_ERROR_COUNTS_SQL = f"""
WITH {_EVENTS}
SELECT host, service_name, count(*) AS events, sum(is_error)::BIGINT AS errors
FROM events GROUP BY host, service_name
"""

NOISY_HOSTS_SQL = f"""
WITH {_EVENTS}
SELECT host, service_name, count(*) AS events, sum(is_error)::BIGINT AS errors
FROM events GROUP BY host, service_name
ORDER BY errors DESC, events DESC, host ASC NULLS FIRST, service_name ASC NULLS FIRST
LIMIT 10
"""

HOURLY_TREND_SQL = f"""
WITH {_EVENTS}
SELECT strftime(timezone('UTC', date_trunc('hour', event_time)), '%Y-%m-%d %H:00') AS hour,
       count(*) AS events, sum(is_error)::BIGINT AS errors, {_MEAN} AS avg_resp_ms
FROM events GROUP BY 1 ORDER BY hour ASC NULLS FIRST
"""

DAILY_SERVICE_SUMMARY_SQL = f"""
WITH {_EVENTS}
SELECT date, service_name, count(*) AS events, sum(is_error)::BIGINT AS errors,
       {_RATE} AS error_rate, {_MEAN} AS avg_resp_ms, {_P99_CONT} AS p99_resp_ms
FROM events GROUP BY date, service_name
"""

ARCHIVE_PARTITION_COUNTS_SQL = f"""
WITH {_EVENTS}
SELECT date, service_name, count(*) AS rows, sum(is_error)::BIGINT AS errors
FROM events GROUP BY date, service_name
"""

GLOBAL_KPIS_SQL = f"""
WITH {_EVENTS}
SELECT count(*) AS total_events, coalesce(sum(is_error), 0)::BIGINT AS errors,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE {_RATE} END AS error_rate,
       {_MEAN} AS avg_resp_ms, {_P99_CONT} AS p99_resp_ms
FROM events WHERE service_name IS NOT NULL
"""

MINUTE_TREND_FILLED_SQL = f"""
WITH {_EVENTS},
timed AS (SELECT * FROM events WHERE service_name IS NOT NULL AND event_time IS NOT NULL),
per_minute AS (
  SELECT date_trunc('minute', event_time) AS event_time, count(*) AS events,
         sum(is_error)::BIGINT AS errors, {_MEAN} AS avg_resp_ms
  FROM timed GROUP BY 1),
calendar AS (
  SELECT unnest(generate_series(min(event_time), max(event_time), INTERVAL 1 MINUTE)) AS event_time
  FROM per_minute)
SELECT c.event_time, coalesce(p.events, 0) AS events, coalesce(p.errors, 0) AS errors,
       p.avg_resp_ms
FROM calendar c LEFT JOIN per_minute p USING (event_time)
ORDER BY c.event_time
"""

DISTINCT_SERVICES_SQL = """
SELECT DISTINCT service_name FROM log_records WHERE service_name IS NOT NULL
ORDER BY service_name
"""

EVENT_COUNT_SQL = "SELECT count(*) AS events FROM log_records"

SERVICE_FILTER_SQL = """
SELECT file_name, landed_at, timestamp, service_name, log_level, message,
       response_time_ms, status_code, host
FROM log_records WHERE service_name IS NOT NULL
"""

DASHBOARD_SERVICE_TABLE_SQL = f"""
WITH {_EVENTS}
SELECT service_name, count(*) AS total_events, sum(is_error)::BIGINT AS errors,
       {_MEAN} AS avg_resp_ms, {_P99_CONT} AS p99_resp_ms, {_RATE} AS error_rate
FROM events WHERE service_name IS NOT NULL GROUP BY service_name
ORDER BY error_rate DESC, service_name
"""

DASHBOARD_NOISY_HOSTS_SQL = f"""
WITH {_EVENTS}
SELECT host, service_name, count(*) AS events, sum(is_error)::BIGINT AS errors
FROM events WHERE service_name IS NOT NULL AND host IS NOT NULL
GROUP BY host, service_name
ORDER BY errors DESC, events DESC, host, service_name
LIMIT 10
"""

COMPLETE_FEATURE_ROWS_SQL = f"""
WITH {_EVENTS}
SELECT response_time_ms, status_code::DOUBLE AS status_code_d, service_name, log_level,
       host, event_time
FROM events
WHERE response_time_ms IS NOT NULL AND status_code IS NOT NULL AND service_name IS NOT NULL
  AND log_level IS NOT NULL AND host IS NOT NULL AND event_time IS NOT NULL
"""

MIN_ROWS_GUARD_SQL = f"""
WITH {_EVENTS}
SELECT 3 AS k, count(*) AS complete_rows, count(*) >= 15 AS proceed
FROM events
WHERE response_time_ms IS NOT NULL AND status_code IS NOT NULL AND service_name IS NOT NULL
  AND log_level IS NOT NULL AND host IS NOT NULL AND event_time IS NOT NULL
"""

_WINDOW_MEASURES = f"""
  SELECT date_trunc('minute', event_time) AS window_start,
         date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
         service_name, count(*) AS events, sum(is_error)::BIGINT AS errors,
         {_RATE} AS error_rate, {_MEAN} AS avg_resp_ms, {{p99}} AS p99_resp_ms
  FROM {{source}} WHERE event_time IS NOT NULL
  GROUP BY 1, 2, service_name"""

WINDOW_METRICS_BATCH_SQL = f"""
WITH {_EVENTS}
{_WINDOW_MEASURES.format(p99=_P99_DISC, source="events")}
"""

WINDOW_METRICS_EXACT_SQL = f"""
WITH {_EVENTS}
{_WINDOW_MEASURES.format(p99=_P99_CONT, source="events")}
"""

ERROR_SPIKE_ALERTS_BATCH_SQL = f"""
WITH {_EVENTS}, m AS ({_WINDOW_MEASURES.format(p99=_P99_DISC, source="events")})
SELECT 'error_spike' AS alert_type, window_start, window_end, service_name, events, errors,
       error_rate, avg_resp_ms, p99_resp_ms, window_end + INTERVAL 1 MINUTE AS detected_at
FROM m WHERE error_rate >= 0.30
"""

ALERT_FEED_SQL = """
SELECT alert_type, window_start, window_end, service_name, events, errors, error_rate,
       avg_resp_ms, p99_resp_ms, detected_at
FROM alert_log
ORDER BY detected_at DESC NULLS LAST, alert_type NULLS FIRST, window_start NULLS FIRST,
         window_end NULLS FIRST, service_name NULLS FIRST, events NULLS FIRST,
         errors NULLS FIRST, error_rate NULLS FIRST, avg_resp_ms NULLS FIRST,
         p99_resp_ms NULLS FIRST
"""

LANDING_REPLAY_SQL = """
SELECT timestamp, service_name, log_level, message, response_time_ms, status_code, host
FROM log_records
"""

# The micro-batch schedule of the monitor: files oldest first, 20 per
# batch; batch b drops a row whose window ends at or before W_(b-2).
_REPLAY = f"""
{_EVENTS},
files AS (
  SELECT file_name, min(landed_at) AS landed_at, max(event_time) AS file_max
  FROM events GROUP BY file_name),
numbered AS (
  SELECT *, (row_number() OVER (ORDER BY landed_at, file_name) - 1) // 20 + 1 AS batch
  FROM files),
batches AS (
  SELECT batch, max(file_max) AS batch_max FROM numbered GROUP BY batch),
seen AS (
  SELECT batch, max(batch_max) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                - INTERVAL 1 MINUTE AS watermark
  FROM batches),
bounds AS (
  SELECT n.file_name, s.watermark AS late_bound
  FROM numbered n LEFT JOIN seen s ON s.batch = n.batch - 2),
replayed AS (
  SELECT e.*, date_trunc('minute', e.event_time) AS window_start,
         coalesce(e.event_time IS NOT NULL
                  AND date_trunc('minute', e.event_time) + INTERVAL 1 MINUTE <= b.late_bound,
                  false) AS dropped
  FROM events e JOIN bounds b USING (file_name)),
kept AS (SELECT * FROM replayed WHERE event_time IS NOT NULL AND NOT dropped)"""

STREAM_LATE_ROWS_SQL = f"""
WITH {_REPLAY}
SELECT file_name, landed_at, timestamp, service_name, event_time, window_start
FROM replayed WHERE dropped
"""

STREAM_BATCH_RECONCILE_SQL = f"""
WITH {_REPLAY}
SELECT window_start, service_name, count(*) AS archived_events,
       sum(dropped::INT)::BIGINT AS dropped_events
FROM replayed WHERE event_time IS NOT NULL
GROUP BY window_start, service_name
HAVING sum(dropped::INT) > 0
"""

STREAM_WINDOW_METRICS_SQL = f"""
WITH {_REPLAY}, m AS ({_WINDOW_MEASURES.format(p99=_P99_DISC, source="kept")})
SELECT * FROM m
WHERE window_end <= (SELECT max(event_time) - INTERVAL 1 MINUTE FROM events)
"""

STREAM_LIVE_METRICS_SQL = f"""
WITH {_REPLAY}, m AS ({_WINDOW_MEASURES.format(p99=_P99_DISC, source="kept")})
SELECT window_start, service_name, events, errors, error_rate, avg_resp_ms, p99_resp_ms FROM m
"""

# Decoding of landed lines: objects only, fields by exact name and JSON type.
_DECODED = r"""
decoded AS (
  SELECT file_name, line_no, landed_at, line,
         CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object
  FROM log_lines
  WHERE NOT ends_with(file_name, '.tmp') AND NOT regexp_full_match(line, '\s*')),
records AS (
  SELECT file_name, line_no, landed_at, NOT is_object AS malformed,
         CASE WHEN is_object THEN json_extract_string(line, '$.timestamp') END AS timestamp,
         CASE WHEN is_object THEN json_extract_string(line, '$.service_name') END AS service_name,
         CASE WHEN is_object THEN json_extract_string(line, '$.log_level') END AS log_level,
         CASE WHEN is_object THEN json_extract_string(line, '$.message') END AS message,
         CASE WHEN is_object AND json_type(line, '$.response_time_ms') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN json_extract(line, '$.response_time_ms')::DOUBLE END AS response_time_ms,
         CASE WHEN is_object AND json_type(line, '$.status_code') IN ('BIGINT', 'UBIGINT')
              THEN try_cast(json_extract(line, '$.status_code') AS INTEGER) END AS status_code,
         CASE WHEN is_object THEN json_extract_string(line, '$.host') END AS host
  FROM decoded)"""

JSON_LINE_DECODE_SQL = f"""
WITH {_DECODED}
SELECT file_name, line_no, timestamp, service_name, log_level, message, response_time_ms,
       status_code, host
FROM records
"""

DECODE_QUALITY_BY_FILE_SQL = rf"""
WITH {_DECODED},
files AS (
  SELECT file_name, min(landed_at) AS landed_at, count(*) AS lines
  FROM log_lines WHERE NOT ends_with(file_name, '.tmp') GROUP BY file_name),
per_file AS (
  SELECT file_name, count(*) AS records, sum(malformed::INT)::BIGINT AS malformed,
         sum((timestamp IS NOT NULL AND NOT (
               regexp_full_match(timestamp,
                 '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?[+-][0-9]{{2}}:[0-9]{{2}}')
               AND try_cast(substr(timestamp, 1, 10) AS DATE) IS NOT NULL
               AND try_strptime(timestamp, ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) IS NOT NULL
             ))::INT)::BIGINT AS bad_time
  FROM records GROUP BY file_name)
SELECT f.file_name, f.landed_at, f.lines, coalesce(p.records, 0) AS records,
       coalesce(p.malformed, 0) AS malformed, coalesce(p.bad_time, 0) AS bad_time
FROM files f LEFT JOIN per_file p USING (file_name)
"""

LATENESS_PROFILE_SQL = f"""
WITH {_EVENTS},
timed AS (
  SELECT service_name, (epoch_us(landed_at) - epoch_us(event_time)) / 1e6 AS late
  FROM events WHERE event_time IS NOT NULL)
SELECT service_name, count(*) AS rows, sum((late > 60)::INT)::BIGINT AS late_rows,
       sum((late > 3600)::INT)::BIGINT AS late_over_hour,
       quantile_disc(late, 0.99) AS p99_lateness_s, max(late) AS max_lateness_s
FROM timed GROUP BY service_name
"""

ALERT_HISTORY_UNIQUE_SQL = """
SELECT alert_type, window_start, window_end, service_name, count(*) AS writes,
       min(detected_at) AS first_detected_at, max(detected_at) AS last_detected_at,
       max(events) AS events, max(errors) AS errors, max(error_rate) AS error_rate
FROM alert_log GROUP BY alert_type, window_start, window_end, service_name
"""

PARSE_EVENT_TIME_SQL = f"""
WITH {_EVENTS}
SELECT timestamp, event_time FROM events
"""

EVENT_DATE_SQL = f"""
WITH {_EVENTS}
SELECT timestamp, event_time, date FROM events
"""

ERROR_FLAG_SQL = f"""
WITH {_EVENTS}
SELECT log_level, is_error FROM events
"""

ERROR_SPIKE_FILTER_SQL = f"""
WITH {_EVENTS}, m AS ({_WINDOW_MEASURES.format(p99=_P99_DISC, source="events")})
SELECT * FROM m WHERE error_rate >= 0.30
"""

HOURLY_SERVICE_TREND_SQL = f"""
WITH {_EVENTS}
SELECT strftime(timezone('UTC', date_trunc('hour', event_time)), '%Y-%m-%d %H:00') AS hour,
       service_name, count(*) AS events, sum(is_error)::BIGINT AS errors, {_MEAN} AS avg_resp_ms
FROM events GROUP BY 1, service_name
"""

HOST_SHARE_BY_SERVICE_SQL = f"""
WITH {_EVENTS},
per_host AS (
  SELECT service_name, host, count(*) AS events, sum(is_error)::BIGINT AS errors
  FROM events GROUP BY service_name, host)
SELECT service_name, host, events, errors,
       ((20000 * events + sum(events) OVER w) // (2 * sum(events) OVER w))::DOUBLE / 10000
         AS event_share,
       CASE WHEN sum(errors) OVER w > 0 THEN
         ((20000 * errors + sum(errors) OVER w) // (2 * sum(errors) OVER w))::DOUBLE / 10000
       END AS error_share
FROM per_host WINDOW w AS (PARTITION BY service_name)
"""
