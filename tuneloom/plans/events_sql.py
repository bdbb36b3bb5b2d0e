"""DuckDB SQL reference implementations of the event stream queries, used in tests."""

from tuneloom.plans.inputs_sql import (
    EVENTS_CTE,
    POLLED_LISTENS_CTE,
    REQUESTS_CTE,
    format_epoch_micros,
    micros_to_seconds,
)

STREAM_DECODE_EVENTS = f"""
    WITH {EVENTS_CTE}
    SELECT seq, readable, user_id, user_name, track_id, recording_msid, "timestamp", listened_at,
           track_name, artist_name, album_name, duration_ms, source
    FROM decoded"""

STREAM_NORMALIZE_EVENTS = f"""
    WITH {EVENTS_CTE}
    SELECT seq, user_id, track_id, artist_name,
           {micros_to_seconds("coalesce(stated, arrived)")} AS listened_at, stated IS NULL AS time_defaulted
    FROM listen_events"""

STREAM_ANALYTICS_LOG = f"""
    WITH {EVENTS_CTE}, named AS (
        SELECT *, [name FOR name IN json_keys(event) IF json_type(event, '/' || name) <> 'NULL']
                      AS present
        FROM decoded WHERE readable
    )
    SELECT 'listen' AS event_type, {micros_to_seconds("delivered")} AS processed_at, user_id, track_id,
           array_to_string(list_sort(list_distinct(present || ['event_type', 'processed_at'])), ',')
               AS field_names,
           {format_epoch_micros("delivered", "%Y")} AS year, {format_epoch_micros("delivered", "%m")} AS month,
           {format_epoch_micros("delivered", "%d")} AS day
    FROM named"""

PUBLISH_POLLED_LISTENS = f"""
    WITH {POLLED_LISTENS_CTE}
    SELECT poll_id, listen_no, user_id, "timestamp", track_id, track_name, artist_name, album_name,
           duration_ms, 'listen_api' AS source
    FROM polled"""

STREAM_DISTINCT_POLLED_LISTENS = f"""
    WITH {POLLED_LISTENS_CTE}
    SELECT user_id, "timestamp", track_id, poll_id, track_name, artist_name FROM polled
    QUALIFY row_number() OVER (
        PARTITION BY user_id, "timestamp", track_id ORDER BY fetched_at, poll_id, listen_no
    ) = 1"""

STREAM_RECORD_COUNTS = f"""
    WITH {EVENTS_CTE}
    SELECT delivered // 3600000000 * 3600 AS hour_start, count(*) AS records,
           count(*) FILTER (readable) AS processed,
           count(*) FILTER (readable AND (user_id IS NULL OR track_id IS NULL)) AS skipped,
           count(*) FILTER (NOT readable) AS errors
    FROM keyed GROUP BY hour_start"""

STREAM_THRESHOLD_ALERTS = f"""
    WITH {EVENTS_CTE}, {REQUESTS_CTE}, minutes AS (
        SELECT 'stream_errors' AS alarm, delivered // 60000000 * 60 AS window_start,
               count(*) FILTER (NOT readable) AS observed, 0::BIGINT AS threshold,
               count(*) AS datapoints
        FROM decoded GROUP BY 2
        UNION ALL
        SELECT 'stream_lag', delivered // 60000000 * 60, max(delivered - arrived) // 1000, 1000,
               count(*)
        FROM decoded GROUP BY 2
        UNION ALL
        SELECT 'request_errors', received // 60000000 * 60, count(*) FILTER (NOT readable), 0,
               count(*)
        FROM requests GROUP BY 2
    )
    SELECT * FROM minutes WHERE observed > threshold"""

STREAM_JOB_FAILURE_ALERTS = """
    SELECT 'job_failures' AS alarm, run_name,
           epoch_us(logged_at) // 300000000 * 300 AS window_start,
           count(DISTINCT log_id) AS observed, 0::BIGINT AS threshold, observed AS datapoints
    FROM training_logs WHERE contains(message, ' - ERROR - ') GROUP BY run_name, window_start"""
