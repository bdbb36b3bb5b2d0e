"""DuckDB SQL reference implementations of the feature queries, used in tests."""

from tuneloom.plans.inputs_sql import (
    EVENTS_CTE,
    PAIRS_CTE,
    parse_epoch_micros,
    micros_to_seconds,
)

FEATURE_CHANGE_FEED = f"""
    WITH {EVENTS_CTE}, numbered AS (
        SELECT *, row_number() OVER arrivals AS nth, lag(track_id) OVER arrivals AS previous
        FROM listen_events WINDOW arrivals AS (PARTITION BY user_id ORDER BY seq)
    )
    SELECT seq, user_id, if(nth = 1 AND profile.user_id IS NULL, 'INSERT', 'MODIFY') AS change_type,
           if(nth = 1, last_track, previous) AS old_last_track,
           if(nth = 1, listen_count, coalesce(listen_count, 0) + nth - 1) AS old_listen_count,
           track_id AS new_last_track, coalesce(listen_count, 0) + nth AS new_listen_count
    FROM numbered LEFT JOIN user_features profile USING (user_id)"""

STREAM_FEATURES_BY_EVENT_TIME = f"""
    WITH {EVENTS_CTE}, distinct_listens AS (
        SELECT user_id, track_id, {micros_to_seconds("coalesce(stated, arrived)")} AS heard, count(*) AS copies
        FROM listen_events GROUP BY ALL
    )
    SELECT user_id, last(track_id ORDER BY heard, track_id) AS last_track,
           max(heard) AS last_listened, count(*) AS listen_count,
           sum(copies - 1)::BIGINT AS duplicates
    FROM distinct_listens GROUP BY user_id"""

REFRESH_RATINGS_FROM_STREAM = f"""
    WITH {PAIRS_CTE}, {EVENTS_CTE}, plays AS (
        SELECT user_id, track_id, false AS live FROM valid
        UNION ALL SELECT user_id, track_id, true FROM listen_events
    )
    SELECT user_id, track_id, count(*) AS play_count, count(*) FILTER (live) AS stream_plays,
           ln(1 + count(*)) / ln(1 + max(count(*)) OVER ()) AS normalized_rating
    FROM plays GROUP BY user_id, track_id"""

BACKFILL_RECENT_TRACKS = f"""
    WITH timed AS (
        SELECT user_id, nullif(track_id, '') AS track_id, {micros_to_seconds(parse_epoch_micros("ts"))} AS listened_at
        FROM listens WHERE user_id <> ''
    ), kept AS (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS listen_count
        FROM timed WHERE listened_at IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY user_id ORDER BY listened_at DESC, track_id DESC NULLS LAST
        ) <= 100
    )
    SELECT user_id, (row_number() OVER (
               PARTITION BY user_id ORDER BY listened_at, track_id NULLS FIRST
           ))::INT AS slot, track_id, listened_at, listen_count
    FROM kept"""
