"""DuckDB SQL reference implementations of the request and popularity queries, used in tests."""

from tuneloom.plans.inputs_sql import (
    EVENTS_CTE,
    PAIRS_CTE,
    REQUESTS_CTE,
    parse_epoch_micros,
    micros_to_seconds,
)

POPULAR_UNPLAYED_TRACKS = f"""
    WITH {PAIRS_CTE}, reach AS (
        SELECT user_id, unnest(range(1, count(*) + 11)) AS place FROM pairs GROUP BY user_id
    )
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY place))::INT AS rank,
           track_id, plays AS play_count
    FROM reach JOIN chart USING (place) ANTI JOIN pairs USING (user_id, track_id)
    QUALIFY rank <= 10"""

NORMALIZE_REQUESTS = f"""
    WITH {REQUESTS_CTE}, judged AS (
        SELECT request_id, coalesce(user_id <> '', false) AS handler_ok,
               CASE WHEN NOT readable THEN 'unreadable'
                    WHEN user_id IS NULL AND user_idx IS NULL THEN 'no_user' END AS error
        FROM requests
    )
    SELECT judged.request_id, error, handler_ok, user_id, user_idx, n, exclude_items, user_history,
           include_scores, refresh
    FROM judged LEFT JOIN requests ON requests.request_id = judged.request_id AND error IS NULL"""

RESOLVE_REQUESTS = f"""
    WITH {REQUESTS_CTE}, exclusions AS (
        SELECT request_id, list(DISTINCT item_idx ORDER BY item_idx) AS items
        FROM (SELECT request_id, unnest(exclude_items || user_history) AS track_id FROM requests)
        JOIN model_tracks USING (track_id) GROUP BY request_id
    ), matched AS (
        SELECT request_id, r.user_id,
               if(r.user_idx IS NULL, named.user_idx, indexed.user_idx) AS hit
        FROM requests r
        LEFT JOIN model_users indexed ON indexed.user_idx = r.user_idx
        LEFT JOIN model_users named ON named.user_id = r.user_id
        WHERE r.user_id IS NOT NULL OR r.user_idx IS NOT NULL
    )
    SELECT request_id, coalesce(user_id, 'unknown') AS user_id,
           coalesce(hit, (SELECT min(user_idx) FROM model_users)) AS user_idx,
           hit IS NULL AS cold_start, coalesce(items, []) AS excluded_items,
           len(excluded_items)::INT AS num_excluded
    FROM matched LEFT JOIN exclusions USING (request_id)"""

POPULAR_FALLBACK = f"""
    WITH {PAIRS_CTE}, {REQUESTS_CTE}, reach AS (
        SELECT request_id, n, unnest(range(1, 1 + least(
            n + len(exclude_items || user_history), (SELECT count(*) FROM chart)
        ))) AS place
        FROM requests WHERE user_id <> ''
    ), exclusions AS (
        SELECT request_id, unnest(exclude_items || user_history) AS track_id FROM requests
    )
    SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY place))::INT AS rank,
           track_id, plays, (11 - rank) / 10 AS score
    FROM reach JOIN chart USING (place) ANTI JOIN exclusions USING (request_id, track_id)
    QUALIFY rank <= n"""

REQUEST_FEATURES_AS_OF = f"""
    WITH {REQUESTS_CTE}, {EVENTS_CTE}, earlier AS (
        SELECT request_id, r.user_id, max(seq) AS last_seq, arg_max(track_id, seq) AS track_id,
               count(seq) AS listens
        FROM requests r LEFT JOIN listen_events e ON e.user_id = r.user_id AND arrived <= received
        WHERE r.user_id <> '' GROUP BY ALL
    )
    SELECT request_id, user_id, last_seq, coalesce(track_id, last_track) AS last_track,
           coalesce(listen_count, 0) + listens AS listen_count
    FROM earlier LEFT JOIN user_features USING (user_id)"""

LOOKUP_PROFILES = f"""
    WITH {REQUESTS_CTE}
    SELECT user_id, last_track, last_artist, listen_count,
           {micros_to_seconds(parse_epoch_micros("updated_at"))} AS updated_at
    FROM user_features SEMI JOIN requests USING (user_id) WHERE user_id <> ''"""

TRACKS_BY_LAST_ARTIST = """
    SELECT user_id, track_id, artist_name, track_name,
           track_id IS NOT DISTINCT FROM last_track AS is_last_track
    FROM user_features JOIN track_metadata ON last_artist = artist_name WHERE last_artist <> ''"""
