"""DuckDB SQL reference implementations of the preparation queries, used in tests."""

from tuneloom.plans.inputs_sql import PAIRS_CTE, PLAYLISTS_CTE

_NAME_VARIANTS_CTE = """
    spellings AS (
        SELECT DISTINCT track_id, nullif(track_name, '') AS track_name,
               nullif(artist_name, '') AS artist_name
        FROM valid
    ), chosen AS (
        SELECT *, count(*) OVER (PARTITION BY track_id) AS spellings FROM spellings
        QUALIFY row_number() OVER (
            PARTITION BY track_id ORDER BY track_name NULLS LAST, artist_name NULLS LAST
        ) = 1
    )"""

INTERACTION_QUALITY_PROFILE = f"""
    WITH {PLAYLISTS_CTE}, interactions AS (
        SELECT 'listens' AS source, coalesce(user_id, '') AS who, coalesce(track_id, '') AS what
        FROM listens
        UNION ALL
        SELECT folder, coalesce(pid::VARCHAR, ''), coalesce(track_uri, '') FROM entries
    )
    SELECT source, count(who) AS total_rows, count(*) FILTER (who = '') AS missing_users,
           count(*) FILTER (what = '') AS missing_tracks,
           count(*) FILTER (who <> '' AND what <> '') AS valid_rows,
           100 * valid_rows / nullif(total_rows, 0) AS valid_percent
    FROM (VALUES ('listens'), ('derived'), ('full')) sources(source)
    LEFT JOIN interactions USING (source) GROUP BY source"""

USER_DICTIONARY = f"""
    WITH {PAIRS_CTE}, {PLAYLISTS_CTE}
    SELECT 'listens' AS source, user_id AS playlist_id,
           row_number() OVER (ORDER BY user_id) - 1 AS user_idx
    FROM valid GROUP BY user_id
    UNION ALL
    SELECT 'playlists', pid::VARCHAR, row_number() OVER (ORDER BY pid) - 1
    FROM valid_entries GROUP BY pid"""

TRACK_DICTIONARY = f"""
    WITH {PAIRS_CTE}, {_NAME_VARIANTS_CTE}
    SELECT track_id AS track_uri, row_number() OVER (ORDER BY track_id) - 1 AS item_idx,
           track_name, artist_name, spellings
    FROM chosen"""

FIRST_SEEN_DICTIONARY = f"""
    WITH {PAIRS_CTE},
    walk AS (SELECT *, row_number() OVER (ORDER BY user_id, track_id) AS step FROM pairs)
    SELECT 'user' AS side, user_id AS entity_id, row_number() OVER (ORDER BY min(step)) - 1 AS idx
    FROM walk GROUP BY user_id
    UNION ALL
    SELECT 'track', track_id, row_number() OVER (ORDER BY min(step)) - 1
    FROM walk GROUP BY track_id"""

ENCODE_INTERACTIONS = f"""
    WITH {PAIRS_CTE}
    SELECT dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
           dense_rank() OVER (ORDER BY track_id) - 1 AS item_idx, 0 AS position,
           user_id AS playlist_id, track_id AS track_uri, nullif(track_name, '') AS track_name,
           nullif(artist_name, '') AS artist_name, (user_idx % 20)::INT AS part_id
    FROM valid"""

TRACK_POPULARITY = f"""
    WITH {PAIRS_CTE}, {PLAYLISTS_CTE}, totals AS (
        SELECT 'listens' AS source, track_id AS track_uri, count(*) AS play_count,
               avg(0) AS avg_position
        FROM valid GROUP BY track_id
        UNION ALL
        SELECT 'playlists', track_uri, count(*), avg(pos) FROM valid_entries GROUP BY track_uri
    )
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY play_count DESC, track_uri)
               AS popularity_rank,
           popularity_rank / count(*) OVER (PARTITION BY source) AS popularity_percentile
    FROM totals"""

IMPLICIT_RATINGS = f"""
    WITH {PAIRS_CTE}
    SELECT *, ln(1 + play_count) AS rating, rating / max(rating) OVER () AS normalized_rating
    FROM pairs"""

PLAY_COUNT_STATS = f"""
    WITH {PAIRS_CTE}
    SELECT (SELECT count(*) FROM listens) AS raw_rows, count(*) AS num_pairs,
           count(DISTINCT user_id) AS num_users, count(DISTINCT track_id) AS num_tracks,
           (SELECT count(*) FROM listens) / nullif(count(*), 0) AS compression_ratio,
           avg(play_count) AS mean_plays, median(play_count) AS median_plays,
           max(play_count) AS max_plays
    FROM pairs"""

USER_SEEN_SETS = f"""
    WITH {PAIRS_CTE}, indexed AS (SELECT *, dense_rank() OVER (ORDER BY track_id) - 1 AS idx FROM pairs)
    SELECT user_id, list(idx ORDER BY idx) AS seen_items, count(*) AS num_seen,
           (SELECT count(*) FROM chart) - count(*) AS num_unseen
    FROM indexed GROUP BY user_id"""

UPSERT_TRACK_METADATA = f"""
    WITH {PAIRS_CTE}, {_NAME_VARIANTS_CTE}, merged AS (
        SELECT track_id, kept.track_id IS NULL AS is_new,
               kept.artist_name AS old_artist, kept.track_name AS old_name,
               if(old_artist <> '', old_artist, coalesce(chosen.artist_name, old_artist)) AS artist,
               if(old_name <> '', old_name, coalesce(chosen.track_name, old_name)) AS name
        FROM track_metadata kept FULL JOIN chosen USING (track_id)
    )
    SELECT track_id, artist AS artist_name, name AS track_name,
           CASE WHEN is_new THEN 'inserted'
                WHEN artist IS DISTINCT FROM old_artist OR name IS DISTINCT FROM old_name
                THEN 'updated' ELSE 'unchanged' END AS action
    FROM merged"""
