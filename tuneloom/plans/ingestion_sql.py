"""DuckDB SQL reference implementations of the ingestion queries, used in tests."""

from tuneloom.plans.inputs_sql import PLAYLISTS_CTE

INGEST_STATS = """
    SELECT count(*) AS total_records, ceil(count(*) / 50000)::BIGINT AS total_chunks,
           count(DISTINCT coalesce(user_id, '')) AS unique_users,
           count(DISTINCT coalesce(track_id, '')) AS unique_tracks,
           count(DISTINCT coalesce(artist_id, '')) AS unique_artists
    FROM listens"""

READ_LISTEN_CHUNKS = """
    SELECT nullif(user_id, '') AS playlist_id, NULL::VARCHAR AS playlist_name, 0 AS num_followers,
           0 AS position, nullif(track_id, '') AS track_uri, nullif(track_name, '') AS track_name,
           nullif(artist_name, '') AS artist_name, nullif(artist_id, '') AS artist_uri,
           'Unknown' AS album_name, '' AS album_uri, 200000 AS duration_ms
    FROM listens"""

READ_PLAYLIST_DOCUMENTS = f"""
    WITH {PLAYLISTS_CTE}
    SELECT file_id, playlist_no, pid, name, user_id, collaborative, modified_at, num_tracks,
           num_albums, num_artists, num_followers, num_edits, duration_ms,
           coalesce(len(tracks), 0)::INT AS entry_count
    FROM playlists"""

FLATTEN_PLAYLIST_TRACKS = f"""
    WITH {PLAYLISTS_CTE}
    SELECT pid::VARCHAR AS playlist_id, name AS playlist_name,
           if(folder = 'full', num_followers, 0) AS num_followers, pos AS position, track_uri,
           track_name, artist_name, artist_uri, album_name, album_uri, duration_ms
    FROM entries"""

INCREMENTAL_PLAYLIST_COUNTS = f"""
    WITH {PLAYLISTS_CTE}
    SELECT track_uri, count(*) AS play_count, count(DISTINCT file_id) AS num_files,
           avg(pos) AS avg_position, min(month) AS first_month, max(month) AS last_month
    FROM valid_entries GROUP BY track_uri"""
